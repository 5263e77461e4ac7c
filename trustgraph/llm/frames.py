"""Small helpers shared by the corpus operators for DataFrames and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trustgraph.operators.lineage import materialize
from trustgraph.session import new_work_dir


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back."""
    return materialize(df, new_work_dir(df.sparkSession, label))
