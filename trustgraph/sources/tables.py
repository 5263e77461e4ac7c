"""Input tables: typed Parquet tables, and raw text files as tables of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustgraph.operators.lineage import exists
from trustgraph.sources.text_io import read_numbered_lines

#: Tables that may also be given as a folder of text files, ``<base>/<name>/``.
LINE_TABLES = ("review_feed", "edge_lines", "catalog_lines")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections applied later reach the scan.

    Without that file, a table of lines is read from the text files in ``<base>/<name>/``.
    """
    base = base.rstrip("/")
    if name in LINE_TABLES and not exists(spark, f"{base}/{name}.parquet") and exists(spark, f"{base}/{name}"):
        return read_numbered_lines(spark, f"{base}/{name}")
    return spark.read.parquet(f"{base}/{name}.parquet")
