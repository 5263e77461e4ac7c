"""Shared plumbing for the jobs: reading input tables and choosing output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustgraph.session import new_work_dir
from trustgraph.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def out_dir(spark: SparkSession, out: str | None, label: str) -> str:
    return out if out else new_work_dir(spark, label)
