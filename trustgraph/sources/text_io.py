"""Plain-text files: raw lines, ``key<TAB>count`` files and CSV edge folders.

Writers never overwrite: writing to an existing path fails.  Keys and ids are quoted
only where needed, and surrounding white space is preserved on write and on read, so a
key such as `` funny`` or ``slow, but "good"`` survives a round trip byte for byte.
By default every partition writes its own part file in parallel; ``single_file=True``
sorts globally and funnels the sorted partitions, in order, into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustgraph.schemas import COUNT_SCHEMA, EDGE_SCHEMA

_CSV_TEXT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: ``file_name, value`` (splittable)."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_numbered_lines(spark: SparkSession, path: str, separator: str = "\n",
                        file: str = "file_name", names: str = "*") -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files under ``path``.

    Large files are read in splits by many tasks: the lines of each split are counted first,
    and a line's number is its place in its split plus the lines of the splits before it.
    Lines keep a trailing carriage return; the newline that ends the last line does not make
    an extra empty line.  The result has the shape every line parser here takes (feed, edge
    list, catalogue CSV).  ``separator`` ends a line; ``file="file_path"`` tells files by their
    whole path, in a column of that name.  Only files whose name fits the pattern ``names`` are read.
    """
    split = ["_path", "_block"]
    lines = spark.read.text(path, lineSep=separator, pathGlobFilter=names).select(
        F.col(f"_metadata.{file}").alias(file), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"), "value")
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select(*split, "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before")))
    # One row per split: no more than the scan's tasks, which Spark's driver keeps track of anyway.
    return lines.join(F.broadcast(splits), split).select(
        file, (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "value")


def write_counts(df: DataFrame, path: str, key: str = "key", n: str = "n",
                 order: list[str] | None = None, single_file: bool = False) -> None:
    """Write ``key<TAB>count`` lines; ``order`` names columns of ``df`` to sort by (e.g. rank)."""
    order = order or []
    out = df.select(F.col(key).alias("key"), F.col(n).cast("bigint").alias("n"),
                    *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    if order:
        out = out.orderBy(*[f"_o{i}" for i in range(len(order))])
    if single_file:
        out = out.coalesce(1)
    (out.select("key", "n").write.mode("errorifexists")
     .options(sep="\t", header="false", **_CSV_TEXT).csv(path))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` files written by :func:`write_counts`."""
    return spark.read.csv(path, schema=COUNT_SCHEMA, sep="\t", header=False, mode="FAILFAST",
                          multiLine=True, **_CSV_TEXT)


def write_edges(edges: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``user_id,product_id,score`` lines without a header.

    ``single_file`` writes one data file sorted by ``user_id, product_id`` in binary
    string order.
    """
    out = edges.select("user_id", "product_id", F.col("score").cast("double"))
    if single_file:
        out = out.orderBy("user_id", "product_id").coalesce(1)
    out.write.mode("errorifexists").options(header="false", **_CSV_TEXT).csv(path)


def read_edge_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV edge folder written by :func:`write_edges`, with an explicit schema."""
    return spark.read.csv(path, schema=EDGE_SCHEMA, header=False, mode="FAILFAST",
                          multiLine=True, **_CSV_TEXT)
