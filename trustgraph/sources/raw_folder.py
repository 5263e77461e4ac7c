"""A folder of raw files of several kinds, loaded into typed tables with a report on each file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators.lineage import materialize
from trustgraph.sources.catalog_csv import catalog_csv_rejects, parse_movie_csv, parse_tag_csv
from trustgraph.sources.edges import invalid_edge_lines, parse_edge_lines
from trustgraph.sources.feed import invalid_review_lines, parse_review_feed
from trustgraph.sources.text_io import read_numbered_lines

#: For each kind of file, which its name begins with: how to parse its lines, and which it rejects.
KINDS = {
    "reviews": (parse_review_feed, invalid_review_lines),
    "edges": (lambda lines: parse_edge_lines(lines, strict=False), invalid_edge_lines),
    "movies": (parse_movie_csv, catalog_csv_rejects),
    "tags": (parse_tag_csv, catalog_csv_rejects),
}


def load_raw_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the files under ``path`` into tables under the new folder ``out``.

    Writes ``out/reviews``, ``edges``, ``movies`` and ``tags``, and ``out/rejects`` with the file,
    number and text of each line that its reader cannot accept.  Files of other names are not read.
    ``out/lines`` has all lines with their numbers: the files are read for it alone, and the tables
    and the report are made from it.
    Returns one row for each file that has lines: ``file_name, kind, lines, loaded, rejected,
    first_rejected``.  Headers and lines that a reader skips count in ``lines`` only.
    """
    # The files are looked up before anything is written, as ``out`` may be in their folder.
    lines = {kind: read_numbered_lines(spark, path, names=f"{kind}*") for kind in KINDS}
    for kind, (parse, reject) in KINDS.items():
        own = materialize(lines[kind], f"{out}/lines/kind={kind}")
        parse(own).write.mode("errorifexists").parquet(f"{out}/{kind}")
        (reject(own).select("file_name", "line_no", "value").write.mode("errorifexists").parquet(f"{out}/rejects/kind={kind}"))
    counts = spark.read.parquet(f"{out}/lines").groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("lines"))
    rejected = (spark.read.parquet(f"{out}/rejects").groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("rejected"), F.min("line_no").alias("first_rejected")))
    typed = [spark.read.parquet(f"{out}/{kind}") for kind in KINDS]
    loaded = reduce(DataFrame.union, (t.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
                                      for t in typed if "file_name" in t.columns))
    none = F.lit(0).cast("bigint")
    found = (counts.join(rejected, "file_name", "left").join(loaded, "file_name", "left")
             .withColumn("rejected", F.coalesce("rejected", none)))
    # Every line of an edge file is an edge or rejected.
    of_file = F.when(F.col("kind") == "edges", F.col("lines") - F.col("rejected")).otherwise(F.coalesce("loaded", none))
    return found.select("file_name", "kind", "lines", of_file.alias("loaded"), "rejected", "first_rejected")
