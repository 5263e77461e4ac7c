"""Edge-list text: one signed rating ``user, product, score`` per line.

Two layouts occur and are read alike: the plain ``u1,p1,1.0`` and the quoted
`` "u1", "p1",<TAB>1.0`` that older graph builds wrote.  Each of the three comma-separated
fields loses the spaces and tabs around it, then one pair of enclosing double quotes
around an id.  Ids keep everything else (leading zeros, colons, case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def _strip_blank(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def _strip_quotes(c: Column) -> Column:
    return F.regexp_replace(c, r'(?s)^"(.*)"$', "$1")


#: A decimal number; a cast alone also takes NaN, Infinity and 1.0d.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _split_edge(lines: DataFrame, value: str) -> DataFrame:
    parts = F.split(F.col(value), ",", -1)
    score_text = _strip_blank(F.get(parts, 2))
    return (lines
            .withColumn("_n", F.size(parts))
            .withColumn("_user", _strip_quotes(_strip_blank(F.get(parts, 0))))
            .withColumn("_product", _strip_quotes(_strip_blank(F.get(parts, 1))))
            .withColumn("_score", F.when(score_text.rlike(_NUMBER), score_text.try_cast("double")))
            .withColumn("_bad", (F.col("_n") != 3) | F.col("_score").isNull()))


def parse_edge_lines(lines: DataFrame, value: str = "value", strict: bool = True) -> DataFrame:
    """Typed edges ``user_id, product_id, score``, one per line.

    With ``strict`` a line without exactly three fields, or whose score is not a number,
    fails the job with the line in the message; otherwise such lines are left out
    (``validate_edge_lines`` counts them).
    """
    s = _split_edge(lines, value)
    if strict:
        origin = [F.col(c).cast("string") for c in ("file_name", "line_no") if c in lines.columns]
        where = F.concat_ws(":", *origin) if origin else F.lit("")
        fail = F.raise_error(F.concat(F.lit("malformed edge line "), where, F.lit(": "),
                                      F.coalesce(F.col(value), F.lit("<null>"))))
        # A filter, so that the check stays whatever columns are read.
        s = s.where(F.when(F.col("_bad"), fail.cast("boolean")).otherwise(True))
    return (s.where(~F.col("_bad"))
            .select(F.col("_user").alias("user_id"), F.col("_product").alias("product_id"),
                    F.col("_score").alias("score")))


def invalid_edge_lines(lines: DataFrame) -> DataFrame:
    """The lines that are no edge, blank ones included: ``file_name, line_no, value``."""
    return _split_edge(lines, "value").where("_bad").select("file_name", "line_no", "value")


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read edge-list text files (either layout) from ``path``; splittable, so a malformed
    line is reported by file name without its line number."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    return parse_edge_lines(lines, strict=strict)


def validate_edge_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One-row health check of an edge file before scoring.

    ``lines``, ``bad_lines`` (not three fields or score not a number), ``edges`` (distinct
    pairs among good lines), ``repeated_pairs`` (pairs on more than one good line),
    ``out_of_range`` (good lines with score outside [-1, 1]), ``users`` and ``products``.
    Computed with one shuffle, keyed by pair, after map-side partial aggregation.
    """
    s = _split_edge(lines, value)
    per_pair = (s.groupBy(F.when(~F.col("_bad"), F.col("_user")).alias("u"),
                          F.when(~F.col("_bad"), F.col("_product")).alias("p"),
                          F.col("_bad").alias("bad"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(~F.col("_score").between(-1.0, 1.0)).alias("oor")))
    good = ~F.col("bad")
    return per_pair.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("lines"))), F.lit(0)).cast("bigint")
        .alias("bad_lines"),
        F.count_if(good).cast("bigint").alias("edges"),
        F.count_if(good & (F.col("lines") > 1)).cast("bigint").alias("repeated_pairs"),
        F.coalesce(F.sum(F.when(good, F.col("oor"))), F.lit(0)).cast("bigint")
        .alias("out_of_range"),
        F.count_distinct(F.when(good, F.col("u"))).alias("users"),
        F.count_distinct(F.when(good, F.col("p"))).alias("products"),
    )
