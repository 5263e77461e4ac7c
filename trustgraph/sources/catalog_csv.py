"""Raw catalogue CSV lines: ``movies-*.csv`` and ``tags-*.csv`` files.

Each line is one record.  A trailing carriage return and a leading byte-order mark are
removed; line 1 of each file is its header; empty lines are skipped.  Fields are
comma-separated.  A field that starts with a double quote runs to the closing quote, with
``""`` standing for ``"``, and the closing quote must end the line or precede a comma;
other fields are taken verbatim, spaces kept.  An empty unquoted field is null, an empty
quoted one is ``''``.

The field grammar is one regular expression per record layout, evaluated on the JVM with
possessive quantifiers so that long quoted fields cannot make the matcher backtrack.
Lines that do not match, or whose integer fields are not decimal integers within bigint
range, are set aside as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.functions.tokens import select_field
from trustgraph.sources.text_io import read_numbered_lines

MOVIE_FILES = r"(^|/)movies-[^/]*\.csv$"
TAG_FILES = r"(^|/)tags-[^/]*\.csv$"

_FIELD = r'("(?:[^"]++|"")*+"|(?:[^",][^,]*+)?)'
_INTEGER = r"^[+-]?[0-9]+\z"


def _record_pattern(n_fields: int) -> str:
    return "^" + ",".join([_FIELD] * n_fields) + r"\z"


def clean_line(value: str | Column = "value") -> Column:
    """The line without one trailing carriage return and without a leading byte-order mark."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.regexp_replace(v, "\r\\z", ""), "^\ufeff", "")


def _unquote(field: Column) -> Column:
    """Quoted field -> its text with ``""`` undoubled; empty unquoted field -> null."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def _as_bigint(field: Column) -> Column:
    text = _unquote(field)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _parse(lines: DataFrame, files: str, n_fields: int) -> DataFrame:
    """Lines of the matching files with ``_kind`` in header / empty / record and raw fields."""
    pattern = _record_pattern(n_fields)
    clean = clean_line("value")
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(F.col("_clean") == "", "empty")
            .otherwise("record"))
    staged = (lines.where(F.col("file_name").rlike(files))
              .withColumn("_clean", clean)
              .withColumn("_kind", kind))
    fields = [F.regexp_extract("_clean", pattern, i + 1).alias(f"_f{i}") for i in range(n_fields)]
    record = F.struct(F.col("_clean").rlike(pattern).alias("_match"), *fields)
    # The one-row generator keeps later filters above it, so each field is extracted once.
    return staged.select("*", F.inline(F.array(record)))


def _movie_rows(lines: DataFrame) -> DataFrame:
    s = _parse(lines, MOVIE_FILES, 3)
    s = s.withColumn("movie_id", _as_bigint(F.col("_f0")))
    return s.withColumn("_valid", F.col("_match") & F.col("movie_id").isNotNull())


def _tag_rows(lines: DataFrame) -> DataFrame:
    s = _parse(lines, TAG_FILES, 4)
    s = (s.withColumn("user_id", _as_bigint(F.col("_f0")))
         .withColumn("movie_id", _as_bigint(F.col("_f1")))
         .withColumn("timestamp", _as_bigint(F.col("_f3"))))
    valid = (F.col("_match") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
             & F.col("timestamp").isNotNull())
    return s.withColumn("_valid", valid)


def parse_movie_csv(lines: DataFrame) -> DataFrame:
    """Typed movies ``file_name, line_no, movie_id, title, genres`` from ``movies-*.csv`` lines."""
    s = _movie_rows(lines)
    return (s.where((F.col("_kind") == "record") & F.col("_valid"))
            .select("file_name", "line_no", "movie_id",
                    _unquote(F.col("_f1")).alias("title"), _unquote(F.col("_f2")).alias("genres")))


def parse_tag_csv(lines: DataFrame) -> DataFrame:
    """Typed tags ``file_name, line_no, user_id, movie_id, tag, timestamp`` from ``tags-*.csv``."""
    s = _tag_rows(lines)
    return (s.where((F.col("_kind") == "record") & F.col("_valid"))
            .select("file_name", "line_no", "user_id", "movie_id",
                    _unquote(F.col("_f2")).alias("tag"), "timestamp"))


def catalog_csv_rejects(lines: DataFrame) -> DataFrame:
    """Record lines that neither reader accepts, unchanged (carriage return included)."""
    def rejects(s: DataFrame) -> DataFrame:
        return (s.where((F.col("_kind") == "record") & ~F.col("_valid"))
                .select("file_name", "line_no", "value"))
    return rejects(_movie_rows(lines)).unionByName(rejects(_tag_rows(lines)))


def quote_blind_fields(lines: DataFrame) -> DataFrame:
    """Second and last comma-separated pieces of every ``movies-*.csv`` line, quotes ignored.

    Header and empty lines are included; only one trailing carriage return is removed.
    This is the reading of a plain ``split(",")``: a quoted title holding a comma is cut.
    """
    v = F.regexp_replace(F.col("value"), "\r\\z", "")
    return (lines.where(F.col("file_name").rlike(MOVIE_FILES))
            .select("file_name", "line_no",
                    select_field(v, 1).alias("title_field"),
                    select_field(v, -1).alias("last_field")))



def read_movies(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(movies, rejects) from ``movies-*.csv`` files under ``path``."""
    lines = read_numbered_lines(spark, path)
    return parse_movie_csv(lines), catalog_csv_rejects(lines.where(
        F.col("file_name").rlike(MOVIE_FILES)))


def read_tags(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(tags, rejects) from ``tags-*.csv`` files under ``path``."""
    lines = read_numbered_lines(spark, path)
    return parse_tag_csv(lines), catalog_csv_rejects(lines.where(
        F.col("file_name").rlike(TAG_FILES)))
