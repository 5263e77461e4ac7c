"""Jobs over raw catalogue CSV lines (``catalog_lines``: ``file_name, line_no, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators import catalog
from trustgraph.plans._io import out_dir, table
from trustgraph.sources import catalog_csv
from trustgraph.sources.text_io import write_counts


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "catalog_lines")


def parse_movie_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed movies from raw movie CSV lines, quotes honoured; broken lines left out."""
    return catalog_csv.parse_movie_csv(_lines(spark, base))


def parse_tag_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed tags from raw tag CSV lines, quotes honoured; broken lines left out."""
    return catalog_csv.parse_tag_csv(_lines(spark, base))


def catalog_csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of the catalogue CSV readers: lines neither reader accepts."""
    return catalog_csv.catalog_csv_rejects(_lines(spark, base))


def quote_blind_fields(spark: SparkSession, base: str) -> DataFrame:
    """Second and last comma-separated fields of movie lines, quotes ignored (a blind split)."""
    return catalog_csv.quote_blind_fields(_lines(spark, base))


def quote_blind_distinct_titles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct titles as a blind comma split sees them (headers counted, quoted titles cut)."""
    fields = catalog_csv.quote_blind_fields(_lines(spark, base))
    return fields.agg(F.count_distinct("title_field").cast("bigint").alias("n"))


def count_distinct_titles_from_csv(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct titles straight from raw movie CSV lines."""
    return catalog.count_distinct_titles(catalog_csv.parse_movie_csv(_lines(spark, base)))


def _ranking_from_csv(spark: SparkSession, base: str, out: str | None, kind: str) -> DataFrame:
    lines = _lines(spark, base)
    folder = out_dir(spark, out, f"{kind}-ranking-csv")
    catalog_csv.catalog_csv_rejects(lines).write.mode("errorifexists").parquet(
        f"{folder}/rejects")
    if kind == "genre":
        ranking = catalog.genre_ranking(catalog_csv.parse_movie_csv(lines))
    else:
        ranking = catalog.tag_ranking(catalog_csv.parse_tag_csv(lines))
    write_counts(ranking, f"{folder}/counts", key=kind, order=["rank"])
    return ranking


def genre_ranking_from_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Genre ranking straight from movie CSV lines; rejected lines are quarantined."""
    return _ranking_from_csv(spark, base, out, "genre")


def tag_ranking_from_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Tag ranking straight from tag CSV lines; rejected lines are quarantined."""
    return _ranking_from_csv(spark, base, out, "tag")


# --- expected-result SQL (DuckDB dialect, RE2 regular expressions) -------------------------------

_FIELD_RE2 = '("(?:[^"]|"")*"|(?:[^",][^,]*)?)'
_MOVIE_RE2 = "^" + ",".join([_FIELD_RE2] * 3) + "$"
_TAG_RE2 = "^" + ",".join([_FIELD_RE2] * 4) + "$"


def _lines_sql(files: str) -> str:
    return f"""SELECT file_name, line_no, value,
      regexp_replace(regexp_replace(value, '\\r$', ''), '^\\x{{FEFF}}', '') AS v
    FROM catalog_lines WHERE regexp_matches(file_name, '{files}')"""


def _unquote_sql(f: str) -> str:
    return (f"CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:length({f}) - 1], '\"\"', '\"')"
            f" WHEN {f} = '' THEN NULL ELSE {f} END")


def _int_sql(f: str) -> str:
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS BIGINT) END"


PARSE_MOVIE_CSV_SQL = f"""
WITH l AS ({_lines_sql('(^|/)movies-[^/]*[.]csv$')}),
m AS (SELECT *, regexp_matches(v, '{_MOVIE_RE2}') AS ok,
        regexp_extract(v, '{_MOVIE_RE2}', 1) AS f0, regexp_extract(v, '{_MOVIE_RE2}', 2) AS f1,
        regexp_extract(v, '{_MOVIE_RE2}', 3) AS f2
      FROM l WHERE line_no <> 1 AND v <> '')
SELECT file_name, line_no, {_int_sql('f0')} AS movie_id, {_unquote_sql('f1')} AS title,
       {_unquote_sql('f2')} AS genres
FROM m WHERE ok AND {_int_sql('f0')} IS NOT NULL
"""

PARSE_TAG_CSV_SQL = f"""
WITH l AS ({_lines_sql('(^|/)tags-[^/]*[.]csv$')}),
m AS (SELECT *, regexp_matches(v, '{_TAG_RE2}') AS ok,
        regexp_extract(v, '{_TAG_RE2}', 1) AS f0, regexp_extract(v, '{_TAG_RE2}', 2) AS f1,
        regexp_extract(v, '{_TAG_RE2}', 3) AS f2, regexp_extract(v, '{_TAG_RE2}', 4) AS f3
      FROM l WHERE line_no <> 1 AND v <> '')
SELECT file_name, line_no, {_int_sql('f0')} AS user_id, {_int_sql('f1')} AS movie_id,
       {_unquote_sql('f2')} AS tag, {_int_sql('f3')} AS timestamp
FROM m WHERE ok AND {_int_sql('f0')} IS NOT NULL AND {_int_sql('f1')} IS NOT NULL
  AND {_int_sql('f3')} IS NOT NULL
"""

CATALOG_CSV_REJECTS_SQL = f"""
WITH l AS (SELECT file_name, line_no, value,
             regexp_replace(regexp_replace(value, '\\r$', ''), '^\\x{{FEFF}}', '') AS v
           FROM catalog_lines
           WHERE regexp_matches(file_name, '(^|/)(movies|tags)-[^/]*[.]csv$'))
SELECT file_name, line_no, value FROM l
WHERE line_no <> 1 AND v <> ''
  AND (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ({PARSE_MOVIE_CSV_SQL}))
  AND (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ({PARSE_TAG_CSV_SQL}))
"""

QUOTE_BLIND_FIELDS_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(value, '\\r$', ''), ',') AS p
           FROM catalog_lines WHERE regexp_matches(file_name, '(^|/)movies-[^/]*[.]csv$'))
SELECT file_name, line_no, CASE WHEN len(p) >= 2 THEN p[2] END AS title_field,
       p[len(p)] AS last_field FROM l
"""

QUOTE_BLIND_DISTINCT_TITLES_SQL = (
    f"SELECT count(DISTINCT title_field) AS n FROM ({QUOTE_BLIND_FIELDS_SQL})")

COUNT_DISTINCT_TITLES_FROM_CSV_SQL = (
    f"SELECT count(DISTINCT title) AS n FROM ({PARSE_MOVIE_CSV_SQL})")

GENRE_RANKING_FROM_CSV_SQL = f"""
WITH t AS (SELECT unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre
           FROM ({PARSE_MOVIE_CSV_SQL}) WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS n FROM t GROUP BY genre)
SELECT genre, n, CAST(row_number() OVER (ORDER BY n, genre) AS INTEGER) AS rank FROM c
"""

TAG_RANKING_FROM_CSV_SQL = f"""
WITH t AS (SELECT unnest(list_filter(string_split(tag, '|'), lambda x: x <> '')) AS tag
           FROM ({PARSE_TAG_CSV_SQL}) WHERE tag IS NOT NULL),
c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag)
SELECT tag, n, CAST(row_number() OVER (ORDER BY n, tag) AS INTEGER) AS rank FROM c
"""
