"""Catalogue jobs over the ``movies`` and ``tags`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.functions.tokens import split_tokens
from trustgraph.operators import approx, catalog
from trustgraph.operators import tags as tagging
from trustgraph.operators.lineage import materialize
from trustgraph.plans._io import out_dir, table
from trustgraph.sources.text_io import read_counts, write_counts


def genre_ranking(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Genres from rarest to commonest; also written as ``genre<TAB>count`` lines in rank order."""
    ranking = catalog.genre_ranking(table(spark, base, "movies"))
    write_counts(ranking, f"{out_dir(spark, out, 'genre-ranking')}/counts", key="genre",
                 order=["rank"])
    return ranking


def tag_ranking(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Tags from rarest to commonest; also written as ``tag<TAB>count`` lines in rank order."""
    ranking = catalog.tag_ranking(table(spark, base, "tags"))
    write_counts(ranking, f"{out_dir(spark, out, 'tag-ranking')}/counts", key="tag",
                 order=["rank"])
    return ranking


def most_frequent_tag(spark: SparkSession, base: str) -> DataFrame:
    """The single most used tag and its count; ties go to the smaller tag."""
    return catalog.most_frequent_tag(table(spark, base, "tags"))


def top_tags_per_genre(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten tags that users apply most to the movies of each genre."""
    return catalog.top_tags_per_genre(table(spark, base, "movies"), table(spark, base, "tags"), k)


def clean_tags(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each user's tags of each movie once, in their most used spelling; written as a table for later tag jobs."""
    return materialize(tagging.clean_tags(table(spark, base, "tags")), f"{out_dir(spark, out, 'clean-tags')}/tags")


def similar_movies(spark: SparkSession, base: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ten movies whose tags are most like those of each tagged movie of the catalogue."""
    movies = table(spark, base, "movies").select("movie_id")
    return tagging.similar_movies(clean_tags(spark, base, out).join(movies, "movie_id", "left_semi"), k)


def count_genre(spark: SparkSession, base: str, genre: str = catalog.FILM_NOIR) -> DataFrame:
    """How often one genre (Film-Noir by default) occurs, counted exactly and case-sensitively."""
    return catalog.count_genre(table(spark, base, "movies"), genre)


def movies_with_genre(spark: SparkSession, base: str,
                      genre: str = catalog.FILM_NOIR) -> DataFrame:
    """Movies whose genre list holds one exact genre, each listed once."""
    return catalog.movies_with_genre(table(spark, base, "movies"), genre)


def title_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per title, to expose titles that several movies share."""
    return catalog.title_counts(table(spark, base, "movies"))


def distinct_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct non-null title once."""
    return catalog.distinct_titles(table(spark, base, "movies"))


def count_distinct_titles(spark: SparkSession, base: str) -> DataFrame:
    """The exact number of distinct titles in the whole catalogue."""
    return catalog.count_distinct_titles(table(spark, base, "movies"))


def genre_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per genre occurrence of every movie, repeats kept."""
    return catalog.genre_tokens(table(spark, base, "movies"))


def distinct_tag_count(spark: SparkSession, base: str) -> DataFrame:
    """The exact number of different tags after splitting multi-tag entries."""
    return catalog.distinct_tag_count(table(spark, base, "tags"))


def counts_round_trip(spark: SparkSession, base: str, out: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Tag counts written as ``key<TAB>count`` text, then read back with an explicit schema."""
    path = f"{out_dir(spark, out, 'tag-counts')}/counts"
    ranking = catalog.tag_ranking(table(spark, base, "tags"))
    write_counts(ranking, path, key="tag", order=["rank"], single_file=single_file)
    return read_counts(spark, path)


def approx_distinct_titles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct titles (HyperLogLog, about 1% error)."""
    return approx.approx_distinct(table(spark, base, "movies"), "title")


def approx_distinct_tags(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct tag tokens (HyperLogLog, about 1% error)."""
    tokens = table(spark, base, "tags").select(F.explode(split_tokens("tag")).alias("t"))
    return approx.approx_distinct(tokens, "t")


def approx_top_tags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most used tags with counts from mergeable per-partition summaries, in one pass."""
    tokens = table(spark, base, "tags").select(F.explode(split_tokens("tag")).alias("token"))
    return approx.heavy_hitters(tokens, k=k, key="tag")


# --- expected-result SQL (DuckDB dialect) for the exact catalogue jobs ---------------------------

_GENRE_TOKENS = ("SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> ''))"
                 " AS genre FROM movies WHERE genres IS NOT NULL")
_TAG_TOKENS = ("SELECT unnest(list_filter(string_split(tag, '|'), lambda x: x <> '')) AS tag"
               " FROM tags WHERE tag IS NOT NULL")

GENRE_TOKENS_SQL = _GENRE_TOKENS

GENRE_RANKING_SQL = f"""
WITH t AS ({_GENRE_TOKENS}), c AS (SELECT genre, count(*) AS n FROM t GROUP BY genre)
SELECT genre, n, CAST(row_number() OVER (ORDER BY n, genre) AS INTEGER) AS rank FROM c
"""

TAG_RANKING_SQL = f"""
WITH t AS ({_TAG_TOKENS}), c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag)
SELECT tag, n, CAST(row_number() OVER (ORDER BY n, tag) AS INTEGER) AS rank FROM c
"""

GENRE_COUNTS_SQL = (f"WITH t AS ({_GENRE_TOKENS}) SELECT genre, count(*) AS n FROM t"
                    " GROUP BY genre")

TAG_COUNTS_SQL = f"WITH t AS ({_TAG_TOKENS}) SELECT tag AS key, count(*) AS n FROM t GROUP BY tag"

MOST_FREQUENT_TAG_SQL = f"""
WITH t AS ({_TAG_TOKENS})
SELECT tag, count(*) AS n FROM t GROUP BY tag ORDER BY n DESC, tag LIMIT 1
"""

FILM_NOIR_COUNT_SQL = f"""
WITH t AS ({_GENRE_TOKENS})
SELECT genre, count(*) AS n FROM t WHERE genre = 'Film-Noir' GROUP BY genre
"""

FILM_NOIR_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE list_contains(string_split(genres, '|'), 'Film-Noir')
"""

TITLE_COUNTS_SQL = "SELECT title, count(*) AS n FROM movies WHERE title IS NOT NULL GROUP BY title"

DISTINCT_TITLES_SQL = "SELECT DISTINCT title FROM movies WHERE title IS NOT NULL"

COUNT_DISTINCT_TITLES_SQL = "SELECT count(DISTINCT title) AS n FROM movies"

DISTINCT_TAG_COUNT_SQL = f"WITH t AS ({_TAG_TOKENS}) SELECT count(DISTINCT tag) AS n FROM t"

TOP_TAGS_PER_GENRE_SQL = """
WITH genres AS (SELECT DISTINCT movie_id, genre FROM (
       SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''),
     used AS (SELECT movie_id, tag FROM (
       SELECT movie_id, unnest(string_split(tag, '|')) AS tag FROM tags) WHERE tag <> ''),
     counts AS (SELECT genre, tag, count(*) AS n FROM used JOIN genres USING (movie_id) GROUP BY ALL),
     ranked AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n DESC, tag) AS rank, tag, n FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

CLEAN_TAGS_SQL = r"""
WITH tokens AS (
  SELECT user_id, movie_id, "timestamp" AS made, trim(regexp_replace(x, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS spelling
  FROM (SELECT user_id, movie_id, "timestamp", unnest(string_split(tag, '|')) AS x FROM tags)),
used AS (SELECT lower(spelling) AS any_case, spelling, count(*) AS n FROM tokens WHERE spelling <> '' GROUP BY ALL),
best AS (SELECT any_case, spelling AS tag FROM used
         QUALIFY row_number() OVER (PARTITION BY any_case ORDER BY n DESC, spelling) = 1)
SELECT user_id, movie_id, tag, min(made) AS first_tagged
FROM tokens JOIN best ON lower(spelling) = any_case GROUP BY user_id, movie_id, tag
"""
