"""Counting a movie catalogue: genres, tags and titles.

Genres and tags are pipe-separated lists; every non-empty token counts, exactly as
written, repeats included (see :mod:`trustgraph.functions.tokens`).  Counting is a
``groupBy(token).count()``: the explode runs inside the scan's stage and the map-side
partial aggregate collapses a popular token to one row per partition before the shuffle.
Ranks are assigned by a distributed sort (:func:`trustgraph.operators.ranking.rank_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgraph.functions.tokens import explode_tokens, filter_by_token, split_tokens
from trustgraph.operators.ranking import rank_rows

FILM_NOIR = "Film-Noir"


def genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per genre occurrence: ``movie_id, genre``."""
    return explode_tokens(movies, "genres", "genre", keep=("movie_id",))


def token_counts(df: DataFrame, col: str, alias: str) -> DataFrame:
    """``alias, n``: occurrences of every non-empty token of ``col``."""
    return (explode_tokens(df, col, alias).groupBy(alias)
            .agg(F.count(F.lit(1)).alias("n")))


def genre_counts(movies: DataFrame) -> DataFrame:
    return token_counts(movies, "genres", "genre")


def tag_counts(tags: DataFrame) -> DataFrame:
    return token_counts(tags, "tag", "tag")


def rank_counts(counts: DataFrame, key: str) -> DataFrame:
    """``key, n, rank``: rank 1 is the rarest; ties in n go to the smaller key (binary order)."""
    return rank_rows(counts, ["n", key]).select(key, "n", "rank")


def genre_ranking(movies: DataFrame) -> DataFrame:
    """Genres from rarest to commonest: ``genre, n, rank``."""
    return rank_counts(genre_counts(movies), "genre")


def tag_ranking(tags: DataFrame) -> DataFrame:
    """Tags from rarest to commonest: ``tag, n, rank``."""
    return rank_counts(tag_counts(tags), "tag")


def count_genre(movies: DataFrame, genre: str = FILM_NOIR) -> DataFrame:
    """``genre, n``: occurrences of one genre, case-sensitive; no row if it never occurs.

    Movies are first filtered on the token list (the filter runs before the explode), so
    only matching movies are exploded and counted.
    """
    matches = filter_by_token(movies, "genres", genre)
    return (explode_tokens(matches, "genres", "genre").where(F.col("genre") == F.lit(genre))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))


def movies_with_genre(movies: DataFrame, genre: str = FILM_NOIR) -> DataFrame:
    """Movies whose genre list holds ``genre`` exactly, each once, columns unchanged."""
    return filter_by_token(movies, "genres", genre).select("movie_id", "title", "genres")


def top_tags_per_genre(movies: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """``genre, rank, tag, n``: the ``k`` tags applied most to the movies of each genre.

    A tag counts once for each distinct genre of its movie.  Tags are counted per movie before
    the join, so a popular movie brings one row per tag; of each genre, only the best ``k`` of
    every task reach the final ranking.
    """
    genres = genre_tokens(movies).distinct()
    per_movie = explode_tokens(tags, "tag", "tag", keep=("movie_id",)).groupBy("movie_id", "tag").agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_movie.join(genres, "movie_id").groupBy("genre", "tag").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("genre").orderBy(F.desc("n"), "tag")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("genre", "rank", "tag", "n"))


def title_counts(movies: DataFrame) -> DataFrame:
    """``title, n``: rows per distinct non-null title (case and white space matter)."""
    return (movies.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_titles(movies: DataFrame) -> DataFrame:
    """Each distinct non-null title once."""
    return movies.where(F.col("title").isNotNull()).select("title").distinct()


def count_distinct_titles(movies: DataFrame, col: str = "title") -> DataFrame:
    """One row ``n``: exact number of distinct non-null titles; 0 for an empty catalogue."""
    return movies.agg(F.count_distinct(F.col(col)).cast("bigint").alias("n"))


def distinct_tag_count(tags: DataFrame) -> DataFrame:
    """One row ``n``: exact number of distinct tag tokens."""
    return (tags.select(F.explode(split_tokens("tag")).alias("t"))
            .agg(F.count_distinct("t").cast("bigint").alias("n")))


def most_frequent_tag(tags: DataFrame) -> DataFrame:
    """One row ``tag, n``: the commonest tag, ties to the smaller tag; no row without tags."""
    return tag_counts(tags).orderBy(F.desc("n"), F.asc("tag")).limit(1)
