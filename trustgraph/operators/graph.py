"""Building the signed user-product rating graph from reviews.

A review is valid when its stars are present and within [1, 5]; invalid reviews are set
aside with a reason *before* pairs are counted.  Each valid review is a rating of the
pair (reviewer, product) with ``score = 2 * (stars - 1) / 4 - 1``.  A pair becomes an edge
only when it has exactly one valid rating: every copy of a repeated pair is dropped, even
identical copies, because a repeated rating cannot be trusted as one opinion.

Plan shape: scan -> project -> partial aggregate by pair -> exchange on the pair ->
final aggregate -> filter ``n = 1``.  Pairs are never skewed (a hot product spreads over
many reviewers), and the map-side partial aggregate ships at most one row per pair and
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgraph.functions.ratings import HIGH_STARS, LOW_STARS, rating_is_valid, signed_score

REVIEW_USER = "reviewer_id"
REVIEW_PRODUCT = "asin"
REVIEW_STARS = "overall"


def split_reviews(reviews: DataFrame, low: float = LOW_STARS,
                  high: float = HIGH_STARS) -> tuple[DataFrame, DataFrame]:
    """(ratings, rejects).

    ``ratings``: ``user_id, product_id, stars, score`` for each valid review.
    ``rejects``: the invalid reviews, all columns kept, plus ``reason``
    (``missing_rating`` or ``out_of_range``).
    """
    ok = rating_is_valid(REVIEW_STARS, low, high)
    ratings = reviews.where(ok).select(
        F.col(REVIEW_USER).alias("user_id"), F.col(REVIEW_PRODUCT).alias("product_id"),
        F.col(REVIEW_STARS).alias("stars"), signed_score(REVIEW_STARS, low, high).alias("score"))
    rejects = reviews.where(~ok).withColumn(
        "reason", F.when(F.col(REVIEW_STARS).isNull(), "missing_rating").otherwise("out_of_range"))
    return ratings, rejects


def pair_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, product_id, score_sum, n`` per rated pair; identical copies count apart."""
    return ratings.groupBy("user_id", "product_id").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n"))


def edges_from_ratings(ratings: DataFrame) -> DataFrame:
    """Edges ``user_id, product_id, score``: the pairs rated exactly once."""
    return (pair_stats(ratings).where(F.col("n") == 1)
            .select("user_id", "product_id", F.col("score_sum").alias("score")))


def build_rating_graph(reviews: DataFrame, low: float = LOW_STARS,
                       high: float = HIGH_STARS) -> DataFrame:
    """Typed reviews -> unique signed edges."""
    ratings, _ = split_reviews(reviews, low, high)
    return edges_from_ratings(ratings)


def feed_ratings(parsed_feed: DataFrame, low: float = LOW_STARS,
                 high: float = HIGH_STARS) -> DataFrame:
    """Parsed feed rows -> ratings ``user_id, product_id, stars, score``."""
    return parsed_feed.select("user_id", "product_id", "stars",
                              signed_score("stars", low, high).alias("score"))


def repeated_pairs(reviews: DataFrame, low: float = LOW_STARS, high: float = HIGH_STARS) -> DataFrame:
    """Audit of the pairs the graph build drops: pairs with two or more valid reviews.

    ``user_id, product_id, n, min_score, max_score, identical``; ``identical`` is true when
    all of the pair's valid reviews are equal in every column.  Rows are compared by two
    64-bit hashes, so one map-side combined aggregate of narrow rows finds everything.
    """
    scored = reviews.where(rating_is_valid(REVIEW_STARS, low, high)).select(
        F.col(REVIEW_USER).alias("user_id"), F.col(REVIEW_PRODUCT).alias("product_id"),
        signed_score(REVIEW_STARS, low, high).alias("score"), *_row_hashes(reviews))
    same = (F.min("_h0") == F.max("_h0")) & (F.min("_h1") == F.max("_h1"))
    return (scored.groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), same.alias("identical"))
            .where(F.col("n") >= 2))


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two hashes of all columns.  Hashing skips nulls, so where they are is hashed as well."""
    nulls = [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(*df.columns, *nulls).alias("_h0"),
            F.xxhash64(*nulls, *reversed(df.columns)).alias("_h1")]


def vertex_degrees(edges: DataFrame, key: str) -> DataFrame:
    """``key, n_edges`` for every vertex on that side of the graph; none is isolated."""
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias("n_edges"))


def graph_summary(reviews: DataFrame, low: float = LOW_STARS,
                  high: float = HIGH_STARS) -> DataFrame:
    """One-row census: ``rows, valid, pairs, edges, users, products``.

    One pass: rows are aggregated per pair (valid or not) with the valid count alongside,
    then a single global aggregate derives every figure.
    """
    ok = rating_is_valid(REVIEW_STARS, low, high)
    per_pair = (reviews.groupBy(F.col(REVIEW_USER).alias("u"), F.col(REVIEW_PRODUCT).alias("p"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("valid")))
    edge = F.col("valid") == 1
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid"),
        F.count_if(F.col("valid") > 0).cast("bigint").alias("pairs"),
        F.count_if(edge).cast("bigint").alias("edges"),
        F.count_distinct(F.when(edge, F.col("u"))).cast("bigint").alias("users"),
        F.count_distinct(F.when(edge, F.col("p"))).cast("bigint").alias("products"),
    )
