"""Jobs on what reviews reveal beyond the fraud scores: bursts, reviewers in step, and scores to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators import bursts, coordination, prediction
from trustgraph.operators.graph import build_rating_graph
from trustgraph.plans._io import table

# 2014-01-01 00:00:00 UTC as seconds since 1970: reviews loaded before it are learned from.
LEARN_UNTIL_SECONDS = 1388534400


def review_bursts(spark: SparkSession, base: str) -> DataFrame:
    """The seven days in which each product drew most reviews, and how their scores differ from the rest."""
    return bursts.review_bursts(table(spark, base, "reviews"))


def coordinated_reviewers(spark: SparkSession, base: str, min_common: int = 3) -> DataFrame:
    """Groups of reviewers who rate at least ``min_common`` of the same products, always alike."""
    return coordination.coordinated_groups(build_rating_graph(table(spark, base, "reviews")), min_common)


def predict_ratings(spark: SparkSession, base: str, until_seconds: int = LEARN_UNTIL_SECONDS) -> DataFrame:
    """The score to expect for every pair first reviewed at or after a date, learned from the reviews before it."""
    reviews = table(spark, base, "reviews")
    early = F.col("loaded_at") < F.timestamp_seconds(F.lit(until_seconds))
    pair = [F.col("reviewer_id").alias("user_id"), F.col("asin").alias("product_id")]
    new = reviews.groupBy(*pair).agg(F.bool_or(early).alias("known")).where("NOT known").select("user_id", "product_id")
    return prediction.predict_scores(build_rating_graph(reviews.where(early)), new)


# --- expected-result SQL (DuckDB dialect) ---------------------------------------------------------

REVIEW_BURSTS_SQL = """
WITH edges AS (
  SELECT asin AS product_id, CAST(floor(min(unix_review_time) / 86400) AS BIGINT) AS day, (sum(overall) - 3) / 2 AS score
  FROM reviews WHERE overall BETWEEN 1 AND 5 GROUP BY reviewer_id, asin HAVING count(*) = 1),
spans AS (
  SELECT d.product_id, d.day, count(*) AS n, sum(e.score) AS score
  FROM (SELECT DISTINCT product_id, day FROM edges) d
  JOIN edges e ON e.product_id = d.product_id AND e.day BETWEEN d.day AND d.day + 6 GROUP BY ALL),
bursts AS (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, day) = 1),
totals AS (SELECT product_id, count(*) AS n_edges, sum(score) AS total FROM edges GROUP BY product_id)
SELECT product_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS first_day, n, n_edges, score / n AS burst_score,
       CASE WHEN n_edges > n THEN (total - score) / (n_edges - n) END AS other_score
FROM bursts JOIN totals USING (product_id)
"""

COORDINATED_REVIEWERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT reviewer_id AS u, asin AS p, sum(overall) AS s
  FROM reviews WHERE overall BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) = 1),
links AS (
  SELECT a.u AS a, b.u AS b FROM edges a JOIN edges b ON a.p = b.p AND a.u <> b.u
  GROUP BY ALL HAVING count(*) >= 3 AND bool_and(a.s = b.s)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS user_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT group_id, user_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = user_id) AS n_links
FROM groups
"""
