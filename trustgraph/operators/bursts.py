"""The days in which a product drew most reviews, to expose bought praise and organised attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgraph.functions.ratings import rating_is_valid, signed_score
from trustgraph.operators.graph import REVIEW_PRODUCT, REVIEW_STARS, REVIEW_USER

SECONDS_A_DAY = 86_400


def review_bursts(reviews: DataFrame, days: int = 7) -> DataFrame:
    """``product_id, first_day, n, n_edges, burst_score, other_score`` for every product of the rating graph.

    The burst is the span of ``days`` days with most edges, the earliest of equal ones.  Edges are added
    up by day first, so even the most popular product brings one row a day into the window.
    """
    day = F.floor(F.col("unix_review_time") / SECONDS_A_DAY)
    by_day = (reviews.where(rating_is_valid(REVIEW_STARS)).groupBy(REVIEW_USER, F.col(REVIEW_PRODUCT).alias("product_id"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(signed_score(REVIEW_STARS)).alias("score"), F.min(day).alias("day"))
              .where("n = 1").groupBy("product_id", "day").agg(F.sum("n").alias("n"), F.sum("score").alias("score")))
    span = Window.partitionBy("product_id").orderBy("day").rangeBetween(0, days - 1)
    spans = by_day.select("product_id", "n", "score", F.struct(
        F.sum("n").over(span).alias("n"), (-F.col("day")).alias("before"), F.sum("score").over(span).alias("score")).alias("span"))
    found = spans.groupBy("product_id").agg(F.max("span").alias("burst"), F.sum("n").alias("n_edges"), F.sum("score").alias("score"))
    others = F.nullif(F.col("n_edges") - F.col("burst.n"), F.lit(0))
    return found.select("product_id", F.date_from_unix_date((-F.col("burst.before")).cast("int")).alias("first_day"),
                        F.col("burst.n").alias("n"), "n_edges", (F.col("burst.score") / F.col("burst.n")).alias("burst_score"),
                        ((F.col("score") - F.col("burst.score")) / others).alias("other_score"))
