"""Predicting how a reviewer will rate a product, from how the product is rated and how the reviewer rates.

A product's effect is how far its scores lie from the mean.  A reviewer adds a habit of their own (some
are generous) and a leaning: how strongly they follow what others think of a product, negative for those
who rate against the crowd.  Every effect is pulled towards zero where few ratings support it.  How
strongly is learned too: an effect is real as far as two ratings that share it agree with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgraph.operators.lineage import materialize
from trustgraph.operators.skew import find_hot_keys, salted_join
from trustgraph.session import new_work_dir

#: Stands for "no such effect" where ratings that share one do not agree at all.
NO_EFFECT = 1e12


def _agreement(total: str, squares: str) -> Column:
    """Mean product of two ratings of one group, over groups weighted by their ratings."""
    several = F.col("n") > 1
    pairs = (F.col(total) * F.col(total) - F.col(squares)) / F.nullif(F.col("n") - 1, F.lit(0))
    return F.sum(F.when(several, pairs)) / F.nullif(F.sum(F.when(several, F.col("n"))), F.lit(0))


def _prior(noise: float | None, effect: float | None) -> float:
    """How many ratings without the effect weigh as much as what is known of its size."""
    return min(max(noise, 0.0) / effect, NO_EFFECT) if noise is not None and effect is not None and effect > 0 else NO_EFFECT


def predict_scores(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_id, product_id, predicted_score`` in [-1, 1] for every row of ``pairs``; none without edges."""
    spark = edges.sparkSession
    edges = materialize(edges, new_work_dir(spark, "known-ratings"))
    pairs = materialize(pairs, new_work_dir(spark, "pairs-to-predict"))
    mean, variance = edges.agg(F.avg("score"), F.var_pop("score")).first()
    if mean is None:
        return pairs.select("user_id", "product_id", F.lit(0.0).alias("predicted_score")).where(F.lit(False))

    off = edges.withColumn("off", F.col("score") - F.lit(mean))
    totals = materialize(off.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("off").alias("total"),
                                                       F.sum(F.col("off") * F.col("off")).alias("squares")),
                         new_work_dir(spark, "product-effects"))
    shared = totals.agg(_agreement("total", "squares")).first()[0]
    product_prior = F.lit(_prior(variance - (shared or 0.0), shared))

    others = F.coalesce((F.col("total") - F.col("off")) / F.nullif(F.col("n") - 1 + product_prior, F.lit(0.0)), F.lit(0.0))
    rated = (salted_join(off, totals, "product_id", find_hot_keys(edges, "product_id"), "user_id")
             .select("user_id", others.alias("o"), (F.col("off") - others).alias("r")))
    o, r = F.col("o"), F.col("r")
    users = materialize(rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r").alias("r"), F.sum(r * r).alias("rr"), F.sum(o * r).alias("or"),
        F.sum(o * o * r * r).alias("oorr"), F.sum(o * o).alias("oo"), F.sum(o * o * o * o).alias("oooo")), new_work_dir(spark, "reviewer-habits"))
    noise, habit, together, apart = users.agg(
        F.sum("rr") / F.sum("n"), _agreement("r", "rr"), F.sum(F.col("or") * F.col("or") - F.col("oorr")),
        F.sum(F.col("oo") * F.col("oo") - F.col("oooo"))).first()
    user_prior = _prior(noise - (habit or 0.0), habit)
    leaning_prior = _prior(noise, together / apart if apart > 0 else None)
    users = users.select("user_id", (F.col("r") / (F.col("n") + user_prior)).alias("habit"),
                         F.coalesce(F.col("or") / F.nullif(F.col("oo") + leaning_prior, F.lit(0.0)), F.lit(0.0)).alias("leaning"))

    products = (pairs.select("product_id").distinct().join(totals, "product_id", "left")
                .select("product_id", F.coalesce(F.col("total") / (F.col("n") + product_prior), F.lit(0.0)).alias("effect")))
    score = F.lit(mean) + F.col("effect") * (1 + F.coalesce("leaning", F.lit(0.0))) + F.coalesce("habit", F.lit(0.0))
    return (salted_join(pairs, products, "product_id", find_hot_keys(pairs, "product_id"), "user_id").join(users, "user_id", "left")
            .select("user_id", "product_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score)).alias("predicted_score")))
