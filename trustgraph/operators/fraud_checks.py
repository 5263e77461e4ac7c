"""Reviewers that analysts have checked by hand, compared with what their ratings look like.

``fraud_probabilities`` learns from such checks how fraudulent reviewers rate.  What it looks at is how
a reviewer's scores differ from those that others give the same products, since fraud pays off only
against the crowd.  ``ranking_accuracy`` tells how well a score ranks the reviewers found fraudulent.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgraph.operators.lineage import materialize
from trustgraph.operators.skew import find_hot_keys, salted_join
from trustgraph.session import new_work_dir

HABITS = ["distance", "square_distance", "agreement", "mean_score", "extreme", "log_edges"]
REGULARIZATION = 0.02
#: Scores are sorted in this many cells of equal width between 0 and 1.
CELLS = 10_000
#: Decimals to which scores must differ; below that they are rounding errors.
DECIMALS = 12


def rating_habits(edges: DataFrame) -> DataFrame:
    """``user_id`` and how the user rates, compared with all others who rate the same products."""
    totals = edges.groupBy("product_id").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
    others = (F.col("total") - F.col("score")) / F.nullif(F.col("n") - 1, F.lit(0))
    rated = (salted_join(edges, totals, "product_id", find_hot_keys(edges, "product_id"), "user_id")
             .select("user_id", "score", others.alias("others")))
    distance = F.abs(F.col("score") - F.col("others"))
    none = F.lit(0.0)
    return rated.groupBy("user_id").agg(
        F.coalesce(F.avg(distance), none).alias("distance"), F.coalesce(F.avg(distance * distance), none).alias("square_distance"),
        F.coalesce(F.avg(F.col("score") * F.col("others")), none).alias("agreement"), F.avg("score").alias("mean_score"),
        F.avg((F.abs("score") == 1).cast("double")).alias("extreme"), F.log(F.count(F.lit(1))).alias("log_edges"))


def fraud_probabilities(habits: DataFrame, known: DataFrame) -> DataFrame:
    """``user_id, fraud_probability`` for every user of ``habits`` without a row in ``known``.

    ``known`` has one row (``user_id, fraud``) for each finished check.  Without both frauds and honest
    reviewers in it there is nothing to learn, and no rows are returned.
    """
    frauds, honest = known.agg(F.count_if("fraud"), F.count_if(~F.col("fraud"))).first()
    spark = habits.sparkSession
    habits = materialize(habits, new_work_dir(spark, "rating-habits"))
    rest = habits.join(known, "user_id", "left_anti")
    if not frauds or not honest:
        return rest.select("user_id", F.lit(0.0).alias("fraud_probability")).where(F.lit(False))
    learn = materialize(habits.join(known, "user_id").select(F.col("fraud").cast("double").alias("label"), *HABITS),
                        new_work_dir(spark, "checked-habits"))  # every step of the fit reads them
    if learn.select("label").distinct().count() < 2:  # the others have no ratings to learn from
        return rest.select("user_id", F.lit(frauds / (frauds + honest)).alias("fraud_probability"))
    assembler = VectorAssembler(inputCols=HABITS, outputCol="features")
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=50).fit(assembler.transform(learn))
    weighted = (F.col(habit) * F.lit(float(weight)) for habit, weight in zip(HABITS, model.coefficients, strict=True))
    odds = F.exp(sum(weighted, F.lit(float(model.intercept))))
    return rest.select("user_id", (1 - 1 / (1 + odds)).alias("fraud_probability"))


def ranking_accuracy(judged: DataFrame, group: str, score: str) -> DataFrame:
    """``frauds, honest, pair_accuracy, average_precision`` for each value of ``group``.

    ``judged`` has a row for each checked reviewer, with ``fraud`` and a ``score`` between 0 and 1 that
    should be low for frauds.  Pair accuracy is the share of pairs of a fraud and an honest reviewer
    in the right order, equal scores counting half.  No pair is formed: equal scores are counted
    together, and running totals over them are taken within cells of close scores, and over cells.
    """
    values = (judged.groupBy(group, F.round(score, DECIMALS).alias("value"))
              .agg(F.count_if("fraud").alias("f"), F.count_if(~F.col("fraud")).alias("h"))
              .withColumn("cell", F.floor(F.col("value") * CELLS)))
    cells = values.groupBy(group, "cell").agg(F.sum("f").alias("cell_f"), F.sum("h").alias("cell_h"))
    earlier = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    cells = cells.select(group, "cell", *(F.coalesce(F.sum(f"cell_{x}").over(earlier), F.lit(0)).alias(f"skip_{x}") for x in "fh"),
                         *(F.sum(f"cell_{x}").over(whole).alias(f"all_{x}") for x in "fh"))
    so_far = Window.partitionBy(group, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(cells, [group, "cell"]).select(
        group, "f", "h", "all_f", "all_h", *((F.col(f"skip_{x}") + F.sum(x).over(so_far)).alias(f"until_{x}") for x in "fh"))
    pairs = F.col("f") * (F.col("all_h") - F.col("until_h") + F.col("h") / 2)
    precision = F.col("f") * F.col("until_f") / (F.col("until_f") + F.col("until_h"))
    frauds, honest = F.sum("f"), F.sum("h")
    return ranked.groupBy(group).agg(
        frauds.alias("frauds"), honest.alias("honest"), (F.sum(pairs) / F.nullif(frauds * honest, F.lit(0))).alias("pair_accuracy"),
        (F.sum(precision) / F.nullif(frauds, F.lit(0))).alias("average_precision"))
