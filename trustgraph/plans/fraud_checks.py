"""Jobs on reviewers that fraud analysts have checked: learn from them, remove them, test the scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators import fraud_checks, scoring
from trustgraph.operators.graph import build_rating_graph
from trustgraph.operators.graph_store import RatingGraphStore
from trustgraph.operators.lineage import materialize
from trustgraph.plans._io import out_dir, table

# 2014-01-01 00:00:00 UTC as seconds since 1970: checks finished before it are learned from.
KNOWN_UNTIL_SECONDS = 1388534400


def _verdicts(spark: SparkSession, base: str) -> DataFrame:
    return (table(spark, base, "checked_reviewers").where(F.col("fraud").isNotNull())
            .select(F.col("reviewer_id").alias("user_id"), "fraud", "checked_at"))


def predict_fraud_reviewers(spark: SparkSession, base: str, out: str | None = None,
                            until_seconds: int = KNOWN_UNTIL_SECONDS) -> DataFrame:
    """The chance that each reviewer is fraudulent, learned from the checks finished by a date."""
    edges = materialize(build_rating_graph(table(spark, base, "reviews")), f"{out_dir(spark, out, 'fraud-model')}/edges")
    known = _verdicts(spark, base).where(F.col("checked_at") < F.timestamp_seconds(F.lit(until_seconds)))
    return fraud_checks.fraud_probabilities(fraud_checks.rating_habits(edges), known.select("user_id", "fraud"))


def purge_fraud_reviewers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Take confirmed fraudsters out of the stored graph, and report the products that lost ratings."""
    store = RatingGraphStore(spark, out_dir(spark, out, "graph-store"))
    store.merge(table(spark, base, "reviews"), "reviews")
    store.refresh_after("reviews")
    return store.remove_users(_verdicts(spark, base).where("fraud").select("user_id"), "confirmed-frauds")


def fraud_ranking_accuracy(spark: SparkSession, base: str, n: int = 5, out: str | None = None) -> DataFrame:
    """How well fairness ranks the reviewers found fraudulent, after each scoring cycle."""
    folder = out_dir(spark, out, "ranking-accuracy")
    edges = build_rating_graph(table(spark, base, "reviews"))
    verdicts, judged = _verdicts(spark, base), []
    for cycle in range(1, n + 1):  # each run continues the last one
        scored = scoring.run_cycles(edges, f"{folder}/cycles", cycle, hot="auto").scored
        judged.append(scored.join(verdicts, "user_id", "left_semi").groupBy("user_id").agg(F.max("fairness").alias("fairness"))
                      .join(verdicts, "user_id").select(F.lit(cycle).alias("cycle"), "fraud", "fairness"))
    found = fraud_checks.ranking_accuracy(materialize(reduce(DataFrame.union, judged), f"{folder}/judged"), "cycle", "fairness")
    cycles = spark.range(1, n + 1).select(F.col("id").cast("int").alias("cycle"))
    return cycles.join(found, "cycle", "left").fillna(0, ["frauds", "honest"])
