import random

import pytest
from pyspark.sql import functions as F

from trustgraph.operators import fraud_checks
from trustgraph.operators.graph_store import RatingGraphStore
from trustgraph.plans import fraud_checks as plans
from trustgraph.plans import scoring


def rounded(df, *keys):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*keys).collect())


def test_stored_graph_without_frauds_equals_one_built_without_them(spark, data_dir, workdir):
    base, store = f"{data_dir}/sf0.001", RatingGraphStore(spark, f"{workdir}/store")
    before = {r.product_id: r for r in scoring.review_graph_scores(spark, base).groupBy("product_id").agg(
        F.max("goodness").alias("goodness"), F.count("*").alias("n")).collect()}
    report = plans.purge_fraud_reviewers(spark, base, f"{workdir}/store").collect()
    frauds = spark.read.parquet(f"{base}/checked_reviewers.parquet").where("fraud")
    reviews = spark.read.parquet(f"{base}/reviews.parquet")
    (reviews.join(frauds, "reviewer_id", "left_anti").select(reviews.columns).write.parquet(f"{workdir}/clean/reviews.parquet"))
    clean = scoring.review_graph_scores(spark, f"{workdir}/clean")
    columns = ["user_id", "product_id", "score", "fairness", "goodness", "reliability"]
    want = rounded(clean, *columns)
    assert rounded(store.scored_edges(), *columns) == want and 0 < len(want) == store.edges().count()
    after = {r.product_id: r for r in clean.groupBy("product_id").agg(F.max("goodness").alias("goodness"), F.count("*").alias("n")).collect()}
    assert {r.product_id for r in report} == {p for p, r in before.items() if p not in after or after[p].n < r.n}
    for r in report:
        assert r.removed + r.kept == before[r.product_id].n
        assert r.goodness_before == pytest.approx(before[r.product_id].goodness)
        assert (r.goodness_after, r.kept) == ((pytest.approx(after[r.product_id].goodness), after[r.product_id].n)
                                              if r.product_id in after else (None, 0))
    # Neither a second run nor new reviews bring them back.
    assert sorted(plans.purge_fraud_reviewers(spark, base, f"{workdir}/store").collect()) == sorted(report)
    store.merge(reviews.join(frauds, "reviewer_id", "left_semi").select(reviews.columns).withColumn("asin", F.lit("new")), "later")
    assert rounded(store.edges(), "user_id", "product_id") == [row[:2] for row in want]


def test_predictions_beat_the_plain_share_and_ignore_later_verdicts(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.1"
    checked = spark.read.parquet(f"{base}/checked_reviewers.parquet").where("fraud IS NOT NULL")
    early = F.col("checked_at") < F.timestamp_seconds(F.lit(plans.KNOWN_UNTIL_SECONDS))
    share = checked.where(early).agg(F.avg(F.col("fraud").cast("int"))).first()[0]
    found = plans.predict_fraud_reviewers(spark, base)
    held_out = found.join(checked.where(~early), found.user_id == checked.reviewer_id)
    error = [(p - fraud) ** 2 for p, fraud in held_out.select("fraud_probability", F.col("fraud").cast("int")).collect()]
    plain = [(share - r.fraud) ** 2 for r in held_out.select(F.col("fraud").cast("int")).collect()]
    assert len(error) > 100 and sum(error) <= 0.8 * sum(plain)
    assert found.join(checked.where(early), found.user_id == checked.reviewer_id, "left_semi").count() == 0


def test_nothing_is_predicted_without_both_kinds_of_reviewers(spark):
    edges = spark.createDataFrame([("a", "p", 1.0), ("b", "p", -1.0), ("c", "q", 0.5)], "user_id string, product_id string, score double")
    habits = fraud_checks.rating_habits(edges)
    for known, n in (([], 0), ([("a", True)], 0), ([("a", True), ("x", False)], 2), ([("a", True), ("b", False)], 1)):
        rows = fraud_checks.fraud_probabilities(habits, spark.createDataFrame(known, "user_id string, fraud boolean")).collect()
        assert len(rows) == n and all(0 <= r.fraud_probability <= 1 for r in rows)


def test_ranking_accuracy_equals_that_of_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.random() < 0.3, rng.choice([0.5, 1 / 3, rng.random(), 1.0])) for g in (1, 2) for _ in range(200)]
    rows += [(3, True, 0.1), (4, False, 0.2)]
    found = {r.g: r for r in fraud_checks.ranking_accuracy(spark.createDataFrame(rows, "g int, fraud boolean, s double"), "g", "s").collect()}
    for g, r in found.items():
        frauds, honest = ([s for h, f, s in rows if h == g and f == kind] for kind in (True, False))
        assert (r.frauds, r.honest) == (len(frauds), len(honest))
        pairs = [1 if f < h else 0.5 if f == h else 0 for f in frauds for h in honest]
        assert r.pair_accuracy == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        shares = [sum(x <= f for x in frauds) / sum(x <= f for x in frauds + honest) for f in frauds]
        assert r.average_precision == (pytest.approx(sum(shares) / len(shares)) if shares else None)


def test_one_row_for_each_cycle(spark, data_dir):
    rows = sorted(plans.fraud_ranking_accuracy(spark, f"{data_dir}/sf0.001", n=2).collect())
    assert [r.cycle for r in rows] == [1, 2] and rows[0].frauds == rows[1].frauds
