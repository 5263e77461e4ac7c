import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import reviews_frame
from trustgraph.operators import bursts, coordination, prediction
from trustgraph.plans import reviews as plans

EDGES = "user_id string, product_id string, score double"


def test_bursts_take_the_earliest_of_equal_spans_and_skip_repeated_pairs(spark):
    days = {"a": 10, "b": 16, "c": 17, "d": 40, "e": 46, "f": 47}
    rows = [(u, "p", 5.0 if day < 17 else 1.0) for u, day in days.items()] + [("x", "p", 5.0), ("x", "p", 5.0), ("y", "q", 3.0), ("z", "r", None)]
    when = {(u, "p"): day for u, day in days.items()}
    reviews = reviews_frame(spark, rows, arrival=[when.get((u, p), 11) * 86400 + 5 for u, p, _ in rows])
    found = {r.product_id: tuple(r)[1:] for r in bursts.review_bursts(reviews).collect()}
    assert {p: (str(first), *rest) for p, (first, *rest) in found.items()} == {
        "p": ("1970-01-11", 2, 6, 1.0, -1.0), "q": ("1970-01-12", 1, 1, 0.0, None)}
    moved = bursts.review_bursts(reviews.withColumn("unix_review_time", F.col("unix_review_time") - 20 * 86400)).collect()
    assert {r.product_id: (found[r.product_id][0] - r.first_day).days for r in moved} == {"p": 20, "q": 20}


def brute_force_groups(edges, min_common):
    rated = defaultdict(dict)
    for user, product, score in edges:
        rated[user][product] = score
    partners = defaultdict(set)
    for a, b in combinations(rated, 2):
        common = rated[a].keys() & rated[b].keys()
        if len(common) >= min_common and all(rated[a][p] == rated[b][p] for p in common):
            partners[a].add(b)
            partners[b].add(a)
    groups = {}
    for user in partners:
        group, new = {user}, [user]
        while new:
            new = [v for u in new for v in partners[u] if v not in group and not group.add(v)]
        groups[user] = (min(group), len(group), len(partners[user]))
    return groups


@pytest.mark.parametrize("long_list", [1, 4, 200])
@pytest.mark.parametrize("min_common", [1, 3])
def test_groups_equal_those_of_all_pairs_however_popular_a_product_is(spark, min_common, long_list):
    rng = random.Random(min_common)
    edges = {(f"u{u}", f"p{min(int(rng.expovariate(0.25)), 30)}"): rng.choice([1.0, 1.0, 1.0, -1.0]) for u in range(70) for _ in range(7)}
    edges |= {(f"copy{u}", f"p{p}"): 1.0 for u in range(12) for p in (0, 1, 2, 9)}  # accounts that rate exactly alike
    rows = [(u, p, s) for (u, p), s in edges.items()]
    found = coordination.coordinated_groups(spark.createDataFrame(rows, EDGES), min_common, long_list).collect()
    assert {r.user_id: (r.group_id, r.group_size, r.n_links) for r in found} == brute_force_groups(rows, min_common)
    assert len(found) == len({r.user_id for r in found}) > 12


def test_no_groups_without_ratings(spark):
    assert coordination.coordinated_groups(spark.createDataFrame([], EDGES)).collect() == []


def test_predictions_beat_the_products_mean_and_ignore_later_stars(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.01"
    reviews = spark.read.parquet(f"{base}/reviews.parquet")
    early = F.col("loaded_at") < F.timestamp_seconds(F.lit(plans.LEARN_UNTIL_SECONDS))
    known = plans.build_rating_graph(reviews.where(early))
    means = {r.product_id: r.mean for r in known.groupBy("product_id").agg(F.avg("score").alias("mean")).collect()}
    overall = known.agg(F.avg("score")).first()[0]
    found = plans.predict_ratings(spark, base).collect()
    actual = {(r.user_id, r.product_id): r.score for r in plans.build_rating_graph(reviews).collect()}
    judged = [(p, actual[u, i], means.get(i, overall)) for u, i, p in found if (u, i) in actual]
    assert len(judged) > 1000 and all(-1 <= p <= 1 for _, _, p in found)
    assert sum((p - s) ** 2 for p, s, _ in judged) <= 0.97 * sum((m - s) ** 2 for _, s, m in judged)
    reviews.withColumn("overall", F.when(early, F.col("overall"))).write.parquet(f"{workdir}/reviews.parquet")
    again = {tuple(r)[:2]: r.predicted_score for r in plans.predict_ratings(spark, workdir).collect()}
    assert again == pytest.approx({(u, i): p for u, i, p in found})


def test_unknown_users_and_products_get_a_score_and_no_ratings_give_none(spark):
    pairs = spark.createDataFrame([("new", "p"), ("a", "new"), ("new", "new")], "user_id string, product_id string")
    for edges in ([("a", "p", 1.0)], [("a", "p", 1.0), ("b", "p", 1.0)], [("a", "p", 1.0), ("b", "p", -1.0), ("a", "q", 0.5)]):
        scores = [r.predicted_score for r in prediction.predict_scores(spark.createDataFrame(edges, EDGES), pairs).collect()]
        assert len(scores) == 3 and all(-1 <= s <= 1 for s in scores)
    assert prediction.predict_scores(spark.createDataFrame([], EDGES), pairs).collect() == []
