import random

from pyspark.sql import functions as F

from trustgraph.operators import approx


def test_heavy_hitters_within_bounds(spark):
    rng = random.Random(7)
    tokens = [f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    tokens += [f"rare{i}" for i in range(20000)]
    rng.shuffle(tokens)
    df = spark.createDataFrame([(t,) for t in tokens], "token string").repartition(6)
    got = approx.heavy_hitters(df, k=10, capacity=1000).collect()
    exact = {}
    for t in tokens:
        exact[t] = exact.get(t, 0) + 1
    total = len(tokens)
    c10 = sorted(exact.values(), reverse=True)[9]
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.n - exact[r.token]) <= 0.001 * total
        assert exact[r.token] >= c10 - 0.002 * total
    returned = {r.token for r in got}
    assert all(t in returned for t, c in exact.items() if c > c10 + 0.002 * total)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50000).select(
        F.when(F.col("id") % 10 == 0, F.lit("HOT")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 20000).cast("string"))).alias("k"))
    (row,) = approx.approx_distinct(df, "k").collect()
    assert abs(row.n - 18001) <= 0.05 * 18001
    assert approx.approx_distinct(df.limit(0), "k").first().n == 0.0


def test_quantiles_rank_error(spark):
    values = [i / 1000 for i in range(10000)]
    df = spark.createDataFrame([(v,) for v in values], "reliability double")
    rows = approx.approx_quantiles(df, "reliability").collect()
    assert [r.q for r in rows] == list(approx.QUANTILES)
    for r in rows:
        rank = sum(1 for v in values if v <= r.reliability)
        assert abs(rank / len(values) - r.q) <= 0.01
    assert approx.approx_quantiles(df.limit(0), "reliability").count() == 0


def test_heavy_hitters_return_k_tokens_when_all_are_equally_rare(spark):
    df = spark.range(5000).selectExpr("concat('t', id) AS token").coalesce(1)
    assert approx.heavy_hitters(df, k=10, capacity=1000).count() == 10
