import pytest
from pyspark.sql import functions as F

from trustgraph.operators import graph, scoring
from trustgraph.operators.ranking import lowest_k
from trustgraph.plans import scoring as plans
from tests.helpers import approx_equal, frac, reviews_frame
from tests.test_graph import SMALL

# Hand-computed values of the small graph after one and two cycles.
CYCLE1 = {
    "reliability": {("u1", "p1"): "11/16", ("u1", "p2"): "51/64", ("u1", "p3"): "49/64",
                    ("u2", "p1"): "11/16", ("u2", "p2"): "53/64", ("u2", "p3"): "55/64",
                    ("u3", "p1"): "9/16"},
    "goodness": {"p1": "1/4", "p2": "3/16", "p3": "-9/16"},
    "fairness": {"u1": "3/4", "u2": "19/24", "u3": "9/16"},
    "deltas": {"fairness_delta": "11/48", "goodness_delta": "19/8",
               "reliability_delta": "9/16", "max_delta": "19/8",
               "reliability_delta_against_score": "103/16"},
}
CYCLE2 = {
    "reliability": {("u1", "p1"): "133/192", ("u1", "p2"): "819/1024",
                    ("u1", "p3"): "793/1024", ("u2", "p1"): "137/192",
                    ("u2", "p2"): "2599/3072", ("u2", "p3"): "2677/3072",
                    ("u3", "p1"): "89/192"},
    "goodness": {"p1": "13/48", "p2": "51/256", "p3": "-153/256"},
    "fairness": {"u1": "1741/2304", "u2": "1867/2304", "u3": "89/192"},
    "deltas": {"fairness_delta": "71/576", "goodness_delta": "13/192",
               "reliability_delta": "11/64", "max_delta": "11/64"},
}


@pytest.fixture
def small_edges(spark):
    return graph.build_rating_graph(reviews_frame(spark, SMALL))


def check_scored(rows, expected):
    assert len(rows) == 7
    for r in rows:
        assert approx_equal(r.reliability, frac(expected["reliability"][(r.user_id, r.product_id)]))
        assert approx_equal(r.goodness, frac(expected["goodness"][r.product_id]))
        assert approx_equal(r.fairness, frac(expected["fairness"][r.user_id]))


def test_first_cycle_values(small_edges):
    cycle = scoring.first_cycle(small_edges)
    check_scored(cycle.scored_edges().collect(), CYCLE1)
    (d,) = cycle.deltas().collect()
    for k, v in CYCLE1["deltas"].items():
        assert approx_equal(d[k], frac(v)), k


def test_two_cycles_with_lineage_cut(small_edges, workdir):
    run = scoring.run_cycles(small_edges, workdir, 2)
    check_scored(run.scored.collect(), CYCLE2)
    for k, v in CYCLE2["deltas"].items():
        assert approx_equal(run.trace[1][k], frac(v)), k


def test_resume_after_stop_matches_uninterrupted(small_edges, workdir, tmp_path):
    first = scoring.run_cycles(small_edges, workdir, 3, max_new_cycles=1)
    assert first.cycles == 1
    resumed = scoring.run_cycles(small_edges, workdir, 3)
    straight = scoring.run_cycles(small_edges, str(tmp_path / "straight"), 3)
    a = sorted(tuple(x) for x in resumed.scored.collect())
    b = sorted(tuple(x) for x in straight.scored.collect())
    assert a == b
    assert resumed.cycles == 3 and len(resumed.trace) == 3


def test_half_written_cycle_is_never_read(small_edges, workdir, spark):
    scoring.run_cycles(small_edges, workdir, 1)
    # leave cycle 2 half-written: goodness only, no commit marker
    spark.range(1).write.parquet(f"{workdir}/cycle=0002/goodness")
    run = scoring.run_cycles(small_edges, workdir, 2)
    check_scored(run.scored.collect(), CYCLE2)


def test_stops_at_tolerance(small_edges, workdir):
    run = scoring.run_cycles(small_edges, workdir, 50, tol=0.2)
    assert run.cycles == 2 and run.trace[-1]["max_delta"] < 0.2
    assert run.trace[0]["max_delta"] >= 0.2


def test_repeated_pair_is_refused(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "b", -1.0)],
                                  "user_id string, product_id string, score double")
    with pytest.raises(scoring.RepeatedPairError):
        scoring.assert_unique_pairs(edges)


def test_composite_key_does_not_collide(spark):
    edges = spark.createDataFrame([("a_b", "c", 1.0), ("a", "b_c", -1.0)],
                                  "user_id string, product_id string, score double")
    assert scoring.first_cycle(edges).scored_edges().count() == 2


def test_lowest_reliability_tie_breaks_by_ids(small_edges):
    rel = scoring.first_cycle(small_edges).reliability.select("user_id", "product_id",
                                                               "reliability")
    rows = lowest_k(rel, "reliability", ["user_id", "product_id"], 2).collect()
    assert [(r.rank, r.user_id, r.product_id) for r in rows] == [(1, "u3", "p1"), (2, "u1", "p1")]


def test_lowest_k_treats_near_equal_values_as_ties(spark):
    df = spark.createDataFrame([("b", 0.5), ("a", 0.5 + 1e-16), ("c", 0.4), ("d", 0.7)],
                               "user_id string, fairness double")
    rows = lowest_k(df, "fairness", ["user_id"], 3).collect()
    assert [r.user_id for r in rows] == ["c", "a", "b"]
    assert lowest_k(df.limit(0), "fairness", ["user_id"], 3).count() == 0


def test_least_fair_is_the_dissenter(small_edges):
    fair = scoring.first_cycle(small_edges).fairness.select("user_id", "fairness")
    (top,) = lowest_k(fair, "fairness", ["user_id"], 1).collect()
    assert top.user_id == "u3"


def test_negating_scores_negates_goodness_only(small_edges):
    flipped = small_edges.withColumn("score", -F.col("score"))
    a = {(r.user_id, r.product_id): r for r in scoring.first_cycle(small_edges).scored_edges().collect()}
    b = {(r.user_id, r.product_id): r for r in scoring.first_cycle(flipped).scored_edges().collect()}
    for k in a:
        assert approx_equal(a[k].goodness, -b[k].goodness)
        assert approx_equal(a[k].reliability, b[k].reliability)
        assert approx_equal(a[k].fairness, b[k].fairness)


def test_scores_stay_in_range_and_ignore_partitioning(small_edges):
    a = sorted(tuple(r) for r in scoring.first_cycle(small_edges).scored_edges().collect())
    b = sorted(tuple(r) for r in scoring.first_cycle(small_edges.repartition(7)).scored_edges().collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and all(approx_equal(p, q) for p, q in zip(x[2:], y[2:]))
        _, _, _, f, g, r = x
        assert 0.25 <= f <= 1 and 0.25 <= r <= 1 and -0.75 <= g <= 0.75


def test_empty_graph_gives_zero_deltas(small_edges, workdir):
    (d,) = scoring.first_cycle(small_edges.limit(0)).deltas().collect()
    assert tuple(d) == (0.0, 0.0, 0.0, 0.0, 0.0)
    run = scoring.run_cycles(small_edges.limit(0), workdir, 3)
    assert [t["max_delta"] for t in run.trace] == [0.0, 0.0, 0.0]


def test_hot_key_split_gives_the_same_scores(spark, data_dir, workdir):
    import os
    from trustgraph.plans._io import table
    from trustgraph.sources.edges import parse_edge_lines
    edges = parse_edge_lines(table(spark, os.path.join(data_dir, "sf0.001"), "edge_lines"))
    hot = scoring.find_graph_hot_keys(edges, max_hot=50, min_rows=1)
    assert hot.products.count() > 0 and hot.products.agg(F.max("_salts")).first()[0] > 1
    plain = {(r.user_id, r.product_id): r for r in scoring.first_cycle(edges).scored_edges().collect()}
    split = {(r.user_id, r.product_id): r for r in
             scoring.first_cycle(edges, hot=hot).scored_edges().collect()}
    assert plain.keys() == split.keys()
    for k, r in plain.items():
        assert all(approx_equal(r[c], split[k][c]) for c in ("fairness", "goodness", "reliability"))
    a = scoring.run_cycles(edges, workdir + "/a", 2)
    b = scoring.run_cycles(edges, workdir + "/b", 2, hot=hot)
    ra = {(r.user_id, r.product_id): r for r in a.scored.collect()}
    rb = {(r.user_id, r.product_id): r for r in b.scored.collect()}
    assert ra.keys() == rb.keys()
    assert all(approx_equal(ra[k].fairness, rb[k].fairness) for k in ra)
    assert approx_equal(a.trace[1]["max_delta"], b.trace[1]["max_delta"], 1e-9)


def test_goodness_is_joined_once_in_a_cycle(spark, workdir, monkeypatch):
    from trustgraph.operators import scoring
    plans = []
    write = scoring.materialize

    def record(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(scoring, "materialize", record)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        edges = spark.createDataFrame([("u", "p", 1.0), ("v", "p", 0.5)], "user_id string, product_id string, score double")
        scoring.run_cycles(edges, f"{workdir}/run", 1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(p.count("SortMergeJoin") for p in plans) == 2


@pytest.mark.parametrize("split", [False, True])
def test_scores_of_several_dates_are_those_of_each_date_alone(spark, split):
    rows = [("u1", "p1", 1.0, 0, 3), ("u2", "p1", -1.0, 1, 2), ("u1", "p2", 0.5, 2, 3), ("u3", "p1", 0.0, 1, 3)]
    edges = spark.createDataFrame(rows, "user_id string, product_id string, score double, since int, until int")
    hot = scoring.find_graph_hot_keys(edges, min_rows=2) if split else None
    cycle = scoring.first_cycle(edges, hot=hot, dates=4)
    for date in range(4):
        alone = scoring.first_cycle(edges.where((F.col("since") <= date) & (F.col("until") > date)))
        goodness = cycle.goodness.where(F.col("date") == date).select("product_id", "goodness", "n_edges")
        assert sorted(goodness.collect()) == sorted(alone.goodness.drop("goodness_prev").collect())
        fairness = cycle.fairness.select("user_id", F.col("fairness")[date], F.col("n_edges")[date].alias("n")).where("n > 0")
        assert sorted(fairness.collect()) == sorted(alone.fairness.drop("fairness_prev").collect())


def test_fairness_history_of_odd_reviews(spark, workdir):
    year = 366 * 24 * 3600
    rows = [("u1", "p1", 5.0, 0), ("u2", "p1", 1.0, 0), ("u2", "p1", 1.0, year), ("u3", "p2", 4.0, 0), ("u3", "p2", 4.0, 0),
            ("u4", "p1", None, 0), ("u5", "p1", 9.0, 0), ("", "", 3.0, year), (None, "p1", 3.0, 0), ("u6", None, 1.0, 0), ("u7", None, 5.0, 0)]
    reviews_frame(spark, [r[:3] for r in rows], [r[3] for r in rows]).write.parquet(f"{workdir}/reviews.parquet")
    found = {(r.as_of.year, r.user_id): (r.fairness, r.n_edges)
             for r in plans.fairness_history(spark, workdir, range(2010, 2013)).collect()}
    # Nothing is known in 2010.  A missing reviewer goes by the number of the date.
    assert found == {
        (2011, "u1"): (0.625, 1), (2011, "u2"): (0.625, 1), (2011, "1"): (0.875, 1), (2011, "u6"): (0.625, 1), (2011, "u7"): (0.625, 1),
        (2012, "u1"): (0.71875, 1), (2012, "2"): (0.78125, 1), (2012, ""): (0.875, 1), (2012, "u6"): (0.625, 1), (2012, "u7"): (0.625, 1)}
