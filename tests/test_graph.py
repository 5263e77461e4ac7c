from pyspark.sql import functions as F

from trustgraph.operators import graph
from trustgraph.functions.ratings import normalize_rating
from tests.helpers import reviews_frame

# The small rating graph: u3 dissents on p1, (u3, p2) is rated twice with different stars
# and (u4, p4) twice with equal stars; both repeated pairs must vanish.
SMALL = [("u1", "p1", 5.0), ("u1", "p2", 4.0), ("u1", "p3", 1.0), ("u2", "p1", 5.0),
         ("u2", "p2", 3.0), ("u2", "p3", 2.0), ("u3", "p1", 1.0), ("u3", "p2", 5.0),
         ("u3", "p2", 1.0), ("u4", "p4", 4.0), ("u4", "p4", 4.0)]


def test_small_graph_keeps_pairs_rated_once(spark):
    edges = graph.build_rating_graph(reviews_frame(spark, SMALL))
    got = {(r.user_id, r.product_id): r.score for r in edges.collect()}
    assert got == {("u1", "p1"): 1.0, ("u1", "p2"): 0.5, ("u1", "p3"): -1.0,
                   ("u2", "p1"): 1.0, ("u2", "p2"): 0.0, ("u2", "p3"): -0.5,
                   ("u3", "p1"): -1.0}


def test_invalid_rows_are_set_aside_before_counting(spark):
    rows = [("a", "x", 5.0), ("a", "x", None), ("b", "x", 3.5), ("b", "y", 50.0),
            ("c", "y", 0.0), ("c", "y", 2.0), ("d", "000123", 1.0)]
    ratings, rejects = graph.split_reviews(reviews_frame(spark, rows))
    edges = {(r.user_id, r.product_id): r.score for r in graph.edges_from_ratings(ratings).collect()}
    assert edges == {("a", "x"): 1.0, ("b", "x"): 0.25, ("c", "y"): -0.5, ("d", "000123"): -1.0}
    reasons = sorted((r.reviewer_id, r.reason) for r in rejects.collect())
    assert reasons == [("a", "missing_rating"), ("b", "out_of_range"), ("c", "out_of_range")]


def test_normalize_does_not_clamp(spark):
    rows = [("a", "x", 50.0), ("a", "y", 0.0), ("a", "z", None), ("b", "x", 3.0)]
    got = sorted((r.stars, r.score) for r in normalize_rating(reviews_frame(spark, rows)).collect())
    assert got == [(0.0, -1.5), (3.0, 0.0), (50.0, 23.5)]


def test_repeated_pairs_audit(spark):
    df = reviews_frame(spark, SMALL)
    got = {(r.user_id, r.product_id): (r.n, r.min_score, r.max_score, r.identical)
           for r in graph.repeated_pairs(df).collect()}
    assert got == {("u3", "p2"): (2, -1.0, 1.0, False), ("u4", "p4"): (2, 0.5, 0.5, True)}


def test_equal_stars_with_other_text_are_not_identical(spark):
    df = reviews_frame(spark, [("u", "p", 4.0), ("u", "p", 4.0)])
    df = df.withColumn("review_text", F.concat(F.lit("t"), F.monotonically_increasing_id()))
    (row,) = graph.repeated_pairs(df).collect()
    assert row.identical is False and row.n == 2


def test_graph_summary_and_vertices(spark):
    df = reviews_frame(spark, SMALL + [("u5", "p5", None)])
    (s,) = graph.graph_summary(df).collect()
    assert (s.rows, s.valid, s.pairs, s.edges, s.users, s.products) == (12, 11, 9, 7, 3, 3)
    edges = graph.build_rating_graph(df)
    users = {r.user_id: r.n_edges for r in graph.vertex_degrees(edges, "user_id").collect()}
    assert users == {"u1": 3, "u2": 3, "u3": 1}


def test_empty_input(spark):
    df = reviews_frame(spark, [("a", "b", 1.0)]).limit(0)
    assert graph.build_rating_graph(df).count() == 0
    (s,) = graph.graph_summary(df).collect()
    assert tuple(s) == (0, 0, 0, 0, 0, 0)


def test_repeating_a_review_removes_its_edge(spark):
    base = reviews_frame(spark, SMALL)
    doubled = base.unionByName(base.where("reviewer_id = 'u1' AND asin = 'p1'"))
    keys = {(r.user_id, r.product_id) for r in graph.build_rating_graph(doubled).collect()}
    assert ("u1", "p1") not in keys and len(keys) == 6


def test_repeated_pairs_with_a_huge_group_of_copies(spark):
    rows = [("h", "p", 4.0)] * 400 + [("h", "q", 2.0), ("h", "q", 2.0), ("a", "b", 1.0)]
    df = reviews_frame(spark, rows).repartition(6)
    got = {(r.user_id, r.product_id): (r.n, r.identical)
           for r in graph.repeated_pairs(df).collect()}
    assert got == {("h", "p"): (400, True), ("h", "q"): (2, True)}
    plan = graph.repeated_pairs(df)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.split("\n") if "partial_count" in line]
    assert plan.count("Exchange hashpartitioning") == 1 and "review_text" not in exchanged[0].split("Project")[0]
