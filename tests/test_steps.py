"""What jobs write besides their result, and that they never write over it."""

import glob

import pytest

from tests.helpers import lines_frame, reviews_frame
from trustgraph.plans import catalog, graph, scoring

REVIEWS = [("u1", "p1", 5.0), ("u2", "p1", 1.0), ("u1", "p2", 4.0), ("u3", "p2", 4.0), ("u3", "p2", 2.0),
           ("u4", "p1", None), ("u5", "p1", 9.0)]
EDGES = {("u1", "p1"): 1.0, ("u2", "p1"): -1.0, ("u1", "p2"): 0.5}
# Made-up feed lines for the tests.
FEED = ['{"reviewerID": "u2", "asin": "p1", "overall": 3}', '{"reviewerID": "u9", "asin": "p2", "overall": 3}', "broken"]


@pytest.fixture
def base(spark, workdir):
    reviews_frame(spark, REVIEWS).write.parquet(f"{workdir}/in/reviews.parquet")
    lines_frame(spark, FEED).write.parquet(f"{workdir}/in/review_feed.parquet")
    lines_frame(spark, [f"{u},{p},{s}" for (u, p), s in EDGES.items()]).write.parquet(f"{workdir}/in/edge_lines.parquet")
    spark.createDataFrame([(1, "A", "Drama|War"), (2, "B", "Drama")], "movie_id long, title string, genres string") \
        .write.parquet(f"{workdir}/in/movies.parquet")
    return f"{workdir}/in"


def scores(rows):
    return {(r.user_id, r.product_id): r.score for r in rows}


def refused(job, *args, **kw):
    with pytest.raises(Exception, match="(?i)exist"):
        job(*args, **kw)


def test_graph_build_writes_quarantine_and_edges(spark, base, workdir):
    out = f"{workdir}/out"
    assert scores(graph.build_rating_graph(spark, base, out=out).collect()) == EDGES
    assert {(r.reviewer_id, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()} == {
        ("u4", "missing_rating"), ("u5", "out_of_range")}
    assert scores(spark.read.parquet(f"{out}/edges").collect()) == EDGES
    refused(graph.build_rating_graph, spark, base, out=out)


def test_graph_of_both_sources_drops_pairs_rated_in_both(spark, base, workdir):
    out = f"{workdir}/out"
    found = scores(graph.build_rating_graph_all_sources(spark, base, out=out).collect())
    assert found == {("u1", "p1"): 1.0, ("u1", "p2"): 0.5, ("u9", "p2"): 0.0}
    assert [r.value for r in spark.read.parquet(f"{out}/rejects/feed").collect()] == ["broken"]
    assert spark.read.parquet(f"{out}/rejects/reviews").count() == 2


@pytest.mark.parametrize("job", [scoring.rev2_fraud_report, scoring.reviews_fraud_report])
def test_fraud_reports_write_scores_and_lists(spark, base, workdir, job):
    out = f"{workdir}/out"
    lists = {tuple(r) for r in job(spark, base, out=out).collect()}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/lists").collect()} == lists and len(lists) == 2 + 2 + 3
    goodness = {r.product_id: r.goodness for r in spark.read.parquet(f"{out}/tables/goodness").collect()}
    assert goodness == {"p1": 0.0, "p2": 0.375}
    fairness = {r.user_id: r.fairness for r in spark.read.parquet(f"{out}/tables/fairness").collect()}
    assert fairness == {"u1": ((1.75 - 0.5) / 2 + (1.75 - 0.0625) / 2) / 2, "u2": (1.75 - 0.5) / 2}
    refused(job, spark, base, out=out)


def test_ranking_is_written_in_rank_order(spark, base, workdir):
    out = f"{workdir}/out"
    catalog.genre_ranking(spark, base, out=out)
    lines = [line for f in sorted(glob.glob(f"{out}/counts/part-*")) for line in open(f, encoding="utf-8").read().splitlines()]
    assert lines == ["War\t1", "Drama\t2"]
    refused(catalog.genre_ranking, spark, base, out=out)


def test_convergence_stops_at_the_tolerance_per_edge(spark, base):
    result = scoring.rev2_until_converged(spark, base, tol_per_edge=0.05, max_iter=9)
    trace = [r.max_delta for r in scoring.convergence_trace(spark, base, n=9).collect()]
    cycles = next(i for i, delta in enumerate(trace, 1) if delta < 0.05 * len(EDGES))
    assert {r.cycles for r in result.collect()} == {cycles} and 1 < cycles < 9
