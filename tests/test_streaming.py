import glob
import os
import tempfile

import pytest

from trustgraph.operators import catalog, graph
from trustgraph.sources import feed
from trustgraph.streaming import jobs
from tests.helpers import lines_frame, reviews_frame
from tests.test_catalog import TAGS
from tests.test_feed import LINES
from tests.test_graph import SMALL


def folders():
    root = tempfile.mkdtemp(prefix="trustgraph-stream-")
    return f"{root}/landing", f"{root}/checkpoint", f"{root}/out"


def test_stream_graph_survives_restart_and_late_rows(spark):
    landing, ckpt, out = folders()
    rows = SMALL + [("u9", "p9", None), ("u3", "p1", 1.0)]
    arrival = [5, 1, 9, 2, 8, 3, 7, 4, 6, 10, 0, 11, 12]
    df = reviews_frame(spark, rows, arrival)
    jobs.stage_files(df.where("unix_review_time < 6"), landing, ["loaded_at"], 2)
    jobs.run_rating_graph_stream(spark, landing, ckpt, out)
    jobs.run_rating_graph_stream(spark, landing, ckpt, out)  # restart with nothing new
    jobs.stage_files(df.where("unix_review_time >= 6"), landing, ["loaded_at"], 3)
    jobs.run_rating_graph_stream(spark, landing, ckpt, out)
    got = sorted(tuple(r) for r in jobs.streamed_edges(spark, out).collect())
    want = sorted(tuple(r) for r in graph.build_rating_graph(df).collect())
    assert got == want
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def test_stream_feed_parse_equals_batch(spark):
    landing, ckpt, out = folders()
    df = lines_frame(spark, LINES)
    jobs.stage_files(df, landing, ["file_name", "line_no"], 3)
    jobs.run_feed_parse_stream(spark, landing, ckpt, out)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ratings").collect())
    assert got == sorted(tuple(r) for r in feed.parse_review_feed(df).collect())
    bad = sorted(tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect())
    assert bad == sorted(tuple(r) for r in feed.invalid_review_lines(df).collect())


def test_stream_tag_counts_equal_batch(spark):
    landing, ckpt, out = folders()
    df = spark.createDataFrame(TAGS + TAGS[:3], "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    jobs.stage_files(df.where("timestamp < 1004"), landing, ["timestamp"], 2)
    jobs.run_tag_count_stream(spark, landing, ckpt, out)
    jobs.stage_files(df.where("timestamp >= 1004"), landing, ["timestamp"], 2)
    jobs.run_tag_count_stream(spark, landing, ckpt, out)
    got = sorted(tuple(r) for r in jobs.streamed_counts(spark, out, "tag").collect())
    want = sorted(tuple(r) for r in catalog.tag_counts(df).collect())
    assert got == want


def test_stream_scores_equal_scoring_from_scratch(spark):
    from trustgraph.operators import scoring
    from tests.helpers import approx_equal
    landing, ckpt, out = folders()
    rows = SMALL + [("u9", "p9", None), ("u3", "p1", 1.0), ("u5", "p2", 2.0)]
    arrival = [5, 1, 9, 2, 8, 3, 7, 4, 6, 10, 0, 11, 12, 13]
    df = reviews_frame(spark, rows, arrival)
    jobs.stage_files(df.where("unix_review_time < 6"), landing, ["loaded_at"], 2)
    jobs.run_scored_graph_stream(spark, landing, ckpt, out, buckets=4)
    jobs.stage_files(df.where("unix_review_time >= 6"), landing, ["loaded_at"], 2)
    jobs.run_scored_graph_stream(spark, landing, ckpt, out, buckets=4)
    got = {(r.user_id, r.product_id): r for r in jobs.streamed_scores(spark, out).collect()}
    want = {(r.user_id, r.product_id): r
            for r in scoring.first_cycle(graph.build_rating_graph(df)).scored_edges().collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert all(approx_equal(got[k][c], r[c]) for c in ("fairness", "goodness", "reliability"))


@pytest.mark.parametrize("stopped_at", ["goodness", "reliability", "fairness"])
def test_scores_catch_up_after_a_stop_between_merge_and_refresh(spark, monkeypatch, stopped_at):
    from trustgraph.operators import scoring
    from trustgraph.operators.graph_store import RatingGraphStore
    landing, ckpt, out = folders()
    df = reviews_frame(spark, SMALL, list(range(len(SMALL))))
    jobs.stage_files(df.where("unix_review_time < 4"), landing, ["loaded_at"], 1)
    jobs.run_scored_graph_stream(spark, landing, ckpt, out, buckets=2)
    jobs.stage_files(df.where("unix_review_time >= 4"), landing, ["loaded_at"], 1)
    replace = RatingGraphStore._replace_buckets

    def fail(self, table, *args, **kw):
        if table == f"scores/{stopped_at}":
            raise RuntimeError("stopped")
        return replace(self, table, *args, **kw)

    monkeypatch.setattr(RatingGraphStore, "_replace_buckets", fail)
    with pytest.raises(Exception, match="stopped"):
        jobs.run_scored_graph_stream(spark, landing, ckpt, out)
    monkeypatch.undo()
    jobs.run_scored_graph_stream(spark, landing, ckpt, out)
    columns = ["user_id", "product_id", "fairness", "goodness", "reliability"]
    got = sorted(map(tuple, jobs.streamed_scores(spark, out).select(columns).collect()))
    want = sorted(map(tuple, scoring.first_cycle(graph.build_rating_graph(df)).scored_edges().select(columns).collect()))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(abs(a - b) < 1e-12 for x, y in zip(got, want) for a, b in zip(x[2:], y[2:]))


def test_ranges_are_replayed_in_order(spark):
    landing, _, _ = folders()
    df = spark.range(1000).selectExpr("1000 - id AS t")
    assert jobs.stage_files(df, landing, ["t"], 4) == 1
    files = sorted((os.stat(f).st_mtime_ns, f) for f in glob.glob(f"{landing}/*.parquet"))
    ends = [spark.read.parquet(f).selectExpr("min(t)", "max(t)").first() for _, f in files]
    assert len(ends) == 4 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def test_a_stopped_stream_continues_with_new_files(spark):
    landing, ckpt, out = folders()
    df = spark.createDataFrame(TAGS + TAGS[:3], "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    for part in ("timestamp < 1004", "timestamp >= 1004"):
        jobs.stage_files(df.where(part), landing, ["timestamp"], 2)
        jobs.run_tag_count_stream(spark, landing, ckpt, out)
    want = sorted(tuple(r) for r in catalog.tag_counts(df).collect())
    assert sorted(tuple(r) for r in jobs.streamed_counts(spark, out, "tag").collect()) == want
