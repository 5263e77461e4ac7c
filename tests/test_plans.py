"""Physical-plan properties: no Python in the hot path, pruned scans, bounded top-k."""

import os

import pytest

from trustgraph.operators import catalog, graph, scoring
from trustgraph.plans._io import table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_build_prunes_columns_and_stays_on_the_jvm(spark, data_dir):
    reviews = table(spark, os.path.join(data_dir, "sf0.001"), "reviews")
    p = plan(graph.build_rating_graph(reviews))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "review_text" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "partial_sum" in p or "partial_count" in p


def test_top_tag_is_a_bounded_top_k(spark, data_dir):
    tags = table(spark, os.path.join(data_dir, "sf0.001"), "tags")
    p = plan(catalog.most_frequent_tag(tags))
    assert "TakeOrderedAndProject" in p


def test_cycle_aggregates_partially_and_uses_no_window(spark, data_dir):
    lines = table(spark, os.path.join(data_dir, "sf0.001"), "edge_lines")
    from trustgraph.sources.edges import parse_edge_lines
    p = plan(scoring.first_cycle(parse_edge_lines(lines)).scored_edges())
    assert "Window" not in p
    assert "partial_avg" in p


def test_genre_filter_runs_before_the_explode(spark, data_dir):
    movies = table(spark, os.path.join(data_dir, "sf0.001"), "movies")
    df = catalog.count_genre(movies)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    gen = optimized.index("Generate")
    assert "array_contains" in optimized[gen:]


def test_plan_stays_flat_across_cycles(spark, data_dir, tmp_path):
    from trustgraph.sources.edges import parse_edge_lines
    lines = table(spark, os.path.join(data_dir, "sf0.001"), "edge_lines")
    edges = parse_edge_lines(lines)
    one = scoring.run_cycles(edges, str(tmp_path / "one"), 1).scored
    four = scoring.run_cycles(edges, str(tmp_path / "four"), 4).scored
    def size(df):
        return len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(four) <= size(one) + 40
    assert "Join" not in four._jdf.queryExecution().optimizedPlan().toString()


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from trustgraph import session
    spark = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    for use in (session.checkpoint_root, lambda s: session.ensure_checkpoint_dir(s, "/somewhere")):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            use(spark)
