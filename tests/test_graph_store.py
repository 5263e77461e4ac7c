import pytest

from trustgraph.operators import graph, scoring
from trustgraph.operators.graph_store import RatingGraphStore
from tests.helpers import approx_equal, reviews_frame

OLD = [("u1", "p1", 5.0), ("u1", "p2", 4.0), ("u2", "p1", 1.0), ("u3", "p3", 2.0),
       ("u3", "p4", 3.0), ("u3", "p4", 3.0), ("u6", "p6", 5.0)]
NEW = [("u1", "p1", 2.0), ("u4", "p1", 3.0), ("u3", "p4", 1.0), ("u5", "p5", None),
       ("u2", "p2", 5.0), ("u6", "p6", 1.0)]


def edges_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_matches_full_rebuild_and_is_idempotent(spark, workdir):
    store = RatingGraphStore(spark, workdir, buckets=4)
    store.merge(reviews_frame(spark, OLD), "old")
    store.merge(reviews_frame(spark, NEW), "new")
    full = graph.build_rating_graph(reviews_frame(spark, OLD + NEW))
    assert edges_of(store.edges()) == edges_of(full)
    store.merge(reviews_frame(spark, NEW), "new")
    assert edges_of(store.edges()) == edges_of(full)


def test_merging_in_halves_gives_the_same_table(spark, workdir, tmp_path):
    one = RatingGraphStore(spark, workdir, buckets=3)
    one.merge(reviews_frame(spark, OLD), "old")
    one.merge(reviews_frame(spark, NEW), "new")
    two = RatingGraphStore(spark, str(tmp_path / "two"), buckets=3)
    two.merge(reviews_frame(spark, OLD), "old")
    two.merge(reviews_frame(spark, NEW[:3]), "new-a")
    two.merge(reviews_frame(spark, NEW[3:]), "new-b")
    assert edges_of(one.edges()) == edges_of(two.edges())


def test_refreshed_scores_equal_scoring_from_scratch(spark, workdir):
    store = RatingGraphStore(spark, workdir, buckets=4)
    store.merge(reviews_frame(spark, OLD), "old")
    store.refresh_scores()
    changed = store.merge(reviews_frame(spark, NEW), "new")
    store.refresh_scores(changed)
    got = {(r.user_id, r.product_id): r for r in store.scored_edges().collect()}
    full = graph.build_rating_graph(reviews_frame(spark, OLD + NEW))
    want = {(r.user_id, r.product_id): r for r in scoring.first_cycle(full).scored_edges().collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("score", "fairness", "goodness", "reliability"):
            assert approx_equal(got[k][c], r[c]), (k, c)


@pytest.mark.parametrize("changed_products, staged", [(range(2), True), (range(1, 9), False)])
def test_scores_are_staged_only_when_most_of_them_stay(spark, tmp_path, changed_products, staged):
    store = RatingGraphStore(spark, str(tmp_path), buckets=3)
    old = [(f"u{u}", f"p{p}", float(1 + u * p % 5)) for u in range(6) for p in range(9) if (u + p) % 3]
    new = [("u0", f"p{p}", 2.0) for p in changed_products] + [("u9", "p20", 4.0)]
    store.merge(reviews_frame(spark, old), "old")
    store.refresh_after("old")
    store.merge(reviews_frame(spark, new), "new")
    store.refresh_after("new")
    want = scoring.first_cycle(graph.build_rating_graph(reviews_frame(spark, old + new))).scored_edges()
    columns = ["user_id", "product_id", "score", "fairness", "goodness", "reliability"]
    got, want = (sorted(tuple(r) for r in df.select(columns).collect()) for df in (store.scored_edges(), want))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(g[2:] == pytest.approx(w[2:]) for g, w in zip(got, want))
    assert any(p.name.startswith("scores-") for p in (tmp_path / "_staging").iterdir()) == staged


def test_a_merge_that_never_finished_is_ignored(spark, workdir):
    store = RatingGraphStore(spark, workdir, buckets=4)
    store.merge(reviews_frame(spark, OLD), "old")
    store._ledger().drop("batch_id").write.partitionBy("bucket").parquet(f"{workdir}/ledger/batch_id=crashed")
    store.merge(reviews_frame(spark, NEW), "new")
    assert edges_of(store.edges()) == edges_of(graph.build_rating_graph(reviews_frame(spark, OLD + NEW)))
