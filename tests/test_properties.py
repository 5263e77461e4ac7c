"""Generated inputs checked against small pure-Python versions of the same rules."""

import json
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trustgraph.operators import catalog, graph, scoring
from trustgraph.sources import feed
from tests.helpers import approx_equal, lines_frame, reviews_frame

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.sampled_from(["u1", "u2", "u3", "U1", "u:4", " u5"])
products = st.sampled_from(["p1", "p2", "0003", "B0x"])
stars = st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 0.0, 6.0, 50.0]))
reviews = st.lists(st.tuples(ids, products, stars), min_size=0, max_size=30)


def brute_edges(rows):
    pairs = defaultdict(list)
    for u, p, s in rows:
        if s is not None and 1 <= s <= 5:
            pairs[(u, p)].append((s - 1) / 2 - 1)
    return {k: v[0] for k, v in pairs.items() if len(v) == 1}


def brute_rev2(edges, cycles):
    f = {u: 0.75 for u, _ in edges}
    r = {e: 0.75 for e in edges}
    g = {p: 0.75 for _, p in edges}
    for _ in range(cycles):
        by_p = defaultdict(list)
        for (u, p), s in edges.items():
            by_p[p].append(s * r[(u, p)])
        g = {p: sum(v) / len(v) for p, v in by_p.items()}
        r = {(u, p): (f[u] + 1 - abs(s - g[p]) / 2) / 2 for (u, p), s in edges.items()}
        by_u = defaultdict(list)
        for (u, p), v in r.items():
            by_u[u].append(v)
        f = {u: sum(v) / len(v) for u, v in by_u.items()}
    return f, g, r


@SETTINGS
@given(rows=reviews)
def test_graph_build_matches_brute_force(spark, rows):
    got = {(r.user_id, r.product_id): r.score
           for r in graph.build_rating_graph(reviews_frame(spark, rows)).collect()}
    assert got == brute_edges(rows)


@SETTINGS
@given(rows=reviews, cycles=st.integers(min_value=1, max_value=2))
def test_scores_match_brute_force(spark, rows, cycles, tmp_path_factory):
    edges = brute_edges(rows)
    df = graph.build_rating_graph(reviews_frame(spark, rows))
    run = scoring.run_cycles(df, str(tmp_path_factory.mktemp("cycles")), cycles)
    f, g, r = brute_rev2(edges, cycles)
    got = {(x.user_id, x.product_id): x for x in run.scored.collect()}
    assert got.keys() == edges.keys()
    for (u, p), x in got.items():
        assert approx_equal(x.fairness, f[u]) and approx_equal(x.goodness, g[p])
        assert approx_equal(x.reliability, r[(u, p)])


tokens = st.text(alphabet=st.sampled_from(list("ab |,\"É")), max_size=8)


@SETTINGS
@given(tags=st.lists(st.one_of(st.none(), tokens), max_size=25))
def test_tag_counts_and_ranks_match_brute_force(spark, tags):
    df = spark.createDataFrame([(1, 1, t, 0) for t in tags],
                               "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    want = Counter(tok for t in tags if t is not None for tok in t.split("|") if tok)
    rows = catalog.tag_ranking(df).collect()
    assert {r.tag: r.n for r in rows} == dict(want)
    order = sorted(want.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))
    assert sorted((r["rank"], r.tag) for r in rows) == [(i + 1, k) for i, (k, _) in enumerate(order)]


def brute_feed(line):
    if not line.strip():
        return "blank"
    def no_constants(name):
        raise ValueError(name)
    try:
        obj = json.loads("[" + line + "]", parse_constant=no_constants)
    except ValueError:
        return "malformed"
    if len(obj) != 1 or not isinstance(obj[0], dict):
        return "malformed"
    o = obj[0]
    if not isinstance(o.get("reviewerID"), str) or not isinstance(o.get("asin"), str):
        return "missing_id"
    if o.get("overall") is None:
        return "missing_rating"
    s = o["overall"]
    if isinstance(s, bool) or not isinstance(s, (int, float)) or not 1 <= s <= 5:
        return "bad_rating"
    return None


# Feed lines made up for the test from valid and broken pieces.
values = st.sampled_from(['"u1"', '"p:2"', "4", "4.5", "5.0", '"4.0"', "null", "0", "7",
                          "true", "[1]", '{"a": 1}', "1e0"])
keys = st.sampled_from(["reviewerID", "asin", "overall", "summary"])
objects = st.dictionaries(keys, values, max_size=4).map(
    lambda d: "{" + ", ".join(f'"{k}": {v}' for k, v in d.items()) + "}")
feed_lines = st.one_of(objects, objects.map(lambda s: s[:-1]), objects.map(lambda s: s + " x"),
                       st.sampled_from(["", "  ", "not json", "[]", '{asin: "p"}']))


@SETTINGS
@given(lines=st.lists(feed_lines, max_size=15))
def test_feed_verdicts_match_brute_force(spark, lines):
    df = lines_frame(spark, lines)
    valid = {r.line_no for r in feed.parse_review_feed(df).collect()}
    bad = {r.line_no: r.reason for r in feed.invalid_review_lines(df).collect()}
    for i, line in enumerate(lines, 1):
        want = brute_feed(line)
        if want == "blank":
            assert i not in valid and i not in bad
        elif want is None:
            assert i in valid, line
        else:
            assert bad.get(i) == want, (line, bad.get(i))


texts = st.text(alphabet=st.sampled_from(list('ab ,"|é\t')), min_size=1, max_size=10)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(min_value=0, max_value=10**12), texts, texts),
                     min_size=1, max_size=12))
def test_movie_csv_round_trips_the_csv_writer(spark, rows):
    import csv
    import io
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["movieId", "title", "genres"])
    writer.writerows(rows)
    lines = buf.getvalue().split("\n")[:-1]
    df = spark.createDataFrame([("movies-1.csv", i + 1, v) for i, v in enumerate(lines)],
                               "file_name string, line_no bigint, value string")
    from trustgraph.sources.catalog_csv import catalog_csv_rejects, parse_movie_csv
    got = sorted((r.movie_id, r.title, r.genres) for r in parse_movie_csv(df).collect())
    assert got == sorted(rows)
    assert catalog_csv_rejects(df).count() == 0
