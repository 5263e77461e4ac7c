from trustgraph.operators import graph
from trustgraph.sources import feed
from tests.helpers import lines_frame

# Made-up feed lines for the test, covering every way a line can fail.
LINES = [
    '{"reviewerID": "u1", "asin": "p1", "helpful": [0, 0], "reviewText": "good, cheap: buy", "overall": 5.0, "summary": "ok"}',
    '{"reviewerID": "u5", "asin": "p1", "overall": 4.0}',
    '{"reviewerID": "u:6", "asin": "p1", "overall": 2, "summary": "ok", "unixReviewTime": 1262304000}',
    '{"reviewerID": "u7", "asin": "p1", "overall": 3.0, "summary": "overall"}',
    '{"asin": "p1", "overall": 3.0, "summary": "ok"}',
    '{"reviewerID": "u8", "asin": "p1", "overall": 9.0, "summary": "ok"}',
    'not json',
    '',
    '   \t ',
    '{"reviewerID": "u9", "asin": "p1", "overall": "4.0"}',
    '{"reviewerID": "u9", "asin": "p1", "overall": null}',
    '{"reviewerID": null, "asin": "p1", "overall": 4.0}',
    '{"reviewerID": 12, "asin": "p1", "overall": 4.0}',
    '{reviewerID: "u10", "asin": "p1", "overall": 4.0}',
    '{"reviewerID": "u11", "asin": "p1", "overall": 4.0',
    '{"reviewerID": "u12", "asin": "p1", "overall": 4.0} trailing',
    '{"reviewerID": "u13", "asin": "p1", "overall": 4.0} {"reviewerID": "u14"}',
    '[{"reviewerID": "u15", "asin": "p1", "overall": 4.0}]',
    '{"overall": 1, "asin": "0000013714", "reviewerID": "u16", "unixReviewTime": 1.5, "style": {"a": 1}}',
    '<html><body>502 Bad Gateway</body></html>',
]


def test_valid_lines_become_ratings(spark):
    rows = feed.parse_review_feed(lines_frame(spark, LINES)).collect()
    got = {r.line_no: (r.user_id, r.product_id, r.stars, r.review_time) for r in rows}
    assert got == {1: ("u1", "p1", 5.0, None), 2: ("u5", "p1", 4.0, None),
                   3: ("u:6", "p1", 2.0, 1262304000), 4: ("u7", "p1", 3.0, None),
                   19: ("u16", "0000013714", 1.0, None)}


def test_quarantine_reasons(spark):
    rows = feed.invalid_review_lines(lines_frame(spark, LINES)).collect()
    got = {r.line_no: r.reason for r in rows}
    assert got == {5: "missing_id", 6: "bad_rating", 7: "malformed", 10: "bad_rating",
                   11: "missing_rating", 12: "missing_id", 13: "missing_id", 14: "malformed",
                   15: "malformed", 16: "malformed", 17: "malformed", 18: "malformed",
                   20: "malformed"}
    assert all(r.value == LINES[r.line_no - 1] for r in rows)


def test_every_non_blank_line_is_accounted_for_once(spark):
    df = lines_frame(spark, LINES)
    valid = {r.line_no for r in feed.parse_review_feed(df).collect()}
    invalid = {r.line_no for r in feed.invalid_review_lines(df).collect()}
    assert not valid & invalid
    assert valid | invalid == {i + 1 for i, v in enumerate(LINES) if v.strip()}


def test_feed_graph_equals_graph_of_valid_lines(spark):
    dup = LINES + [LINES[0], '{"reviewerID": "u5", "asin": "p2", "overall": 4.5}']
    ratings = graph.feed_ratings(feed.parse_review_feed(lines_frame(spark, dup)))
    edges = {(r.user_id, r.product_id): r.score for r in graph.edges_from_ratings(ratings).collect()}
    assert edges == {("u5", "p1"): 0.5, ("u:6", "p1"): -0.5, ("u7", "p1"): 0.0,
                     ("u16", "0000013714"): -1.0, ("u5", "p2"): 0.75}


def test_text_after_the_object_and_repeated_keys(spark):
    # made-up lines: the end of a dumped array, and an object with a key twice
    rating = '{"reviewerID": "u", "asin": "p", "overall": 4}'
    lines = [rating + "]", rating + "] garbage", rating + ', {"a": 1}', rating + ', "b": 2',
             rating[:-1] + ', "style": {"size": 1, "size": 2}}']
    found = feed.classify_feed_lines(lines_frame(spark, lines)).collect()
    assert [r.reason for r in sorted(found, key=lambda r: r.line_no)] == ["malformed"] * 4 + [None]
