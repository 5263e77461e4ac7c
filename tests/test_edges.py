import pytest

from trustgraph.sources.edges import parse_edge_lines, validate_edge_lines
from tests.helpers import lines_frame


def test_both_layouts_read_alike(spark):
    lines = [' "u1", "p1",\t1.0', ' "u1", "p2",\t0.5', "u2,0000013714,-0.5", "u:3 ,p3,\t-1"]
    got = [tuple(r) for r in parse_edge_lines(lines_frame(spark, lines)).collect()]
    assert got == [("u1", "p1", 1.0), ("u1", "p2", 0.5), ("u2", "0000013714", -0.5),
                   ("u:3", "p3", -1.0)]


def test_malformed_line_fails_the_job(spark):
    with pytest.raises(Exception, match="malformed edge line"):
        parse_edge_lines(lines_frame(spark, ["u1,p1,1.0", "u2,p2"])).collect()
    with pytest.raises(Exception, match="malformed edge line"):
        parse_edge_lines(lines_frame(spark, ["u1,p1,high"])).collect()


def test_validation_counts(spark):
    lines = ["u1,p1,1.0", "u1,p1,0.5", "u2,p1,2.0", "u2,p2", "u3,p2,x", ' "u1", "p1",\t1.0',
             "u4,p3,-1"]
    (r,) = validate_edge_lines(lines_frame(spark, lines)).collect()
    assert r.asDict() == {"lines": 7, "bad_lines": 2, "edges": 3, "repeated_pairs": 1,
                          "out_of_range": 1, "users": 3, "products": 2}


def test_only_decimal_numbers_are_scores(spark):
    lines = [f"u{i},p,{s}" for i, s in enumerate(["NaN", "Infinity", "1.0d", "-inf", "0x1", "1e-1", ".5", "-1."])]
    assert validate_edge_lines(lines_frame(spark, lines)).first().bad_lines == 5


def test_malformed_line_fails_whatever_is_read(spark):
    edges = parse_edge_lines(lines_frame(spark, ["u1,p1,1.0", "u2,p2"]))
    for action in (edges.count, edges.select("user_id").collect):
        with pytest.raises(Exception, match="malformed edge line"):
            action()
