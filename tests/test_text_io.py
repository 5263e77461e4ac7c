import glob
import os

import pytest

from trustgraph.sources import text_io
from trustgraph.sources.text_io import read_counts, read_edge_folder, write_counts, write_edges


def test_counts_round_trip_keeps_awkward_keys(spark, workdir):
    # keys made up for the test: spaces, a quote, a tab, a comma and non-ASCII text
    rows = [(" a ", 1), ('b"c', 2), ("d\te", 3), ("slow, but good", 4), ("Été ☃", 5), ("x", 6)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    write_counts(df, f"{workdir}/c", order=["n"])
    assert sorted(tuple(r) for r in read_counts(spark, f"{workdir}/c").collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_counts(df, f"{workdir}/c")


def test_single_file_counts_in_rank_order(spark, workdir):
    df = spark.range(0, 300).selectExpr("concat('k', cast(id as string)) as key",
                                        "cast(300 - id as bigint) as n").repartition(5)
    write_counts(df, f"{workdir}/c", order=["n", "key"], single_file=True)
    (part,) = glob.glob(f"{workdir}/c/part-*")
    ns = [int(line.rstrip("\n").split("\t")[1]) for line in open(part, encoding="utf-8")]
    assert ns == sorted(ns) and len(ns) == 300


def test_edge_folder_round_trip(spark, workdir):
    rows = [("u:1", "0000013714", 1.0), (" u2", "B0x", -0.5), ("u3", "p,3", 0.25)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, score double")
    write_edges(df.repartition(3), f"{workdir}/e", single_file=True)
    (part,) = glob.glob(f"{workdir}/e/part-*")
    users = [line.split(",")[0] for line in open(part, encoding="utf-8")]
    assert users == sorted(users)
    assert sorted(tuple(r) for r in read_edge_folder(spark, f"{workdir}/e").collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_edges(df, f"{workdir}/e")


def test_numbered_lines_feed_the_line_parsers(spark, workdir):
    from trustgraph.sources import catalog_csv, feed, read_edges, read_numbered_lines
    import os
    os.makedirs(f"{workdir}/raw")
    with open(f"{workdir}/raw/movies-01.csv", "w", encoding="utf-8", newline="") as f:
        f.write('movieId,title,genres\r\n1,"A, The (1999)",Drama\r\n\r\n2,B (2001),\r\n')
    with open(f"{workdir}/raw/edges.txt", "w", encoding="utf-8") as f:
        f.write(' "u1", "p1",\t1.0\nu2,p2,-0.5\n')
    lines = read_numbered_lines(spark, f"{workdir}/raw/movies-01.csv")
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        ("movies-01.csv", 1, "movieId,title,genres\r"), ("movies-01.csv", 2, '1,"A, The (1999)",Drama\r'),
        ("movies-01.csv", 3, "\r"), ("movies-01.csv", 4, "2,B (2001),\r")]
    movies = sorted(tuple(r)[2:] for r in catalog_csv.parse_movie_csv(lines).collect())
    assert movies == [(1, "A, The (1999)", "Drama"), (2, "B (2001)", None)]
    edges = sorted(tuple(r) for r in read_edges(spark, f"{workdir}/raw/edges.txt").collect())
    assert edges == [("u1", "p1", 1.0), ("u2", "p2", -0.5)]
    assert feed.parse_review_feed(read_numbered_lines(spark, f"{workdir}/raw/edges.txt")).count() == 0


def test_file_readers(spark, workdir):
    import os
    from trustgraph.sources import read_movies, read_review_feed, read_tags
    os.makedirs(f"{workdir}/cat")
    with open(f"{workdir}/cat/tags-01.csv", "w", encoding="utf-8") as f:
        f.write('userId,movieId,tag,timestamp\n1,2,"slow, but good",5\n1,2\n')
    with open(f"{workdir}/cat/movies-01.csv", "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n7,"X, The (1990)",Drama\n')
    # made-up feed lines for the test
    with open(f"{workdir}/feed.json", "w", encoding="utf-8") as f:
        f.write('{"reviewerID": "u", "asin": "p", "overall": 4}\nnot json\n\n')
    tags, tag_rejects = read_tags(spark, f"{workdir}/cat")
    assert [r.tag for r in tags.collect()] == ["slow, but good"]
    assert [r.line_no for r in tag_rejects.collect()] == [3]
    movies, movie_rejects = read_movies(spark, f"{workdir}/cat")
    assert [r.title for r in movies.collect()] == ["X, The (1990)"] and movie_rejects.count() == 0
    ratings, bad = read_review_feed(spark, f"{workdir}/feed.json")
    assert [(r.user_id, r.stars) for r in ratings.collect()] == [("u", 4.0)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "malformed")]


def test_line_numbers_of_a_file_read_by_several_tasks(spark, workdir):
    lines = [f"line {i}" + "\r" * (i % 7 == 0) for i in range(1, 3001)]
    with open(f"{workdir}/big.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{workdir}/small.txt", "w", encoding="utf-8") as f:
        f.write("a\n\nb")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        df = text_io.read_numbered_lines(spark, workdir)
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {**{("big.txt", i + 1): v for i, v in enumerate(lines)},
                   ("small.txt", 1): "a", ("small.txt", 2): "", ("small.txt", 3): "b"}


def test_jobs_start_from_raw_files(spark, workdir):
    from trustgraph.plans.scoring import validate_edge_lines
    os.makedirs(f"{workdir}/edge_lines")
    with open(f"{workdir}/edge_lines/part.csv", "w", encoding="utf-8") as f:
        f.write("u1,p1,1.0\nu2,p1,0.5\nu2\n")
    row = validate_edge_lines(spark, workdir).first()
    assert (row.lines, row.bad_lines, row.edges) == (3, 1, 2)


def test_carriage_returns_in_keys_survive(spark, workdir):
    rows = [("a\rb", 1), ("c\r\nd", 2), ("e\nf", 3), ("g\r", 4)]
    text_io.write_counts(spark.createDataFrame(rows, "key string, n bigint"), f"{workdir}/counts")
    assert sorted(tuple(r) for r in text_io.read_counts(spark, f"{workdir}/counts").collect()) == rows
