from trustgraph.sources.catalog_csv import (catalog_csv_rejects, parse_movie_csv,
                                            parse_tag_csv, quote_blind_fields)

# Made-up catalogue CSV lines: a BOM header, CRLF endings, quoted commas and quotes,
# a line cut inside a quoted field, an extra field, an empty line and a bad id.
MOVIE_LINES = ["﻿movieId,title,genres\r", "1,Paper Moonrise (1995),Comedy|Drama\r",
               '2,"Long Alley, The (1947)",Crime|Film-Noir', '5,"Say ""When"", Again (2001)",',
               '6,"Cut short (20', "7,Extra,Drama,More", "", "x8,Bad id,Drama",
               '9,"",Drama', "10, Spaced ,"]
TAG_LINES = ["userId,movieId,tag,timestamp", '1,2,"slow, but good",1005', "1,2,,1006",
             "1,2", "1,2,dark,99999999999999999999", '3,4,"",7', "5,6,funny|dark,8\r"]


def catalog_lines(spark):
    rows = [("movies-00.csv", i + 1, v) for i, v in enumerate(MOVIE_LINES)]
    rows += [("tags-00.csv", i + 1, v) for i, v in enumerate(TAG_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_movies_parse_with_quotes(spark):
    got = {r.line_no: (r.movie_id, r.title, r.genres)
           for r in parse_movie_csv(catalog_lines(spark)).collect()}
    assert got == {2: (1, "Paper Moonrise (1995)", "Comedy|Drama"),
                   3: (2, "Long Alley, The (1947)", "Crime|Film-Noir"),
                   4: (5, 'Say "When", Again (2001)', None),
                   9: (9, "", "Drama"), 10: (10, " Spaced ", None)}


def test_tags_parse(spark):
    got = {r.line_no: (r.user_id, r.movie_id, r.tag, r.timestamp)
           for r in parse_tag_csv(catalog_lines(spark)).collect()}
    assert got == {2: (1, 2, "slow, but good", 1005), 3: (1, 2, None, 1006),
                   6: (3, 4, "", 7), 7: (5, 6, "funny|dark", 8)}


def test_rejects_cover_the_rest(spark):
    got = sorted((r.file_name, r.line_no, r.value) for r in catalog_csv_rejects(catalog_lines(spark)).collect())
    assert got == [("movies-00.csv", 5, '6,"Cut short (20'), ("movies-00.csv", 6, "7,Extra,Drama,More"),
                   ("movies-00.csv", 8, "x8,Bad id,Drama"), ("tags-00.csv", 4, "1,2"),
                   ("tags-00.csv", 5, "1,2,dark,99999999999999999999")]


def test_quote_blind_split(spark):
    got = {r.line_no: (r.title_field, r.last_field)
           for r in quote_blind_fields(catalog_lines(spark)).collect()}
    assert got[1] == ("title", "genres")
    assert got[3] == ('"Long Alley', "Crime|Film-Noir")
    assert got[4] == ('"Say ""When""', "")
    assert got[7] == (None, "")


def test_quoted_ids_and_a_second_carriage_return(spark):
    rows = [("movies-1.csv", 2, '"7",Title,Drama'), ("tags-1.csv", 2, '"1","2","dark","3"'), ("tags-1.csv", 3, "1,2,dark,3\r\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    assert [r.movie_id for r in parse_movie_csv(lines).collect()] == [7]
    assert [(r.line_no, r.user_id, r.timestamp) for r in parse_tag_csv(lines).collect()] == [(2, 1, 3)]
    assert [r.line_no for r in catalog_csv_rejects(lines).collect()] == [3]
