from trustgraph.operators import catalog
from trustgraph.operators.ranking import rank_rows

# Catalogue and tag rows made up for the test, with the usual dirt: a repeated title, a
# title with a trailing space, a trailing pipe, an empty and a null genre list, a genre
# listed twice, case variants and multi-tag entries.
MOVIES = [(1, "Paper Moonrise (1995)", "Comedy|Drama"),
          (2, "Long Alley, The (1947)", "Crime|Film-Noir"),
          (3, "Long Alley, The (1981)", "Crime|Drama|Film-Noir"),
          (4, "Paper Moonrise (1995)", "Drama"),
          (5, 'Say "When", Again (2001)', "(no genres listed)"),
          (6, "Été (2010)", "Drama|"),
          (7, "Long Alley, The (2004)", "Crime"),
          (8, None, None),
          (9, "Paper Moonrise (1995) ", ""),
          (10, "Odd (1999)", "film-noir|Drama||Drama")]

TAGS = [(1, 1, "funny", 1000), (1, 2, "dark|moody", 1001), (2, 2, "dark", 1002),
        (2, 1, "Funny", 1003), (3, 1, "funny", 1004), (3, 3, "slow, but good", 1005),
        (4, 4, "", 1006), (4, 4, None, 1007), (5, 5, " funny|x||", 1008)]


def movies(spark):
    return spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")


def tags(spark):
    return spark.createDataFrame(TAGS, "user_id bigint, movie_id bigint, tag string, timestamp bigint")


def test_genre_ranking_order_and_counts(spark):
    rows = catalog.genre_ranking(movies(spark)).orderBy("rank").collect()
    assert [(r.genre, r.n, r.rank) for r in rows] == [
        ("(no genres listed)", 1, 1), ("Comedy", 1, 2), ("film-noir", 1, 3),
        ("Film-Noir", 2, 4), ("Crime", 3, 5), ("Drama", 6, 6)]


def test_tag_ranking_keeps_tokens_exact(spark):
    rows = catalog.tag_ranking(tags(spark)).orderBy("rank").collect()
    assert [(r.tag, r.n) for r in rows] == [(" funny", 1), ("Funny", 1), ("moody", 1),
                                            ("slow, but good", 1), ("x", 1), ("dark", 2),
                                            ("funny", 2)]
    (top,) = catalog.most_frequent_tag(tags(spark)).collect()
    assert (top.tag, top.n) == ("dark", 2)
    assert catalog.most_frequent_tag(tags(spark).limit(0)).count() == 0
    assert catalog.distinct_tag_count(tags(spark)).first().n == 7


def test_one_genre(spark):
    assert [tuple(r) for r in catalog.count_genre(movies(spark)).collect()] == [("Film-Noir", 2)]
    assert catalog.count_genre(movies(spark), "Western").count() == 0
    ids = sorted(r.movie_id for r in catalog.movies_with_genre(movies(spark)).collect())
    assert ids == [2, 3]


def test_titles(spark):
    counts = {r.title: r.n for r in catalog.title_counts(movies(spark)).collect()}
    assert counts["Paper Moonrise (1995)"] == 2 and counts["Paper Moonrise (1995) "] == 1
    assert sum(counts.values()) == 9
    assert catalog.distinct_titles(movies(spark)).count() == 8
    assert catalog.count_distinct_titles(movies(spark)).first().n == 8
    assert catalog.count_distinct_titles(movies(spark).limit(0)).first().n == 0


def test_genre_tokens_keep_repeats(spark):
    rows = catalog.genre_tokens(movies(spark)).where("movie_id = 10").collect()
    assert sorted(r.genre for r in rows) == ["Drama", "Drama", "film-noir"]


def test_rank_rows_across_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 97 as bigint) as n",
                                         "concat('k', cast(id as string)) as key")
    ranked = rank_rows(df.repartition(13), ["n", "key"]).collect()
    expected = sorted((r.n, r.key) for r in ranked)
    assert sorted((r.rank, r.n, r.key) for r in ranked) == [
        (i + 1, n, k) for i, (n, k) in enumerate(expected)]


def test_rankings_of_an_empty_catalogue(spark):
    empty = movies(spark).limit(0)
    assert catalog.genre_ranking(empty).count() == 0
    assert catalog.genre_ranking(empty).columns == ["genre", "n", "rank"]
    assert catalog.count_genre(empty).count() == 0
