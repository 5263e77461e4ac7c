"""Reviewers who rate in step, as hired or duplicate accounts do.

Two users are linked if they rated at least ``min_common`` of the same products and agree on every
product they have in common.  Popular products make most pairs of users meet somewhere, so pairs are
never formed from one product's raters as such:

* Users with equal ratings form one class, and only one user of each class is compared.
* A user's products are ordered from the rarest to the most popular.  Linked users share
  ``min_common`` products, so the first one they share is never among the last ``min_common - 1``.
* Where many users agree on that first product, they are split by the next product they may share,
  and so on.  Users who still meet after ``min_common`` products do share that many.

The pairs found are then compared on all their ratings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgraph.operators.components import connected_components
from trustgraph.operators.lineage import materialize
from trustgraph.operators.skew import find_hot_keys, salted_join
from trustgraph.session import new_work_dir

#: Lists of users who agree on a product are split further beyond this length.
LONG_LIST = 200


def _saved(df: DataFrame) -> DataFrame:
    return materialize(df, new_work_dir(df.sparkSession, "coordination"))


def _classes(edges: DataFrame, min_common: int) -> DataFrame:
    """``user_id, leader, size``: the least user with the same ratings, and how many have them."""
    ratings = (edges.groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("product_id", "score")).alias("h0"),
                    F.bit_xor(F.xxhash64("score", "product_id", F.lit(1))).alias("h1"))
               .where(F.col("n") >= min_common))
    ratings = _saved(ratings)
    same = ["n", "h0", "h1"]
    leaders = ratings.groupBy(*same).agg(F.min("user_id").alias("leader"), F.count(F.lit(1)).alias("size"))
    return salted_join(ratings, leaders, same, find_hot_keys(ratings, same), "user_id").select("user_id", "leader", "size")


def _candidates(ranked: DataFrame, min_common: int, long_list: int) -> DataFrame:
    """Pairs ``a, b`` of users that may be linked; ``ranked`` has ``user_id, place, left, product_id, score``."""
    step = F.xxhash64("key", "product_id", "score")
    lists = ranked.where(F.col("left") >= min_common - 1).withColumn("key", F.lit(0)).select("user_id", "place", step.alias("key"))
    found = []
    for depth in range(1, min_common + 1):
        lists = _saved(lists)
        lengths = _saved(lists.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        short = lengths if depth == min_common else lengths.where(F.col("n") <= long_list)
        members = lists.join(short, "key").select("key", "user_id")
        found.append(members.select("key", F.col("user_id").alias("a")).join(members.select("key", F.col("user_id").alias("b")), "key")
                     .where("a < b").select("a", "b"))
        if depth < min_common:
            split = lists.join(lengths.where(F.col("n") > long_list), "key", "left_semi").withColumnRenamed("place", "last")
            lists = (split.join(ranked, "user_id").where((F.col("place") > F.col("last")) & (F.col("left") >= min_common - depth - 1))
                     .select("user_id", "place", step.alias("key")))
    return reduce(DataFrame.union, found).distinct()


def _links(edges: DataFrame, min_common: int, long_list: int) -> DataFrame:
    """Pairs ``a, b`` of users who share ``min_common`` products or more and agree on all they share."""
    popularity = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("raters"))
    order = Window.partitionBy("user_id").orderBy("raters", "product_id")
    ranked = _saved(salted_join(edges, popularity, "product_id", find_hot_keys(edges, "product_id"), "user_id")
                    .withColumn("place", F.row_number().over(order))
                    .withColumn("left", F.count(F.lit(1)).over(Window.partitionBy("user_id")) - F.col("place")))
    pairs = _candidates(ranked, min_common, long_list)
    n = ranked.where("place = 1").select("user_id", (F.col("left") + 1).alias("n"))
    sized = (pairs.join(n.toDF("a", "n_a"), "a").join(n.toDF("b", "n_b"), "b")
             .select(F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("few"),
                     F.when(F.col("n_a") <= F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("many")))
    common = (sized.join(edges.toDF("few", "product_id", "score"), "few")
              .join(edges.toDF("many", "product_id", "other"), ["many", "product_id"]))
    return (common.groupBy("few", "many").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") != F.col("other")).alias("differ"))
            .where((F.col("n") >= min_common) & (F.col("differ") == 0)).select(F.col("few").alias("a"), F.col("many").alias("b")))


def coordinated_groups(edges: DataFrame, min_common: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """``group_id, user_id, group_size, n_links`` for every user linked to another one.

    ``edges`` has one row (``user_id, product_id, score``) for each rated pair.  A group is what links
    connect, directly or through others, and is named by its least user.
    """
    edges = _saved(edges.select("user_id", "product_id", "score"))
    alone = _saved(edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1"))
    edges = edges.join(alone, "product_id", "left_anti").select("user_id", "product_id", "score")
    classes = _saved(_classes(edges, min_common))
    leaders = _saved(classes.where("user_id = leader").select("user_id", "size"))
    links = _saved(_links(_saved(edges.join(leaders, "user_id", "left_semi")), min_common, long_list))
    both = links.union(links.select("b", "a"))
    partners = both.join(leaders.toDF("b", "size"), "b").groupBy("a").agg(F.sum("size").alias("partners")).withColumnRenamed("a", "leader")
    roots = connected_components(links).withColumnRenamed("vertex", "leader")
    linked = _saved(classes.where("user_id = leader").select("leader", "size").join(partners, "leader", "left").join(roots, "leader", "left")
                    .select("leader", F.coalesce("root", "leader").alias("group_id"), "size",
                            (F.col("size") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
                    .where("n_links > 0"))
    sizes = linked.groupBy("group_id").agg(F.sum("size").alias("group_size"))
    named = linked.drop("size").join(sizes, "group_id")
    return (salted_join(classes.select("user_id", "leader"), named, "leader", find_hot_keys(classes, "leader"), "user_id")
            .select("group_id", "user_id", "group_size", "n_links"))
