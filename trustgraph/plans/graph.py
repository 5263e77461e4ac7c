"""Rating-graph jobs over the typed ``reviews`` table and the raw ``review_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustgraph.functions.ratings import normalize_rating
from trustgraph.operators import approx, graph
from trustgraph.plans._io import out_dir, table
from trustgraph.sources import feed
from trustgraph.sources.text_io import read_edge_folder, write_edges


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "reviews")


def build_rating_graph(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate reviews, quarantine the invalid ones, write and return the edge table."""
    folder = out_dir(spark, out, "rating-graph")
    ratings, rejects = graph.split_reviews(_reviews(spark, base))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    graph.edges_from_ratings(ratings).write.mode("errorifexists").parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


def normalized_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every review with stars present, rescaled to the signed score without clamping."""
    return normalize_rating(_reviews(spark, base))


def pair_stats(spark: SparkSession, base: str) -> DataFrame:
    """Score sum and rating count of every reviewer-product pair over valid reviews."""
    ratings, _ = graph.split_reviews(_reviews(spark, base))
    return graph.pair_stats(ratings)


def repeated_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the pairs the graph build drops, with how far their ratings disagree."""
    return graph.repeated_pairs(_reviews(spark, base))


def graph_users(spark: SparkSession, base: str) -> DataFrame:
    """User vertices of the rating graph with their number of edges."""
    return graph.vertex_degrees(graph.build_rating_graph(_reviews(spark, base)), "user_id")


def graph_products(spark: SparkSession, base: str) -> DataFrame:
    """Product vertices of the rating graph with their number of edges."""
    return graph.vertex_degrees(graph.build_rating_graph(_reviews(spark, base)), "product_id")


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row census of the graph build: rows, valid, pairs, edges, users, products."""
    return graph.graph_summary(_reviews(spark, base))


def write_edges_round_trip(spark: SparkSession, base: str, out: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """Write the graph as a CSV edge folder and read it back with an explicit schema."""
    path = f"{out_dir(spark, out, 'edge-csv')}/edges"
    write_edges(graph.build_rating_graph(_reviews(spark, base)), path, single_file=single_file)
    return read_edge_folder(spark, path)


def approx_distinct_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct reviewers (HyperLogLog, order-independent)."""
    return approx.approx_distinct(_reviews(spark, base), "reviewer_id")


def approx_distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct products, unaffected by the hot product."""
    return approx.approx_distinct(_reviews(spark, base), "asin")


# --- the raw JSON feed --------------------------------------------------------------------

def parse_review_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed ratings from the raw JSON-lines feed, one per valid line, with its origin."""
    return feed.parse_review_feed(table(spark, base, "review_feed"))


def invalid_review_lines(spark: SparkSession, base: str) -> DataFrame:
    """The feed's quarantine: every non-blank line that is not a rating, with the reason."""
    return feed.invalid_review_lines(table(spark, base, "review_feed"))


def build_rating_graph_from_feed(spark: SparkSession, base: str,
                                 out: str | None = None) -> DataFrame:
    """Parse the feed, quarantine bad lines, write and return the edge table."""
    folder = out_dir(spark, out, "feed-graph")
    lines = table(spark, base, "review_feed")
    feed.invalid_review_lines(lines).write.mode("errorifexists").parquet(f"{folder}/rejects")
    ratings = graph.feed_ratings(feed.parse_review_feed(lines))
    graph.edges_from_ratings(ratings).write.mode("errorifexists").parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


def build_rating_graph_all_sources(spark: SparkSession, base: str,
                                   out: str | None = None) -> DataFrame:
    """One graph from typed reviews and the raw feed; a pair rated in both has no edge."""
    folder = out_dir(spark, out, "all-sources-graph")
    lines = table(spark, base, "review_feed")
    typed, rejects = graph.split_reviews(_reviews(spark, base))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects/reviews")
    feed.invalid_review_lines(lines).write.mode("errorifexists").parquet(
        f"{folder}/rejects/feed")
    from_feed = graph.feed_ratings(feed.parse_review_feed(lines))
    ratings = typed.select("user_id", "product_id", "score").unionByName(
        from_feed.select("user_id", "product_id", "score"))
    graph.edges_from_ratings(ratings).write.mode("errorifexists").parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


# --- expected-result SQL (DuckDB dialect) ---------------------------------------------------------

_VALID_RATINGS = ("SELECT reviewer_id AS user_id, asin AS product_id, overall AS stars,"
                  " (overall - 1) / 2 - 1 AS score FROM reviews WHERE overall BETWEEN 1 AND 5")

RATING_GRAPH_SQL = f"""
SELECT user_id, product_id, sum(score) AS score FROM ({_VALID_RATINGS})
GROUP BY user_id, product_id HAVING count(*) = 1
"""

NORMALIZED_RATINGS_SQL = """
SELECT reviewer_id AS user_id, asin AS product_id, overall AS stars,
       2 * (overall - 1) / 4 - 1 AS score
FROM reviews WHERE overall IS NOT NULL
"""

PAIR_STATS_SQL = f"""
SELECT user_id, product_id, sum(score) AS score_sum, count(*) AS n FROM ({_VALID_RATINGS})
GROUP BY user_id, product_id
"""

REPEATED_PAIRS_SQL = """
SELECT reviewer_id AS user_id, asin AS product_id, count(*) AS n,
       min((overall - 1) / 2 - 1) AS min_score, max((overall - 1) / 2 - 1) AS max_score,
       count(DISTINCT struct_pack(reviewer_id, asin, reviewer_name, helpful, review_text,
                                  overall, summary, unix_review_time, review_time,
                                  loaded_at)) = 1 AS identical
FROM reviews WHERE overall BETWEEN 1 AND 5
GROUP BY reviewer_id, asin HAVING count(*) >= 2
"""

GRAPH_USERS_SQL = f"SELECT user_id, count(*) AS n_edges FROM ({RATING_GRAPH_SQL}) GROUP BY user_id"

GRAPH_PRODUCTS_SQL = (
    f"SELECT product_id, count(*) AS n_edges FROM ({RATING_GRAPH_SQL}) GROUP BY product_id")

GRAPH_SUMMARY_SQL = f"""
WITH p AS (SELECT user_id, product_id, count(*) AS n FROM ({_VALID_RATINGS}) GROUP BY 1, 2)
SELECT (SELECT count(*) FROM reviews) AS rows,
       (SELECT count(*) FROM reviews WHERE overall BETWEEN 1 AND 5) AS valid,
       (SELECT count(*) FROM p) AS pairs,
       (SELECT count(*) FROM p WHERE n = 1) AS edges,
       (SELECT count(DISTINCT user_id) FROM p WHERE n = 1) AS users,
       (SELECT count(DISTINCT product_id) FROM p WHERE n = 1) AS products
"""

_FEED_OBJECTS = """
WITH l AS (SELECT file_name, line_no, value,
             CASE WHEN json_valid('[' || value || ']') THEN ('[' || value || ']')::JSON END AS arr
           FROM review_feed WHERE NOT regexp_matches(value, '^\\s*$')),
o AS (SELECT *, CASE WHEN json_array_length(arr) = 1 AND json_type(arr, '$[0]') = 'OBJECT'
                     THEN json_extract(arr, '$[0]') END AS obj FROM l),
c AS (SELECT *,
        CASE WHEN obj IS NULL THEN 'malformed'
             WHEN coalesce(json_type(obj, '$.reviewerID'), '') <> 'VARCHAR'
               OR coalesce(json_type(obj, '$.asin'), '') <> 'VARCHAR' THEN 'missing_id'
             WHEN coalesce(json_type(obj, '$.overall'), 'NULL') = 'NULL' THEN 'missing_rating'
             WHEN json_type(obj, '$.overall') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
               OR NOT (CAST(json_extract(obj, '$.overall') AS DOUBLE) BETWEEN 1 AND 5)
             THEN 'bad_rating' END AS reason
      FROM o)
"""

PARSE_REVIEW_FEED_SQL = _FEED_OBJECTS + """
SELECT file_name, line_no, json_extract_string(obj, '$.reviewerID') AS user_id,
       json_extract_string(obj, '$.asin') AS product_id,
       CAST(json_extract(obj, '$.overall') AS DOUBLE) AS stars,
       CASE WHEN json_type(obj, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.unixReviewTime') AS BIGINT) END AS review_time
FROM c WHERE reason IS NULL
"""

INVALID_REVIEW_LINES_SQL = _FEED_OBJECTS + """
SELECT file_name, line_no, reason, value FROM c WHERE reason IS NOT NULL
"""

FEED_RATING_GRAPH_SQL = f"""
SELECT user_id, product_id, sum((stars - 1) / 2 - 1) AS score FROM ({PARSE_REVIEW_FEED_SQL})
GROUP BY user_id, product_id HAVING count(*) = 1
"""

ALL_SOURCES_RATING_GRAPH_SQL = f"""
WITH r AS (SELECT user_id, product_id, score FROM ({_VALID_RATINGS})
           UNION ALL
           SELECT user_id, product_id, (stars - 1) / 2 - 1 FROM ({PARSE_REVIEW_FEED_SQL}))
SELECT user_id, product_id, sum(score) AS score FROM r
GROUP BY user_id, product_id HAVING count(*) = 1
"""
