"""Fraud-scoring jobs: REV2 over the ``edge_lines`` edge file or the graph built from reviews."""

from __future__ import annotations

import calendar
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.functions.ratings import rating_is_valid, signed_score
from trustgraph.operators import approx, graph, scoring
from trustgraph.operators.lineage import materialize
from trustgraph.operators.ranking import lowest_k
from trustgraph.operators.skew import MIN_ROWS_PER_SPLIT
from trustgraph.session import new_work_dir
from trustgraph.plans import graph as graph_plans
from trustgraph.plans._io import out_dir, table
from trustgraph.sources.edges import parse_edge_lines, validate_edge_lines as _validate

log = logging.getLogger(__name__)
TOP_K = 10


def edges_from_file(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges from the edge-list lines; a malformed line fails the job."""
    return parse_edge_lines(table(spark, base, "edge_lines"))


def parse_edge_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges from edge-list lines of either layout; a malformed line fails the job."""
    return edges_from_file(spark, base)


def validate_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """One-row health check of an edge file before scoring."""
    return _validate(table(spark, base, "edge_lines"))


def _cycle(spark: SparkSession, base: str) -> scoring.Cycle:
    """One lazy cycle over the edge file, parsed once into the shared work folder: the
    cycle's plan reads its edges in several branches, and raw text should be split once."""
    edges = _written(spark, edges_from_file(spark, base), "edges")
    return scoring.first_cycle(edges, hot=scoring.find_graph_hot_keys(edges))


def vertex_tables(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(goodness per product, fairness per user) read off a scored edge table."""
    goodness = scored.groupBy("product_id").agg(F.max("goodness").alias("goodness"),
                                                F.count(F.lit(1)).alias("n_edges"))
    fairness = scored.groupBy("user_id").agg(F.max("fairness").alias("fairness"),
                                             F.count(F.lit(1)).alias("n_edges"))
    return goodness, fairness


def _write_vertex_tables(spark: SparkSession, scored: DataFrame,
                         folder: str) -> tuple[DataFrame, DataFrame]:
    goodness, fairness = vertex_tables(scored)
    goodness.write.mode("errorifexists").parquet(f"{folder}/goodness")
    fairness.write.mode("errorifexists").parquet(f"{folder}/fairness")
    return spark.read.parquet(f"{folder}/goodness"), spark.read.parquet(f"{folder}/fairness")


def rev2_cycle(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One cycle over the edge file; refuses repeated pairs; writes the scored edges
    (reliability per edge) and the goodness and fairness tables for reuse, and returns the
    scored edges."""
    folder = out_dir(spark, out, "rev2-cycle")
    edges = edges_from_file(spark, base)
    scoring.assert_unique_pairs(edges)
    run = scoring.run_cycles(edges, f"{folder}/cycles", 1,
                             hot="auto")
    _write_vertex_tables(spark, run.scored, f"{folder}/tables")
    return run.scored


def product_goodness(spark: SparkSession, base: str) -> DataFrame:
    """Goodness needs only the aggregate by product: no join, so no hot-key split."""
    edges = edges_from_file(spark, base)
    return scoring.first_cycle(edges).goodness.select("product_id", "goodness", "n_edges")


def user_fairness(spark: SparkSession, base: str) -> DataFrame:
    """Every user's fairness after one cycle, with the number of edges."""
    return _cycle(spark, base).fairness.select("user_id", "fairness", "n_edges")


def cycle_deltas(spark: SparkSession, base: str) -> DataFrame:
    """How far one cycle moved fairness, goodness and reliability from the seeds."""
    return _cycle(spark, base).deltas()


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into the shared work folder: a lowest-k list reads its input
    two or three times, and each read would otherwise rerun the whole scoring cycle."""
    return materialize(df, new_work_dir(spark, label))


def least_fair_users(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k users with the lowest fairness after one cycle: the suspected fraudsters."""
    fairness = _written(spark, _cycle(spark, base).fairness.select("user_id", "fairness"),
                        "fairness")
    return lowest_k(fairness, "fairness", ["user_id"], k)


def worst_products(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k products with the lowest goodness after one cycle."""
    edges = edges_from_file(spark, base)
    goodness = _written(spark, scoring.first_cycle(edges).goodness.select(
        "product_id", "goodness"), "goodness")
    return lowest_k(goodness, "goodness", ["product_id"], k)


def least_reliable_reviews(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k reviews with the lowest reliability after one cycle."""
    rel = _written(spark, _cycle(spark, base).reliability.select(
        "user_id", "product_id", "reliability"), "reliability")
    return lowest_k(rel, "reliability", ["user_id", "product_id"], k)


def fraud_lists(fairness: DataFrame, goodness: DataFrame, reliability: DataFrame,
                k: int = TOP_K) -> DataFrame:
    """The three lowest-k lists stacked: ``list, rank, user_id, product_id, value``."""
    null = F.lit(None).cast("string")
    users = lowest_k(fairness.select("user_id", "fairness"), "fairness", ["user_id"], k)
    products = lowest_k(goodness.select("product_id", "goodness"), "goodness",
                        ["product_id"], k)
    reviews = lowest_k(reliability.select("user_id", "product_id", "reliability"),
                       "reliability", ["user_id", "product_id"], k)
    return (users.select(F.lit("users").alias("list"), "rank", "user_id",
                         null.alias("product_id"), F.col("fairness").alias("value"))
            .unionByName(products.select(F.lit("products").alias("list"), "rank",
                                         null.alias("user_id"), "product_id",
                                         F.col("goodness").alias("value")))
            .unionByName(reviews.select(F.lit("reviews").alias("list"), "rank", "user_id",
                                        "product_id", F.col("reliability").alias("value"))))


def rev2_fraud_report(spark: SparkSession, base: str, out: str | None = None,
                      k: int = TOP_K) -> DataFrame:
    """The scoring job as a whole: one cycle, its deltas, and the three lowest-k lists.

    The cycle's tables are written once and every list is cut from those files, so the
    edge file is parsed and aggregated a single time.
    """
    folder = out_dir(spark, out, "fraud-report")
    edges = edges_from_file(spark, base)
    scoring.assert_unique_pairs(edges)
    run = scoring.run_cycles(edges, f"{folder}/cycles", 1,
                             hot="auto")
    log.info("cycle deltas %s", run.trace[0])
    goodness, fairness = _write_vertex_tables(spark, run.scored, f"{folder}/tables")
    lists = fraud_lists(fairness, goodness, run.scored, k)
    lists.write.mode("errorifexists").parquet(f"{folder}/lists")
    return spark.read.parquet(f"{folder}/lists")


def rev2_fixed_cycles(spark: SparkSession, base: str, n: int = 5,
                      out: str | None = None) -> DataFrame:
    """Every edge's scores after a fixed number of cycles, lineage cut after each."""
    edges = edges_from_file(spark, base)
    return scoring.run_cycles(edges, out_dir(spark, out, "rev2-fixed"), n,
                              hot="auto").scored


def rev2_until_converged(spark: SparkSession, base: str, tol_per_edge: float = 0.001,
                         max_iter: int = 50, out: str | None = None) -> DataFrame:
    """Repeat cycles until ``max_delta < tol_per_edge * number of edges`` (or ``max_iter``)."""
    edges = edges_from_file(spark, base)
    n_edges = edges.count()
    run = scoring.run_cycles(edges, out_dir(spark, out, "rev2-converge"), max_iter,
                             tol=tol_per_edge * n_edges, hot="auto")
    for i, row in enumerate(run.trace, 1):
        log.info("cycle %d: %s", i, row)
    return run.scored.withColumn("cycles", F.lit(run.cycles).cast("int"))


def rev2_resume(spark: SparkSession, base: str, work_dir: str, n: int = 5,
                max_new_cycles: int | None = None) -> DataFrame:
    """Multi-cycle scoring that saves every finished cycle in ``work_dir``; calling it again
    with the same ``work_dir`` resumes after the last finished cycle."""
    edges = edges_from_file(spark, base)
    return scoring.run_cycles(edges, work_dir, n, max_new_cycles=max_new_cycles,
                              hot="auto").scored


def rev2_resume_after_stop(spark: SparkSession, base: str, n: int = 5,
                           stop_after: int = 2) -> DataFrame:
    """Run ``stop_after`` cycles, stop, then start again with the same arguments to finish."""
    work = out_dir(spark, None, "rev2-resume")
    rev2_resume(spark, base, work, n, max_new_cycles=stop_after)
    return rev2_resume(spark, base, work, n)


def convergence_trace(spark: SparkSession, base: str, n: int = 10,
                      out: str | None = None) -> DataFrame:
    """Score movements of each of ``n`` cycles, to choose a stopping tolerance."""
    edges = edges_from_file(spark, base)
    run = scoring.run_cycles(edges, out_dir(spark, out, "rev2-trace"), n,
                             hot="auto")
    return scoring.trace_frame(spark, run.trace)


def least_fair_user_reviews(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Every edge written by the k least fair users, with its scores and the user's rank."""
    scored = _written(spark, _cycle(spark, base).scored_edges(), "scored")
    fairness = scored.groupBy("user_id").agg(F.max("fairness").alias("fairness"))
    top = lowest_k(_written(spark, fairness, "fairness"), "fairness", ["user_id"], k)
    return (scored
            .join(F.broadcast(top.select(F.col("rank").alias("user_rank"), "user_id")),
                  "user_id")
            .select("user_rank", "user_id", "product_id", "score", "fairness", "goodness",
                    "reliability"))


def approx_reliability_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of review reliability after one cycle, rank error at most 1e-4, to set a
    fraud threshold."""
    rel = _cycle(spark, base).reliability.select("reliability")
    return approx.approx_quantiles(rel, "reliability")


# --- scoring the graph built from typed reviews --------------------------------------------

def review_graph_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the graph from reviews, write it, score one cycle, write the score tables."""
    folder = out_dir(spark, out, "review-scores")
    edges = graph.build_rating_graph(table(spark, base, "reviews"))
    edges.write.mode("errorifexists").parquet(f"{folder}/edges")
    written = spark.read.parquet(f"{folder}/edges")
    run = scoring.run_cycles(written, f"{folder}/cycles", 1,
                             hot="auto")
    _write_vertex_tables(spark, run.scored, f"{folder}/tables")
    return run.scored


def fairness_history(spark: SparkSession, base: str, years: range = range(2007, 2021)) -> DataFrame:
    """Every reviewer's fairness on 1 January of each year, from the reviews loaded before it.

    A pair is an edge from the first date that follows its first valid review until the first
    that follows its second one, so one aggregate over the reviews serves all dates.  The dates
    are then scored together, from one row for each edge with the period in which it holds.
    """
    dates = [F.timestamp_seconds(F.lit(calendar.timegm((year, 1, 1, 0, 0, 0)))) for year in years]
    known = F.size(F.filter(F.array(*dates), lambda date: date <= F.col("loaded_at")))  # dates too early
    reviews = table(spark, base, "reviews").where(rating_is_valid("overall"))
    steps = (reviews.select(F.col("reviewer_id").alias("user_id"), F.col("asin").alias("product_id"),
                            signed_score("overall").alias("score"), known.alias("since"))
             .groupBy("user_id", "product_id", "since")
             .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score"))
             .groupBy("user_id", "product_id")  # at most one row for each date
             .agg(F.array_sort(F.collect_list(F.struct("since", "n", "score"))).alias("steps")))
    first, until = F.col("steps")[0], F.coalesce(F.get("steps", F.lit(1))["since"], F.lit(len(years)))
    edges = (steps.where((first["n"] == 1) & (first["since"] < until))
             # Reviews without a product count as those of one product; joins would drop a null.
             .select("user_id", F.coalesce("product_id", F.lit("\0")).alias("product_id"),
                     first["score"].alias("score"), first["since"].alias("since"), until.alias("until")))
    edges = _written(spark, edges, "edge-history")
    # An edge is scored once for each date, so fewer edges than usual fill a task.
    hot = scoring.find_graph_hot_keys(edges, min_rows=MIN_ROWS_PER_SPLIT // len(years))
    scored = scoring.first_cycle(edges, hot=hot, dates=len(years)).fairness
    return (scored.select("user_id", F.posexplode(F.arrays_zip("fairness", "n_edges")).alias("date", "then"))
            .where(F.col("then.n_edges") > 0)
            # Without a reviewer's id, the number of the date stands for it.
            .select(F.make_date(F.col("date") + years.start, F.lit(1), F.lit(1)).alias("as_of"),
                    F.coalesce("user_id", F.col("date").cast("string")).alias("user_id"), "then.fairness", "then.n_edges"))


def _fraud_report_from_edges(spark: SparkSession, edges: DataFrame, folder: str,
                             k: int) -> DataFrame:
    """One cycle over written edges, the score tables and the three lists, all written."""
    run = scoring.run_cycles(edges, f"{folder}/cycles", 1,
                             hot="auto")
    log.info("cycle deltas %s", run.trace[0])
    goodness, fairness = _write_vertex_tables(spark, run.scored, f"{folder}/tables")
    fraud_lists(fairness, goodness, run.scored, k).write.mode("errorifexists").parquet(
        f"{folder}/lists")
    return spark.read.parquet(f"{folder}/lists")


def reviews_fraud_report(spark: SparkSession, base: str, out: str | None = None,
                         k: int = TOP_K) -> DataFrame:
    """The fraud report end to end from typed reviews: quarantine invalid reviews, write the
    edge table, score one cycle, write the score tables and the three lowest-k lists."""
    folder = out_dir(spark, out, "reviews-fraud-report")
    ratings, rejects = graph.split_reviews(table(spark, base, "reviews"))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    graph.edges_from_ratings(ratings).write.mode("errorifexists").parquet(f"{folder}/edges")
    return _fraud_report_from_edges(spark, spark.read.parquet(f"{folder}/edges"), folder, k)


def all_sources_fraud_report(spark: SparkSession, base: str, out: str | None = None,
                             k: int = TOP_K) -> DataFrame:
    """The fraud report over one graph built from typed reviews and the raw feed together
    (a pair rated in both sources has no edge), with both quarantines written."""
    folder = out_dir(spark, out, "all-sources-fraud-report")
    edges = graph_plans.build_rating_graph_all_sources(spark, base, f"{folder}/graph")
    return _fraud_report_from_edges(spark, edges, folder, k)


def reviews_least_fair_users(spark: SparkSession, base: str, out: str | None = None,
                             k: int = TOP_K) -> DataFrame:
    """Reviews -> quarantine and edge table -> one cycle -> fairness table -> k least fair."""
    folder = out_dir(spark, out, "least-fair")
    ratings, rejects = graph.split_reviews(table(spark, base, "reviews"))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    graph.edges_from_ratings(ratings).write.mode("errorifexists").parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    cycle = scoring.first_cycle(edges, hot=scoring.find_graph_hot_keys(edges))
    cycle.fairness.select("user_id", "fairness", "n_edges").write.mode("errorifexists") \
        .parquet(f"{folder}/fairness")
    fairness = spark.read.parquet(f"{folder}/fairness")
    return lowest_k(fairness.select("user_id", "fairness"), "fairness", ["user_id"], k)


# --- expected-result SQL (DuckDB dialect) ---------------------------------------------------------

# Lowest-k lists treat scores within 1e-12 as ties; ordering by the score rounded to
# 12 decimals, then by id, states that rule in SQL.
EDGE_FILE_SQL = """
SELECT regexp_replace(trim(p[1], ' \t'), '^"(.*)"$', '\\1') AS user_id,
       regexp_replace(trim(p[2], ' \t'), '^"(.*)"$', '\\1') AS product_id,
       CAST(trim(p[3], ' \t') AS DOUBLE) AS score
FROM (SELECT string_split(value, ',') AS p FROM edge_lines)
"""

EDGE_FILE_HEALTH_SQL = """
WITH l AS (SELECT string_split(value, ',') AS p FROM edge_lines),
f AS (SELECT len(p) = 3 AND TRY_CAST(trim(p[3], ' \t') AS DOUBLE) IS NOT NULL AS good,
             regexp_replace(trim(p[1], ' \t'), '^"(.*)"$', '\\1') AS u,
             regexp_replace(trim(p[2], ' \t'), '^"(.*)"$', '\\1') AS pr,
             TRY_CAST(trim(p[3], ' \t') AS DOUBLE) AS s
      FROM l),
g AS (SELECT u, pr, count(*) AS c, count(*) FILTER (WHERE s < -1 OR s > 1) AS oor
      FROM f WHERE good GROUP BY u, pr)
SELECT (SELECT count(*) FROM edge_lines) AS lines,
       (SELECT count(*) FROM f WHERE NOT good) AS bad_lines,
       (SELECT count(*) FROM g) AS edges,
       (SELECT count(*) FROM g WHERE c > 1) AS repeated_pairs,
       (SELECT CAST(coalesce(sum(oor), 0) AS BIGINT) FROM g) AS out_of_range,
       (SELECT count(DISTINCT u) FROM g) AS users,
       (SELECT count(DISTINCT pr) FROM g) AS products
"""


def _cycles_sql(edges_sql: str, n: int) -> str:
    """REV2 unrolled into ``n`` rounds of CTEs: s<t> holds the scored edges after cycle t."""
    ctes = [f"e AS ({edges_sql})",
            "s0 AS (SELECT user_id, product_id, score, 0.75::DOUBLE AS fairness,"
            " 0.75::DOUBLE AS goodness, 0.75::DOUBLE AS reliability FROM e)"]
    for t in range(1, n + 1):
        p = f"s{t - 1}"
        ctes.append(f"""g{t} AS (SELECT product_id, avg(score * reliability) AS goodness,
            count(*) AS n_edges, max(goodness) AS goodness_prev FROM {p} GROUP BY product_id)""")
        ctes.append(f"""r{t} AS (SELECT {p}.user_id, {p}.product_id, {p}.score, g{t}.goodness,
            ({p}.fairness + 1 - abs({p}.score - g{t}.goodness) / 2) / 2 AS reliability,
            {p}.reliability AS reliability_prev, {p}.fairness AS fairness_prev
            FROM {p} JOIN g{t} USING (product_id))""")
        ctes.append(f"""f{t} AS (SELECT user_id, avg(reliability) AS fairness, count(*) AS n_edges,
            max(fairness_prev) AS fairness_prev FROM r{t} GROUP BY user_id)""")
        ctes.append(f"""s{t} AS (SELECT r{t}.user_id, r{t}.product_id, r{t}.score, f{t}.fairness,
            r{t}.goodness, r{t}.reliability FROM r{t} JOIN f{t} USING (user_id))""")
        ctes.append(f"""d{t} AS (SELECT {t} AS cycle,
            coalesce((SELECT sum(abs(fairness - fairness_prev)) FROM f{t}), 0.0) AS fairness_delta,
            coalesce((SELECT sum(abs(goodness - goodness_prev)) FROM g{t}), 0.0) AS goodness_delta,
            coalesce((SELECT sum(abs(reliability - reliability_prev)) FROM r{t}), 0.0)
              AS reliability_delta,
            coalesce((SELECT sum(abs(reliability - score)) FROM r{t}), 0.0)
              AS reliability_delta_against_score)""")
    return "WITH " + ",\n".join(ctes) + "\n"


_ONE = _cycles_sql(EDGE_FILE_SQL, 1)

REV2_CYCLE_SQL = _ONE + "SELECT * FROM s1"

PRODUCT_GOODNESS_SQL = _ONE + "SELECT product_id, goodness, n_edges FROM g1"

USER_FAIRNESS_SQL = _ONE + "SELECT user_id, fairness, n_edges FROM f1"

CYCLE_DELTAS_SQL = _ONE + """
SELECT fairness_delta, goodness_delta, reliability_delta,
       greatest(fairness_delta, goodness_delta, reliability_delta) AS max_delta,
       reliability_delta_against_score FROM d1
"""

LEAST_FAIR_USERS_SQL = _ONE + """
SELECT CAST(row_number() OVER (ORDER BY round(fairness, 12), user_id) AS INTEGER) AS rank, user_id, fairness
FROM f1 ORDER BY round(fairness, 12), user_id LIMIT 10
"""

WORST_PRODUCTS_SQL = _ONE + """
SELECT CAST(row_number() OVER (ORDER BY round(goodness, 12), product_id) AS INTEGER) AS rank, product_id,
       goodness
FROM g1 ORDER BY round(goodness, 12), product_id LIMIT 10
"""

LEAST_RELIABLE_REVIEWS_SQL = _ONE + """
SELECT CAST(row_number() OVER (ORDER BY round(reliability, 12), user_id, product_id) AS INTEGER) AS rank,
       user_id, product_id, reliability
FROM r1 ORDER BY round(reliability, 12), user_id, product_id LIMIT 10
"""

_FRAUD_LISTS = """
SELECT * FROM (
  SELECT 'users' AS list, CAST(row_number() OVER (ORDER BY round(fairness, 12), user_id) AS INTEGER) AS rank,
         user_id, NULL::VARCHAR AS product_id, fairness AS value FROM f1)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'products' AS list,
         CAST(row_number() OVER (ORDER BY round(goodness, 12), product_id) AS INTEGER) AS rank,
         NULL::VARCHAR AS user_id, product_id, goodness AS value FROM g1)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'reviews' AS list,
         CAST(row_number() OVER (ORDER BY round(reliability, 12), user_id, product_id) AS INTEGER) AS rank,
         user_id, product_id, reliability AS value FROM r1)
WHERE rank <= 10
"""

FRAUD_REPORT_SQL = _ONE + _FRAUD_LISTS

LEAST_FAIR_USER_REVIEWS_SQL = _ONE + """
, top AS (SELECT user_id, CAST(row_number() OVER (ORDER BY round(fairness, 12), user_id) AS INTEGER) AS r
          FROM f1 ORDER BY round(fairness, 12), user_id LIMIT 10)
SELECT top.r AS user_rank, s1.user_id, product_id, score, fairness, goodness, reliability
FROM s1 JOIN top USING (user_id)
"""

REV2_FIVE_CYCLES_SQL = _cycles_sql(EDGE_FILE_SQL, 5) + "SELECT * FROM s5"

CONVERGENCE_TRACE_SQL = _cycles_sql(EDGE_FILE_SQL, 10) + "\nUNION ALL\n".join(
    f"SELECT cycle, fairness_delta, goodness_delta, reliability_delta, "
    f"greatest(fairness_delta, goodness_delta, reliability_delta) AS max_delta FROM d{t}"
    for t in range(1, 11))

_REVIEW_EDGES_SQL = """
SELECT reviewer_id AS user_id, asin AS product_id, sum((overall - 1) / 2 - 1) AS score
FROM reviews WHERE overall BETWEEN 1 AND 5 GROUP BY 1, 2 HAVING count(*) = 1
"""

REVIEW_GRAPH_SCORES_SQL = _cycles_sql(_REVIEW_EDGES_SQL, 1) + "SELECT * FROM s1"

REVIEWS_FRAUD_REPORT_SQL = _cycles_sql(_REVIEW_EDGES_SQL, 1) + _FRAUD_LISTS

ALL_SOURCES_FRAUD_REPORT_SQL = (
    _cycles_sql(graph_plans.ALL_SOURCES_RATING_GRAPH_SQL, 1) + _FRAUD_LISTS)

REVIEWS_LEAST_FAIR_USERS_SQL = _cycles_sql(_REVIEW_EDGES_SQL, 1) + """
SELECT CAST(row_number() OVER (ORDER BY round(fairness, 12), user_id) AS INTEGER) AS rank, user_id, fairness
FROM f1 ORDER BY round(fairness, 12), user_id LIMIT 10
"""

FAIRNESS_HISTORY_SQL = """
WITH dates AS (SELECT make_date(y::INT, 1, 1) AS as_of FROM range(2007, 2021) t(y)),
     e AS (SELECT as_of, reviewer_id AS u, asin AS p, max((overall - 1) / 2 - 1) AS s
           FROM dates JOIN reviews ON loaded_at < as_of::TIMESTAMP AND overall BETWEEN 1 AND 5
           GROUP BY ALL HAVING count(*) = 1),
     g AS (SELECT as_of, p, avg(s * 0.75) AS g FROM e GROUP BY ALL)
SELECT as_of, u AS user_id, avg((0.75 + 1 - abs(s - g) / 2) / 2) AS fairness, count(*) AS n_edges
FROM e JOIN g USING (as_of, p) GROUP BY ALL"""
