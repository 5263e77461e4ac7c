"""Each exact job against the SQL of its expected result, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from trustgraph.plans import catalog, catalog_csv, graph, incremental, reviews, scoring

CASES = [
    (catalog.genre_ranking, catalog.GENRE_RANKING_SQL),
    (catalog.tag_ranking, catalog.TAG_RANKING_SQL),
    (catalog.top_tags_per_genre, catalog.TOP_TAGS_PER_GENRE_SQL),
    (catalog.clean_tags, catalog.CLEAN_TAGS_SQL),
    (catalog.most_frequent_tag, catalog.MOST_FREQUENT_TAG_SQL),
    (catalog.count_genre, catalog.FILM_NOIR_COUNT_SQL),
    (catalog.movies_with_genre, catalog.FILM_NOIR_MOVIES_SQL),
    (catalog.title_counts, catalog.TITLE_COUNTS_SQL),
    (catalog.distinct_titles, catalog.DISTINCT_TITLES_SQL),
    (catalog.count_distinct_titles, catalog.COUNT_DISTINCT_TITLES_SQL),
    (catalog.genre_tokens, catalog.GENRE_TOKENS_SQL),
    (catalog.distinct_tag_count, catalog.DISTINCT_TAG_COUNT_SQL),
    (catalog.counts_round_trip, catalog.TAG_COUNTS_SQL),
    (catalog_csv.parse_movie_csv, catalog_csv.PARSE_MOVIE_CSV_SQL),
    (catalog_csv.parse_tag_csv, catalog_csv.PARSE_TAG_CSV_SQL),
    (catalog_csv.catalog_csv_rejects, catalog_csv.CATALOG_CSV_REJECTS_SQL),
    (catalog_csv.quote_blind_fields, catalog_csv.QUOTE_BLIND_FIELDS_SQL),
    (catalog_csv.quote_blind_distinct_titles, catalog_csv.QUOTE_BLIND_DISTINCT_TITLES_SQL),
    (catalog_csv.genre_ranking_from_csv, catalog_csv.GENRE_RANKING_FROM_CSV_SQL),
    (catalog_csv.tag_ranking_from_csv, catalog_csv.TAG_RANKING_FROM_CSV_SQL),
    (catalog_csv.count_distinct_titles_from_csv, catalog_csv.COUNT_DISTINCT_TITLES_FROM_CSV_SQL),
    (graph.build_rating_graph, graph.RATING_GRAPH_SQL),
    (graph.normalized_ratings, graph.NORMALIZED_RATINGS_SQL),
    (graph.pair_stats, graph.PAIR_STATS_SQL),
    (graph.repeated_pairs, graph.REPEATED_PAIRS_SQL),
    (graph.graph_users, graph.GRAPH_USERS_SQL),
    (graph.graph_products, graph.GRAPH_PRODUCTS_SQL),
    (graph.graph_summary, graph.GRAPH_SUMMARY_SQL),
    (graph.write_edges_round_trip, graph.RATING_GRAPH_SQL),
    (graph.parse_review_feed, graph.PARSE_REVIEW_FEED_SQL),
    (graph.invalid_review_lines, graph.INVALID_REVIEW_LINES_SQL),
    (graph.build_rating_graph_from_feed, graph.FEED_RATING_GRAPH_SQL),
    (graph.build_rating_graph_all_sources, graph.ALL_SOURCES_RATING_GRAPH_SQL),
    (scoring.parse_edge_lines_job, scoring.EDGE_FILE_SQL),
    (scoring.validate_edge_lines, scoring.EDGE_FILE_HEALTH_SQL),
    (scoring.rev2_cycle, scoring.REV2_CYCLE_SQL),
    (scoring.product_goodness, scoring.PRODUCT_GOODNESS_SQL),
    (scoring.user_fairness, scoring.USER_FAIRNESS_SQL),
    (scoring.cycle_deltas, scoring.CYCLE_DELTAS_SQL),
    (scoring.least_fair_users, scoring.LEAST_FAIR_USERS_SQL),
    (scoring.worst_products, scoring.WORST_PRODUCTS_SQL),
    (scoring.least_reliable_reviews, scoring.LEAST_RELIABLE_REVIEWS_SQL),
    (scoring.rev2_fraud_report, scoring.FRAUD_REPORT_SQL),
    (scoring.rev2_fixed_cycles, scoring.REV2_FIVE_CYCLES_SQL),
    (scoring.rev2_resume_after_stop, scoring.REV2_FIVE_CYCLES_SQL),
    (scoring.convergence_trace, scoring.CONVERGENCE_TRACE_SQL),
    (scoring.least_fair_user_reviews, scoring.LEAST_FAIR_USER_REVIEWS_SQL),
    (scoring.review_graph_scores, scoring.REVIEW_GRAPH_SCORES_SQL),
    (scoring.reviews_least_fair_users, scoring.REVIEWS_LEAST_FAIR_USERS_SQL),
    (scoring.fairness_history, scoring.FAIRNESS_HISTORY_SQL),
    (scoring.reviews_fraud_report, scoring.REVIEWS_FRAUD_REPORT_SQL),
    (scoring.all_sources_fraud_report, scoring.ALL_SOURCES_FRAUD_REPORT_SQL),
    (reviews.review_bursts, reviews.REVIEW_BURSTS_SQL),
    (reviews.coordinated_reviewers, reviews.COORDINATED_REVIEWERS_SQL),
    (incremental.merge_reviews_into_graph, graph.RATING_GRAPH_SQL),
    (incremental.rescore_after_merge, scoring.REVIEW_GRAPH_SCORES_SQL),
    (incremental.stream_rating_graph, graph.RATING_GRAPH_SQL),
    (incremental.stream_review_feed_parse, graph.PARSE_REVIEW_FEED_SQL),
    (incremental.stream_genre_ranking, catalog.GENRE_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "sf0.001", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, duck, job, sql):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    res = duck.execute(sql)
    want = sorted((tuple(r) for r in res.fetchall()), key=_sort_key)
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
