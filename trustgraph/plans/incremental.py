"""Incremental jobs: merging review batches into a stored graph, and streaming builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators.graph_store import RatingGraphStore
from trustgraph.plans._io import out_dir, table
from trustgraph.streaming import jobs as stream

# 2014-01-01 00:00:00 UTC as seconds since 1970: reviews loaded before it form the
# existing graph, the rest arrive as the new batch.
MERGE_CUTOFF_SECONDS = 1388534400


def split_by_load_time(reviews: DataFrame,
                       cutoff_seconds: int = MERGE_CUTOFF_SECONDS) -> tuple[DataFrame, DataFrame]:
    """(loaded before the cutoff, loaded at or after it); independent of the session time zone."""
    cut = F.timestamp_seconds(F.lit(cutoff_seconds))
    return reviews.where(F.col("loaded_at") < cut), reviews.where(F.col("loaded_at") >= cut)


def merge_reviews_into_graph(spark: SparkSession, base: str, out: str | None = None,
                             cutoff_seconds: int = MERGE_CUTOFF_SECONDS) -> DataFrame:
    """Build the graph from the old load, then upsert the new batch into it in place."""
    store = RatingGraphStore(spark, out_dir(spark, out, "graph-store"))
    old, new = split_by_load_time(table(spark, base, "reviews"), cutoff_seconds)
    store.merge(old, "before-cutoff")
    store.merge(new, "after-cutoff")
    return store.edges()


def rescore_after_merge(spark: SparkSession, base: str, out: str | None = None,
                        cutoff_seconds: int = MERGE_CUTOFF_SECONDS) -> DataFrame:
    """Score the old graph, merge the new batch, and refresh only the scores it can move."""
    store = RatingGraphStore(spark, out_dir(spark, out, "graph-store"))
    old, new = split_by_load_time(table(spark, base, "reviews"), cutoff_seconds)
    store.merge(old, "before-cutoff")
    store.refresh_scores()
    changed = store.merge(new, "after-cutoff")
    store.refresh_scores(changed)
    return store.scored_edges()


# --- streaming ----------------------------------------------------------------------------

def _folders(spark: SparkSession, out: str | None, label: str) -> tuple[str, str, str]:
    folder = out_dir(spark, out, label)
    return f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/out"


def stream_rating_graph(spark: SparkSession, base: str, out: str | None = None,
                        batches: int = 4) -> DataFrame:
    """Replay reviews in ``loaded_at`` order through the streaming graph build."""
    landing, checkpoint, result = _folders(spark, out, "stream-graph")
    files = stream.stage_files(table(spark, base, "reviews"), landing,
                       ["loaded_at", "reviewer_id", "asin"], batches)
    stream.run_rating_graph_stream(spark, landing, checkpoint, result, files_per_batch=files)
    return stream.streamed_edges(spark, result)


def stream_fraud_scores(spark: SparkSession, base: str, out: str | None = None,
                        batches: int = 4) -> DataFrame:
    """Replay reviews in ``loaded_at`` order into a stored graph whose one-cycle scores are
    refreshed after every micro-batch; returns the scores once the stream has caught up."""
    landing, checkpoint, result = _folders(spark, out, "stream-scores")
    files = stream.stage_files(table(spark, base, "reviews"), landing,
                       ["loaded_at", "reviewer_id", "asin"], batches)
    stream.run_scored_graph_stream(spark, landing, checkpoint, f"{result}/store", files_per_batch=files)
    return stream.streamed_scores(spark, f"{result}/store")


def stream_review_feed_parse(spark: SparkSession, base: str, out: str | None = None,
                             batches: int = 4) -> DataFrame:
    """Replay the feed in file and line order through the streaming parser."""
    landing, checkpoint, result = _folders(spark, out, "stream-feed")
    files = stream.stage_files(table(spark, base, "review_feed"), landing, ["file_name", "line_no"],
                       batches)
    stream.run_feed_parse_stream(spark, landing, checkpoint, result, files_per_batch=files)
    return spark.read.parquet(f"{result}/ratings")


def stream_tag_ranking(spark: SparkSession, base: str, out: str | None = None,
                       batches: int = 4) -> DataFrame:
    """Replay tags in time order through the running tag counts."""
    landing, checkpoint, result = _folders(spark, out, "stream-tags")
    files = stream.stage_files(table(spark, base, "tags"), landing,
                       ["timestamp", "user_id", "movie_id"], batches)
    stream.run_tag_count_stream(spark, landing, checkpoint, result, files_per_batch=files)
    return stream.streamed_counts(spark, result, "tag")


def stream_genre_ranking(spark: SparkSession, base: str, out: str | None = None,
                         batches: int = 4) -> DataFrame:
    """Replay the catalogue through the running genre counts."""
    landing, checkpoint, result = _folders(spark, out, "stream-genres")
    files = stream.stage_files(table(spark, base, "movies"), landing, ["movie_id"], batches)
    stream.run_genre_count_stream(spark, landing, checkpoint, result, files_per_batch=files)
    return stream.streamed_counts(spark, result, "genre")
