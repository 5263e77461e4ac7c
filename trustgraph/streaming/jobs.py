"""The streaming graph build, feed parser and running token counts."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trustgraph.functions.ratings import rating_is_valid, signed_score
from trustgraph.operators.graph_store import RatingGraphStore
from trustgraph.functions.tokens import split_tokens
from trustgraph.schemas import LINE_SCHEMA, MOVIE_SCHEMA, REVIEW_SCHEMA, TAG_SCHEMA
from trustgraph.sources.feed import classify_feed_lines


#: Rows of a replayed table in one landing file; as each file is written by one task, few enough to keep a cluster busy.
ROWS_PER_FILE = 200_000


def stage_files(df: DataFrame, landing: str, order: list[str], batches: int) -> int:
    """Backfill: write ``df`` into ``landing`` for a stream that replays it in ``order``.

    The rows are cut into ``batches`` ranges of as many files as their size asks for.  A file
    stream takes the oldest files first, so the ranges are written one after another.  Returns
    the number of files of a range, for the stream to take at a time.  Add tie-breaking columns
    to ``order`` so that many rows sharing one arrival time do not end up in one file.
    """
    files = max(1, math.ceil(df.count() / batches / ROWS_PER_FILE))
    ranges = f"{landing}-ranges-{uuid.uuid4().hex[:12]}"
    (df.repartitionByRange(files * batches, *order).sortWithinPartitions(*order)
     .withColumn("_range", F.floor(F.spark_partition_id() / files).cast("int"))
     .write.mode("errorifexists").partitionBy("_range").parquet(ranges))
    staged = df.sparkSession.read.parquet(ranges)
    for i in range(batches):
        staged.where(F.col("_range") == i).select(df.columns).write.mode("append").parquet(landing)
    return files


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _change_log_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
    return write


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries with ``n`` state partitions (default: twice the cluster's
    parallelism).  A stream snapshots the session settings when it starts and keeps the
    partition count in its checkpoint, so the setting is changed only around ``start()``."""
    n = n or 2 * spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_counts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current state from a change log: per key, the row with the largest count ``n``."""
    log = spark.read.parquet(f"{out}/changes")
    latest = F.max_by(F.struct(*[c for c in log.columns if c not in keys + ["batch_id"]]), F.col("n"))
    return log.groupBy(*keys).agg(latest.alias("_s")).select(*keys, "_s.*")


# --- the rating graph ---------------------------------------------------------------------

def run_rating_graph_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                            files_per_batch: int = 1, available_now: bool = True,
                            partitions: int | None = None) -> None:
    """Maintain per-pair rating counts from arriving reviews; quarantine invalid reviews.

    Two queries share the source: invalid reviews go to ``<out>/rejects`` through the
    exactly-once file sink; valid ones update the per-pair state (count, score sum) whose
    changes land in ``<out>/changes``.
    """
    reviews = read_landing(spark, landing, REVIEW_SCHEMA, files_per_batch)
    ok = rating_is_valid("overall")
    rejects = reviews.where(~ok).withColumn(
        "reason", F.when(F.col("overall").isNull(), "missing_rating").otherwise("out_of_range"))
    pairs = (reviews.where(ok)
             .select(F.col("reviewer_id").alias("user_id"), F.col("asin").alias("product_id"),
                     signed_score("overall").alias("score"))
             .groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum")))
    q1 = _trigger(rejects.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/rejects"), available_now) \
        .start(f"{out}/rejects")
    with state_partitions(spark, partitions):
        q2 = _trigger(pairs.writeStream.outputMode("update")
                      .foreachBatch(_change_log_writer(out))
                      .option("checkpointLocation", f"{checkpoint}/pairs"), available_now).start()
    for q in (q1, q2):
        _run(q)


def streamed_edges(spark: SparkSession, out: str) -> DataFrame:
    """The graph as the stream has left it: pairs with exactly one valid rating."""
    return (latest_counts(spark, out, ["user_id", "product_id"])
            .where(F.col("n") == 1)
            .select("user_id", "product_id", F.col("score_sum").alias("score")))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def run_scored_graph_stream(spark: SparkSession, landing: str, checkpoint: str, store_path: str,
                            files_per_batch: int = 1, available_now: bool = True,
                            buckets: int | None = None) -> None:
    """Keep a stored rating graph and its one-cycle scores current as reviews arrive.

    Each micro-batch is merged into a :class:`RatingGraphStore` under its batch id and the
    scores it can move are refreshed.  Both steps leave a marker when they are done: a replayed
    batch repeats only what is missing, so the sink is exactly-once although ``foreachBatch``
    itself is not.
    """
    store = RatingGraphStore(spark, store_path, buckets)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id:09d}"
        store.merge(batch, name)
        store.refresh_after(name)

    reviews = read_landing(spark, landing, REVIEW_SCHEMA, files_per_batch)
    q = _trigger(reviews.writeStream.foreachBatch(merge_batch)
                 .option("checkpointLocation", f"{checkpoint}/scores"), available_now).start()
    _run(q)


def streamed_scores(spark: SparkSession, store_path: str) -> DataFrame:
    """``user_id, product_id, score, fairness, goodness, reliability`` per current edge."""
    return RatingGraphStore(spark, store_path).scored_edges()


# --- the review feed ----------------------------------------------------------------------

def run_feed_parse_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                          files_per_batch: int = 1, available_now: bool = True) -> None:
    """Parse arriving feed lines into ``<out>/ratings`` and ``<out>/rejects``.

    Stateless and exactly-once: both outputs are file sinks with their own commit logs.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, files_per_batch)
    c = classify_feed_lines(lines)
    ratings = (c.where(~F.col("blank") & F.col("reason").isNull())
               .select("file_name", "line_no", "user_id", "product_id", "stars", "review_time"))
    rejects = (c.where(~F.col("blank") & F.col("reason").isNotNull())
               .select("file_name", "line_no", "reason", "value"))
    queries = [
        _trigger(df.writeStream.format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/{name}"), available_now)
        .start(f"{out}/{name}")
        for name, df in (("ratings", ratings), ("rejects", rejects))
    ]
    for q in queries:
        _run(q)


# --- running token counts -----------------------------------------------------------------

def run_token_count_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                           schema: StructType, col: str, alias: str,
                           files_per_batch: int = 1, available_now: bool = True,
                           partitions: int | None = None) -> None:
    """Running counts of the pipe-separated tokens of ``col``; every row counts, late or not."""
    rows = read_landing(spark, landing, schema, files_per_batch)
    counts = (rows.select(F.explode(split_tokens(col)).alias(alias))
              .groupBy(alias).agg(F.count(F.lit(1)).alias("n")))
    with state_partitions(spark, partitions):
        q = _trigger(counts.writeStream.outputMode("update")
                     .foreachBatch(_change_log_writer(out))
                     .option("checkpointLocation", f"{checkpoint}/counts"), available_now).start()
    _run(q)


def run_tag_count_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                         **kw) -> None:
    run_token_count_stream(spark, landing, checkpoint, out, TAG_SCHEMA, "tag", "tag", **kw)


def run_genre_count_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                           **kw) -> None:
    run_token_count_stream(spark, landing, checkpoint, out, MOVIE_SCHEMA, "genres", "genre",
                           **kw)


def streamed_counts(spark: SparkSession, out: str, key: str) -> DataFrame:
    return latest_counts(spark, out, [key]).select(key, "n")
