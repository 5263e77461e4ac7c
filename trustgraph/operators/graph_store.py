"""A rating graph kept up to date by merging review batches, with its one-cycle scores.

Layout under the store folder:

``ledger/batch_id=B/bucket=K``  per-pair rating counts and score sums contributed by each
                                merged batch -- the per-pair state, dropped pairs included
``edges/bucket=K``              the edge table: pairs with exactly one valid rating in all
                                merged batches together
``rejects/batch_id=B``          invalid reviews of each batch, with their reason
``scores/{goodness,reliability,fairness}/bucket=K``  one-cycle scores of the current graph
``removals/R/{users,edges,products}``  users taken out of the graph, their edges, and the products
                                that lost some, with their goodness before

Rows are placed in ``buckets`` hash buckets of their key, and a merge rewrites, in place,
only the buckets the batch touches (dynamic partition overwrite).  Merging a batch writes
its ledger folder with overwrite, so merging the same batch id again changes nothing, and a
merge interrupted half-way is completed by simply running it again (only then is the
unfinished batch folder written over); a finished merge is marked under ``merged/``.

:meth:`RatingGraphStore.remove_users` takes users out for good: later batches do not bring their
edges back.  It can be repeated like a merge.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators.graph import pair_stats, split_reviews
from trustgraph.operators.lineage import (committed, exists, list_names, mark_committed,
                                         materialize, read_note, write_note)
from trustgraph.operators.scoring import SEED
from trustgraph.operators.skew import find_hot_keys, salted_join

BUCKET = "bucket"
#: Size of a new store: buckets for this many reviews each, with room to grow.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
LEDGER_SCHEMA = ("user_id string, product_id string, n bigint, score_sum double, "
                 "batch_id string, bucket int")


def bucket_of(buckets: int, *cols: str) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


class RatingGraphStore:
    """Per-pair state and the edge table of a rating graph, updated batch by batch.

    One writer at a time (a scheduled job or one stream); any number of readers.  Readers
    of the edge and score tables see each bucket either before or after a rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """``buckets`` applies to a new store; by default its first batch decides."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._wanted = buckets

    @property
    def buckets(self) -> int:
        return int(read_note(self.spark, f"{self.path}/buckets"))

    def _choose_buckets(self, reviews: DataFrame) -> None:
        if not exists(self.spark, f"{self.path}/buckets"):
            n = self._wanted or max(MIN_BUCKETS, math.ceil(reviews.count() / ROWS_PER_BUCKET))
            write_note(self.spark, f"{self.path}/buckets", str(n))

    # -- reading ---------------------------------------------------------------------------
    def edges(self) -> DataFrame:
        """The current edge table ``user_id, product_id, score``."""
        if not exists(self.spark, f"{self.path}/edges"):
            return self.spark.createDataFrame([], "user_id string, product_id string, score double")
        return (self.spark.read.parquet(f"{self.path}/edges")
                .where(F.col("user_id").isNotNull()).select("user_id", "product_id", "score"))

    def _finished_batches(self) -> set[str]:
        folder = f"{self.path}/merged"
        return {n for n in list_names(self.spark, folder) if committed(self.spark, f"{folder}/{n}")}

    def _ledger(self, including: str | None = None) -> DataFrame:
        """The live ledger: batches whose merge finished, plus ``including``, the batch being
        merged; everything else is pruned by partition."""
        visible = self._finished_batches() | ({including} if including else set())
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/ledger")
        return ledger.where(F.col("batch_id").isin(sorted(visible) or [""]))

    # -- writing ---------------------------------------------------------------------------
    def _replace_buckets(self, table: str, rows: DataFrame, touched: DataFrame,
                         reads_table: bool = True) -> None:
        """Rewrite the ``touched`` buckets of ``table`` with ``rows``; others stay untouched.

        Every touched bucket also gets one all-null placeholder row, so a bucket left
        without rows is still replaced; readers skip rows whose key is null.  When ``rows``
        is computed from the table it replaces (``reads_table``) it is staged first.
        """
        filler = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in rows.schema.fields if f.name != BUCKET], BUCKET)
        # Rebalancing splits a bucket that a popular product fills over several tasks and files.
        out = rows.unionByName(filler).hint("rebalance", BUCKET)
        if reads_table:
            staging = f"{self.path}/_staging/{table.replace('/', '-')}-{uuid.uuid4().hex[:12]}"
            out.write.mode("errorifexists").partitionBy(BUCKET).parquet(staging)
            out = self.spark.read.schema(rows.schema).parquet(staging)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(f"{self.path}/{table}"))

    def merge(self, reviews: DataFrame, batch_id: str) -> DataFrame:
        """Merge a batch of typed reviews; returns the batch's pair deltas
        ``bucket, user_id, product_id, n, score_sum``."""
        if committed(self.spark, self._batch_marker(batch_id)):
            return self.spark.createDataFrame(
                [], f"{BUCKET} int, user_id string, product_id string, n bigint, score_sum double")
        self._choose_buckets(reviews)
        ratings, rejects = split_reviews(reviews)
        rejects.write.mode("overwrite").parquet(f"{self.path}/rejects/batch_id={batch_id}")
        delta = pair_stats(ratings).withColumn(BUCKET, bucket_of(self.buckets, "user_id",
                                                                 "product_id"))
        (delta.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET)
         .parquet(f"{self.path}/ledger/batch_id={batch_id}"))
        delta = self.spark.read.schema(LEDGER_SCHEMA.replace(", batch_id string", "")).parquet(
            f"{self.path}/ledger/batch_id={batch_id}")
        self._merge_edges(delta, batch_id)
        mark_committed(self.spark, self._batch_marker(batch_id))
        return delta.select(BUCKET, "user_id", "product_id", "n", "score_sum")

    def _batch_marker(self, batch_id: str) -> str:
        return f"{self.path}/merged/{batch_id}"

    def _merge_edges(self, delta: DataFrame, batch_id: str) -> None:
        touched = sorted(r[BUCKET] for r in delta.select(BUCKET).distinct().collect())
        if touched:
            totals = (self._ledger(including=batch_id).where(F.col(BUCKET).isin(touched))
                      .groupBy(BUCKET, "user_id", "product_id")
                      .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")))
            if list_names(self.spark, f"{self.path}/removals"):
                removed = self.spark.read.schema("user_id string").parquet(f"{self.path}/removals/*/users")
                totals = totals.join(removed, "user_id", "left_anti")
            self._replace_buckets("edges", totals.where(F.col("n") == 1).select(
                "user_id", "product_id", F.col("score_sum").alias("score"), BUCKET),
                self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int"),
                reads_table=False)

    def remove_users(self, users: DataFrame, removal_id: str) -> DataFrame:
        """Take every edge of ``users`` (column ``user_id``) out of the graph, and refresh the scores.

        Returns ``product_id, removed, kept, goodness_before, goodness_after`` for each product that
        lost edges.  Repeating a removal changes nothing; one that stopped half-way is completed.
        """
        folder = f"{self.path}/removals/{removal_id}"
        if not committed(self.spark, f"{folder}/noted"):
            users.where(F.col("user_id").isNotNull()).select("user_id").distinct().write.mode("overwrite").parquet(f"{folder}/users")
            gone = self.spark.read.parquet(f"{folder}/users")
            self.edges().join(gone, "user_id", "left_semi").write.mode("overwrite").parquet(f"{folder}/edges")
            lost = self.spark.read.parquet(f"{folder}/edges").groupBy("product_id").agg(F.count(F.lit(1)).alias("removed"))
            (lost.join(self._scores("goodness"), "product_id")
             .select("product_id", "removed", F.col("goodness").alias("goodness_before"))
             .write.mode("overwrite").parquet(f"{folder}/products"))
            mark_committed(self.spark, f"{folder}/noted")
        edges = self.spark.read.parquet(f"{folder}/edges")
        if not committed(self.spark, f"{folder}/removed"):
            if not edges.isEmpty():
                touched = edges.select(bucket_of(self.buckets, "user_id", "product_id").alias(BUCKET)).distinct()
                kept = (self.spark.read.parquet(f"{self.path}/edges").where(F.col("user_id").isNotNull())
                        .join(touched, BUCKET, "left_semi")
                        .join(self.spark.read.parquet(f"{folder}/users"), "user_id", "left_anti"))
                self._replace_buckets("edges", kept.select("user_id", "product_id", "score", BUCKET), touched)
                self.refresh_scores(edges)
            mark_committed(self.spark, f"{folder}/removed")
        now = self._scores("goodness").select("product_id", F.col("goodness").alias("goodness_after"), F.col("n_edges").alias("kept"))
        return (self.spark.read.parquet(f"{folder}/products").join(now, "product_id", "left")
                .select("product_id", "removed", F.coalesce("kept", F.lit(0)).alias("kept"), "goodness_before", "goodness_after"))

    # -- one-cycle scores ------------------------------------------------------------------
    def _scores(self, name: str) -> DataFrame:
        key = "product_id" if name == "goodness" else "user_id"
        return self.spark.read.parquet(f"{self.path}/scores/{name}").where(F.col(key).isNotNull())

    def scored_edges(self) -> DataFrame:
        """``user_id, product_id, score, fairness, goodness, reliability`` per current edge."""
        rel = self._scores("reliability").drop(BUCKET)
        fair = self._scores("fairness").select("user_id", "fairness")
        return (rel.join(fair, "user_id")
                .select("user_id", "product_id", "score", "fairness", "goodness", "reliability"))

    def refresh_after(self, batch_id: str) -> None:
        """Refresh the scores that a merged batch can move, unless that has been done.

        The pairs come from the ledger, so a run that stopped after the merge, or half-way
        through the score tables, can be repeated.  The first refresh scores everything.
        """
        marker = f"{self.path}/refreshed/{batch_id}"
        if committed(self.spark, marker):
            return
        first = not list_names(self.spark, f"{self.path}/refreshed")
        changed = self.spark.read.schema(LEDGER_SCHEMA.replace(", batch_id string", "")).parquet(
            f"{self.path}/ledger/batch_id={batch_id}")
        self.refresh_scores(None if first else changed)
        mark_committed(self.spark, marker)

    def _hold_most_edges(self, products: DataFrame) -> bool:
        """Whether ``products`` had at least half of the edges when the scores were last refreshed."""
        scored = self._scores("goodness").select("product_id", "n_edges")
        held = scored.join(products, "product_id", "left_semi").agg(F.sum("n_edges")).first()[0] or 0
        return 2 * held >= (scored.agg(F.sum("n_edges")).first()[0] or 0)

    def refresh_scores(self, changed_pairs: DataFrame | None = None, init: float = SEED) -> None:
        """Bring the one-cycle scores in line with the current edge table.

        With ``changed_pairs`` (the pairs a merge touched) only what those pairs can move is
        recomputed: goodness and reliability of the products they name, and fairness of
        every user with an edge on such a product or in a changed pair.  Rows of deleted
        edges, and of users or products left without edges, leave the score tables.
        Without ``changed_pairs`` everything is computed afresh, and so it is when the changed products
        hold most edges: finding and keeping the few other scores would take longer.
        """
        full = changed_pairs is None or not exists(self.spark, f"{self.path}/scores/fairness")
        if not full and changed_pairs.isEmpty():
            return
        edges = self.edges()
        b = self.buckets
        if not full:
            # Written once: every step below reads them, and joins with plain files on this side
            # let adaptive execution split the partitions of popular products and active users.
            work = f"{self.path}/_staging/changed-{uuid.uuid4().hex[:12]}"
            products = materialize(changed_pairs.select("product_id").distinct(), f"{work}/products")
            full = self._hold_most_edges(products)
        if not full:
            users = materialize(edges.join(products, "product_id", "left_semi").select("user_id")
                                .unionByName(changed_pairs.select("user_id")).distinct(), f"{work}/users")
        p_edges = edges if full else edges.join(products, "product_id", "left_semi")
        goodness = (p_edges.groupBy("product_id")
                    .agg(F.avg(F.col("score") * F.lit(init)).alias("goodness"),
                         F.count(F.lit(1)).alias("n_edges")))
        hot = find_hot_keys(p_edges, "product_id")
        rel_new = (salted_join(p_edges, goodness.select("product_id", "goodness"), "product_id",
                               hot, "user_id")
                   .withColumn("reliability", (F.lit(init) + F.lit(1.0) - F.abs(
                       F.col("score") - F.col("goodness")) / F.lit(2.0)) / F.lit(2.0))
                   .select("user_id", "product_id", "score", "goodness", "reliability"))
        if full:
            every = self.spark.range(b).select(F.col("id").cast("int").alias(BUCKET))
            touched_pb = touched_ub = every
        else:
            touched_pb = products.select(bucket_of(b, "product_id").alias(BUCKET)).distinct()
            touched_ub = users.select(bucket_of(b, "user_id").alias(BUCKET)).distinct()
        if full:
            g_rows = goodness.withColumn(BUCKET, bucket_of(b, "product_id"))
            r_rows = rel_new.withColumn(BUCKET, bucket_of(b, "product_id"))
        else:
            keep_g = (self._scores("goodness").join(touched_pb, BUCKET, "left_semi")
                      .join(products, "product_id", "left_anti"))
            g_rows = keep_g.unionByName(goodness.withColumn(BUCKET, bucket_of(b, "product_id")))
            keep_r = (self._scores("reliability").join(touched_pb, BUCKET, "left_semi")
                      .join(products, "product_id", "left_anti"))
            r_rows = keep_r.unionByName(rel_new.withColumn(BUCKET, bucket_of(b, "product_id")))
        self._replace_buckets("scores/goodness", g_rows, touched_pb, reads_table=not full)
        self._replace_buckets("scores/reliability", r_rows, touched_pb, reads_table=not full)
        rel_users = self._scores("reliability")
        if not full:
            rel_users = rel_users.join(users, "user_id", "left_semi")
        fairness = (rel_users.groupBy("user_id")
                    .agg(F.avg("reliability").alias("fairness"),
                         F.count(F.lit(1)).alias("n_edges"))
                    .withColumn(BUCKET, bucket_of(b, "user_id")))
        if not full:
            keep_f = (self._scores("fairness").join(touched_ub, BUCKET, "left_semi")
                      .join(users, "user_id", "left_anti"))
            fairness = keep_f.unionByName(fairness)
        self._replace_buckets("scores/fairness", fairness, touched_ub, reads_table=not full)
