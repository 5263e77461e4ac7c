"""Sharding documents by rendezvous hashing.

Every shard draws a number for a document from a hash of the document's key and the shard's
number, and the highest draw wins.  A shard with weight w wins in proportion to w.  The draws of
the old shards stay the same when one is added, so documents move only into the new shard.

Positions within a shard run from 0 without gaps.  No task numbers a whole shard: shards are
split into blocks by hash, blocks of about ``BLOCK_ROWS`` rows are numbered on their own, and
each starts where the ones before it end.  Only ids, sizes and checksums are shuffled.

Defined results: a null text counts as empty; a null key is a key like any other, so those
documents share a shard; repeated rows share a shard and get neighbouring positions in any
order; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
BLOCK_ROWS = 50_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that wins ``key``; ``weights`` has one entry for each shard."""
    def draw(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return -F.lit(float(weights[shard])) / F.ln(uniform)

    draws = F.array(*map(draw, range(len(weights))))
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shard_documents(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: its size, checksum, shard, position, and shard after growth by one."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    blocks = max(1, math.ceil(docs.count() / len(weights) / block_rows))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(key).alias("key"), (F.octet_length(content) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("key", "size", "text_crc32"), F.lit(blocks)))
    sizes = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("shard", "block").orderBy("key", "size", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(begins, ["shard", "block"])
            .select(F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("begin") + F.col("place")).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents over 40 equal shards, and where each would go with one shard more."""
    return shard_documents(spark.read.parquet(f"{base}/documents.parquet"), [1.0] * SHARDS)
