"""Cheap, bounded-error statistics.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per partition, merged by register maximum, so the estimate does not depend on
  row order or on how many rows a hot key holds.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``); ``accuracy``
  A bounds the rank error by 1/A.
* Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at most
  ``capacity`` counters while it streams its rows, the summaries are merged by a keyed
  sum, and every estimate undercounts the true count by at most T / (capacity + 1), T the
  number of tokens.  Only the summaries are shuffled, never the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct(df: DataFrame, col: str | Column, rsd: float = 0.01) -> DataFrame:
    """One row ``n`` (double): estimated distinct non-null values of ``col``; 0 when empty."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.approx_count_distinct(c, rsd).cast("double").alias("n"))


def approx_quantiles(df: DataFrame, col: str, probs: tuple[float, ...] = QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """``q, <col>``: one row per probability; no rows when ``df`` is empty."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    est = df.agg(F.percentile_approx(col, arr, accuracy).alias("_v"))
    return (est.where(F.col("_v").isNotNull())
            .select(F.posexplode("_v").alias("_i", col))
            .select(F.get(arr, F.col("_i")).alias("q"), F.col(col)))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            merged = counts.add(batch["token"].value_counts(), fill_value=0)
            if len(merged) > capacity:
                largest = merged.nlargest(capacity + 1)
                merged = largest.iloc[:-1] - largest.iloc[-1]  # ties stay, with a count of 0
            counts = merged.astype("int64")
        if len(counts):
            yield pd.DataFrame({"token": counts.index.astype(str), "n": counts.values})
    return summarize


def heavy_hitters(tokens: DataFrame, k: int = 10, capacity: int = 4096,
                  key: str = "token") -> DataFrame:
    """The ``k`` tokens with the largest estimated counts: ``key, n, rank``.

    ``tokens`` has one string column ``token`` per occurrence.  ``n`` undercounts by at
    most T / (capacity + 1).  Rank orders by ``n`` descending, then the token ascending.
    """
    summaries = tokens.select("token").mapInPandas(_misra_gries(capacity),
                                                   "token string, n bigint")
    merged = summaries.groupBy("token").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), F.asc("token")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("token"))
    return (top.withColumn("rank", F.row_number().over(w))
            .select(F.col("token").alias(key), F.col("n").cast("bigint").alias("n"), "rank"))
