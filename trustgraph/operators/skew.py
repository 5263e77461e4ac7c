"""Joins that stay balanced when one key holds a large share of the rows.

A vertex-to-edge join (goodness onto edges by product, fairness onto edges by user) sends
all edges of a key to one task.  When a product holds a third of all ratings, that task
holds a third of the data.  Adaptive execution's skew-join split does not apply when the
vertex side is an aggregate rather than a plain shuffle, so the split is planned here:

* :func:`find_hot_keys` measures every key's degree once per edge set and keeps the keys
  with more than ``max(min_rows, total / max_hot)`` rows -- at most ``max_hot`` keys, a
  proven bound -- each with a salt count ``ceil(degree / threshold)``.
* :func:`salted_join` gives each big-side row of a hot key a salt taken from a hash of
  another column (e.g. the user id for a hot product), and replicates the matching
  small-side row once per salt.  The hot key's rows are spread over that many join tasks;
  all other keys keep salt 0 and join as before.  The small side grows by at most
  ``2 * max_hot`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1_000_000
MIN_ROWS_PER_SPLIT = 1_000_000


def find_hot_keys(edges: DataFrame, key: str | list[str], max_hot: int = MAX_HOT_KEYS,
                  min_rows: int = MIN_ROWS_PER_SPLIT,
                  total: int | None = None) -> DataFrame | None:
    """``key, _salts`` for the keys holding more than the split threshold of rows.

    One degree aggregate (map-side combined) and a bounded collection of the hot keys; the
    result is a local table of at most ``max_hot`` rows per distinct threshold, or None
    when no key is hot (then joins need no salting at all).  ``total`` is the row count of
    ``edges`` (per key family) when already known.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if total is None:
        total = edges.count()
    threshold = max(min_rows, math.ceil(total / max_hot), 1)
    degrees = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_deg"))
    if total <= threshold:
        return None
    return _hot_rows(degrees, keys, "_deg", threshold)


def _hot_rows(counts: DataFrame, keys: list[str], n: str, threshold: int) -> DataFrame | None:
    rows = (counts.where(F.col(n) > threshold)
            .select(*keys, F.ceil(F.col(n) / F.lit(threshold)).cast("int").alias("_salts"))
            .collect())
    if not rows:
        return None
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in counts.select(*keys).schema.fields)
    return counts.sparkSession.createDataFrame([tuple(r) for r in rows], f"{fields}, _salts int")


def salted_join(big: DataFrame, small: DataFrame, key: str | list[str],
                hot: DataFrame | None, spread: str | Column) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key``, hot keys split by ``spread``.

    ``spread`` is a column of ``big`` (or an expression over it) whose hash picks a hot
    row's salt; it should vary within a hot key and be deterministic on recomputation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        return big.join(small, keys)
    h = F.broadcast(hot)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    spread_col = F.col(spread) if isinstance(spread, str) else spread
    big_s = (big.withColumn("_spread", F.xxhash64(spread_col)).join(h, keys, "left")
             .withColumn("_salt", F.pmod(F.col("_spread"), salts).cast("int"))
             .drop("_salts", "_spread"))
    small_s = (small.join(h, keys, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - F.lit(1))))
               .drop("_salts"))
    return big_s.join(small_s, keys + ["_salt"]).drop("_salt")
