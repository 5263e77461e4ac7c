"""Global ordering: rank columns and lowest-k reports.

``rank_rows`` numbers rows 1..N in a total order without funnelling them through one
task: the rows are range-partitioned and sorted in parallel, each sorted partition counts
its rows, and a running sum over those counts -- one number per partition, summed on the
driver and broadcast back -- gives every partition its offset.  The sorted rows are written once
to the shared checkpoint folder, so the counts and the numbering read the very same
partitions, even after an executor is lost.

``lowest_k`` returns the k smallest values with a tie rule that tolerates floating-point
noise: values within ``rel_tol`` of each other count as equal and are then ordered by the
id columns.  Only the candidates at or below the k-th value (plus the tolerance) are
looked at, and their distinct values -- fewer than k below the cut plus the few doubles
inside the tolerance band -- decide the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgraph.session import new_work_dir

REL_TOL = 1e-12


def rank_rows(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """``df`` plus ``name`` = 1-based position in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    path = new_work_dir(spark, "rank")
    (df.orderBy(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    per_part = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                           F.min("_mid").alias("_first"))
                .orderBy("_pid").collect())
    offsets, running = [], 0
    for row in per_part:
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_cnt"]
    table = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(name, pos.cast("int"))
            .drop("_pid", "_mid", "_offset", "_first"))


def lowest_k(df: DataFrame, value: str, ids: list[str], k: int = 10,
             rel_tol: float = REL_TOL, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the smallest ``value``, ties (within ``rel_tol``) broken by ``ids``.

    Returns ``rank`` (1..k) followed by the columns of ``df``; fewer rows when ``df`` has
    fewer than ``k``.
    """
    kth = df.orderBy(value, *ids).limit(k).agg(F.max(value).alias("v")).collect()[0]["v"]
    if kth is None:
        return df.sparkSession.createDataFrame(
            [], f"{rank} int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                            for f in df.schema.fields))
    bound = kth + 2.0 * rel_tol * max(abs(kth), 1e-300)
    cand = df.where(F.col(value) <= F.lit(bound))
    w = Window.orderBy("_v")
    prev = F.lag("_v").over(w)
    gap = F.col("_v") - prev > F.lit(rel_tol) * F.greatest(F.abs("_v"), F.abs(prev))
    clusters = (cand.select(F.col(value).alias("_v")).distinct()
                .withColumn("_break", F.when(prev.isNull() | gap, 1).otherwise(0))
                .withColumn("_cluster", F.sum("_break").over(
                    w.rowsBetween(Window.unboundedPreceding, 0)))
                .select("_v", "_cluster"))
    top = (cand.join(F.broadcast(clusters), cand[value] == clusters["_v"])
           .orderBy("_cluster", *ids).limit(k))
    return (top.withColumn(rank, F.row_number().over(Window.orderBy("_cluster", *ids)))
            .select(rank, *df.columns))
