"""Connected components of a graph that is too large for one machine.

Alternates two steps until nothing changes: every vertex links its larger neighbours, then its
smaller ones, to the least vertex it knows (Kiveris et al., *Connected Components in MapReduce
and Beyond*, SoCC 2014).  Each step is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgraph.operators.lineage import materialize
from trustgraph.session import new_work_dir


def _saved(df: DataFrame) -> DataFrame:
    return materialize(df, new_work_dir(df.sparkSession, "components"))


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least b of each a.

    The least ones are written first: the join then has a plain exchange on both sides, whose
    large partitions adaptive execution can split when one vertex has very many edges.
    """
    return edges.join(_saved(edges.groupBy("a").agg(F.min("b").alias("least"))), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``root``, the least vertex of its component, for all but the roots.

    ``edges`` has two columns of one orderable type; their order and repeats do not matter.
    """
    a, b = edges.columns
    pairs = _saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = state
        both = pairs.union(pairs.select("b", "a"))
        large = _saved(_with_least(both).where("b > a")
                       .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _with_least(large)
        pairs = _saved(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(small.select("a", F.col("least").alias("b"))).distinct())
