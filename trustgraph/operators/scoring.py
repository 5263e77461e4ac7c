"""REV2 fraud scoring of a signed rating graph.

Every user has a *fairness* F in [0, 1], every product a *goodness* G in [-1, 1] and every
rating edge a *reliability* R in [0, 1].  All start at the seed 0.75.  One cycle updates
them in this order (s is the edge score):

1. ``G_t(p)   = mean over p's edges of s * R_(t-1)(u, p)``  (divisor: number of edges)
2. ``R_t(u,p) = (F_(t-1)(u) + 1 - |s - G_t(p)| / 2) / 2``      (old fairness, new goodness)
3. ``F_t(u)   = mean over u's edges of R_t(u, p)``

The scored edge table ``user_id, product_id, score, fairness, goodness, reliability`` is
both the result of a cycle and the state the next cycle starts from.  It carries each
user's fairness and each product's goodness on every edge, so a cycle needs exactly two
aggregations (by product, by user) and two joins back onto the edges, and the movement of
every score is measured without extra joins: the aggregates keep the previous value
alongside the new one.

Why aggregate-and-join and not ``avg().over(Window.partitionBy(...))``: a window would put
all edges of the hottest product (a tenth of all reviews) in one task.  An aggregate
combines map-side first; the join back is an equi-join that adaptive execution turns into
a broadcast when the vertex side is small, and whose hot keys (very popular products, very
active users) are split over many tasks by :func:`trustgraph.operators.skew.salted_join`.

A graph that changes over time can be scored as it was on several dates at once.  Its edges say
in ``since`` and ``until`` on which dates they hold, numbered from 0 (``until`` is the first after
them).  An edge meets the goodness of its product on each of these dates in one join, and the
fairness of a user on all dates is one row, so no shuffle has a row for each edge and date.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trustgraph.operators.lineage import committed, mark_committed, materialize, read_marker
from trustgraph.operators.skew import (MAX_HOT_KEYS, MIN_ROWS_PER_SPLIT, find_hot_keys,
                                       salted_join)

SEED = 0.75
SCORED_COLUMNS = ["user_id", "product_id", "score", "fairness", "goodness", "reliability"]
DELTA_COLUMNS = ["fairness_delta", "goodness_delta", "reliability_delta", "max_delta"]

log = logging.getLogger(__name__)


@dataclass
class HotKeys:
    """Very popular products and very active users, with their salt counts (None: none)."""

    products: DataFrame | None
    users: DataFrame | None


def find_graph_hot_keys(edges: DataFrame, max_hot: int = MAX_HOT_KEYS,
                        min_rows: int = MIN_ROWS_PER_SPLIT) -> HotKeys:
    """Hot products and hot users of an edge set (each list at most ``max_hot`` long).

    One count and one degree aggregate over both sides at once.
    """
    both = edges.select(F.explode(F.array(
        F.struct(F.lit("p").alias("side"), F.col("product_id").alias("key")),
        F.struct(F.lit("u").alias("side"), F.col("user_id").alias("key")))).alias("v")
    ).select("v.side", "v.key")
    hot = find_hot_keys(both, ["side", "key"], max_hot, min_rows, edges.count())
    if hot is None:
        return HotKeys(None, None)
    rows = hot.collect()
    spark = edges.sparkSession

    def side(tag: str, name: str) -> DataFrame | None:
        picked = [(r["key"], r["_salts"]) for r in rows if r["side"] == tag]
        return spark.createDataFrame(picked, f"{name} string, _salts int") if picked else None
    return HotKeys(side("p", "product_id"), side("u", "user_id"))


class RepeatedPairError(ValueError):
    """The edge list holds a (user, product) pair more than once."""


def assert_unique_pairs(edges: DataFrame) -> None:
    """Refuse an edge list with a repeated pair: scores would silently double-count it."""
    dup = (edges.groupBy("user_id", "product_id").count()
           .where(F.col("count") > 1).select("user_id", "product_id").take(1))
    if dup:
        raise RepeatedPairError(
            f"edge list repeats the pair ({dup[0]['user_id']!r}, {dup[0]['product_id']!r})")


def seed_scores(edges: DataFrame, init: float = SEED, dates: int | None = None) -> DataFrame:
    """The scored edge table before any cycle: every score at ``init``."""
    return edges.select("user_id", "product_id", F.col("score").cast("double").alias("score"),
                        F.lit(init).alias("fairness"), F.lit(init).alias("goodness"),
                        F.lit(init).alias("reliability"), *([] if dates is None else ["since", "until"]))


@dataclass
class Cycle:
    """One scoring cycle, as lazy DataFrames.

    goodness:    ``product_id, goodness, n_edges, goodness_prev``
    reliability: ``user_id, product_id, score, goodness, reliability, reliability_prev,
                 fairness_prev``
    fairness:    ``user_id, fairness, n_edges, fairness_prev``
    """

    goodness: DataFrame
    reliability: DataFrame
    fairness: DataFrame
    hot: HotKeys | None = None

    def scored_edges(self) -> DataFrame:
        """One row per edge: ``user_id, product_id, score, fairness, goodness, reliability``."""
        return (salted_join(self.reliability, self.fairness.select("user_id", "fairness"),
                            "user_id", self.hot.users if self.hot else None, "product_id")
                .select(*SCORED_COLUMNS))

    def deltas(self) -> DataFrame:
        """One row: summed absolute movement of each score, the largest, and the movement of
        reliability measured against the edge score (``reliability_delta_against_score``).

        Sums, not means.  Empty input gives zeros.  One job: the three measures are unioned
        and folded by a single global aggregate.
        """
        none = F.lit(None).cast("double")
        parts = (
            self.fairness.select(F.abs(F.col("fairness") - F.col("fairness_prev")).alias("f"),
                                 none.alias("g"), none.alias("r"), none.alias("s"))
            .unionByName(self.goodness.select(
                none.alias("f"), F.abs(F.col("goodness") - F.col("goodness_prev")).alias("g"),
                none.alias("r"), none.alias("s")))
            .unionByName(self.reliability.select(
                none.alias("f"), none.alias("g"),
                F.abs(F.col("reliability") - F.col("reliability_prev")).alias("r"),
                F.abs(F.col("reliability") - F.col("score")).alias("s"))))
        sums = parts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in "fgrs"])
        return sums.select(
            F.col("f").alias("fairness_delta"), F.col("g").alias("goodness_delta"),
            F.col("r").alias("reliability_delta"),
            F.greatest("f", "g", "r").alias("max_delta"),
            F.col("s").alias("reliability_delta_against_score"))


def goodness_step(state: DataFrame, dates: int | None = None) -> DataFrame:
    """``G_t(p)``: mean of ``score * reliability`` over p's edges, with the count and old value.

    With ``dates``, a row for each ``date`` on which the product has edges.
    """
    if dates is not None:
        state = (state.withColumn("date", F.explode(F.sequence("since", F.col("until") - 1)))
                 .withColumn("product_id", F.concat_ws(":", "date", "product_id")))
    goodness = state.groupBy("product_id").agg(
        F.avg(F.col("score") * F.col("reliability")).alias("goodness"),
        F.count(F.lit(1)).alias("n_edges"),
        F.max("goodness").alias("goodness_prev"))
    if dates is None:
        return goodness
    return (goodness.withColumn("date", F.substring_index("product_id", ":", 1).cast("int"))
            .withColumn("product_id", F.expr("substring(product_id, instr(product_id, ':') + 1)")))


def _reliability() -> Column:
    return (F.col("fairness_prev") + F.lit(1.0) - F.abs(F.col("score") - F.col("goodness"))
            / F.lit(2.0)) / F.lit(2.0)


def reliability_step(state: DataFrame, goodness: DataFrame, hot: HotKeys | None = None,
                     dates: int | None = None) -> DataFrame:
    """``R_t(u,p)`` from the author's previous fairness and the product's new goodness.

    With ``dates``, a row for each ``date`` on which the edge holds.
    """
    date, period = ([], []) if dates is None else (["date"], ["since", "until"])
    edges = state.select("user_id", "product_id", "score",
                         F.col("reliability").alias("reliability_prev"),
                         F.col("fairness").alias("fairness_prev"), *period)
    joined = salted_join(edges, goodness.select("product_id", "goodness", *date), "product_id",
                         hot.products if hot else None, "user_id")
    if dates is not None:
        joined = joined.where((F.col("since") <= F.col("date")) & (F.col("date") < F.col("until")))
    return (joined.withColumn("reliability", _reliability())
            .select("user_id", "product_id", "score", "goodness", "reliability",
                    "reliability_prev", "fairness_prev", *date))


def fairness_step(reliability: DataFrame, dates: int | None = None) -> DataFrame:
    """``F_t(u)``: mean reliability over u's edges, with the count and old value.

    With ``dates``, ``fairness`` and ``n_edges`` are arrays with a value for each of them.
    """
    if dates is None:
        return reliability.groupBy("user_id").agg(
            F.avg("reliability").alias("fairness"), F.count(F.lit(1)).alias("n_edges"),
            F.max("fairness_prev").alias("fairness_prev"))
    of_date = [F.when(F.col("date") == date, F.col("reliability")) for date in range(dates)]
    return reliability.groupBy("user_id").agg(
        F.array(*[F.avg(r) for r in of_date]).alias("fairness"),
        F.array(*[F.count(r) for r in of_date]).alias("n_edges"),
        F.max("fairness_prev").alias("fairness_prev"))


def rev2_cycle(state: DataFrame, hot: HotKeys | None = None,
               dates: int | None = None) -> Cycle:
    """One cycle from a scored edge table (``seed_scores(edges)`` for the first)."""
    goodness = goodness_step(state, dates)
    reliability = reliability_step(state, goodness, hot, dates)
    return Cycle(goodness, reliability, fairness_step(reliability, dates), hot)


def first_cycle(edges: DataFrame, init: float = SEED, hot: HotKeys | None = None,
                dates: int | None = None) -> Cycle:
    """Cycle 1 from plain edges; the seeds are literals, so no seed table is joined.

    With ``dates``, their number, the graph is scored as it was on each of them.
    """
    return rev2_cycle(seed_scores(edges, init, dates), hot, dates)


# --- several cycles, with the lineage cut after each -------------------------------------

@dataclass
class RunResult:
    scored: DataFrame          # scored edges after the last cycle run
    cycles: int                # cycles completed in total
    trace: list[dict]          # per-cycle deltas, cycle 1 first (see DELTA_COLUMNS)


def _with_reliability(state: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """The edges with their new goodness and reliability, and the values before the cycle."""
    goodness = goodness_step(state).withColumnRenamed("n_edges", "_np")
    edges = state.select("user_id", "product_id", "score",
                         F.col("reliability").alias("reliability_prev"),
                         F.col("fairness").alias("fairness_prev"))
    return (salted_join(edges, goodness, "product_id", hot.products if hot else None, "user_id")
            .withColumn("reliability", _reliability()))


def _with_fairness(reliability: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """The scored edges at the end of a cycle, plus each edge's share of the movements.

    ``_dr = |R_t - R_(t-1)|``, ``_ds = |R_t - score|``, ``_df = |F_t - F_(t-1)| / deg(u)``
    and ``_dg = |G_t - G_(t-1)| / deg(p)``: summing each over all edges gives the cycle's
    deltas (the vertex terms are spread evenly over a vertex's edges), so the deltas need
    no further shuffle.
    """
    fairness = fairness_step(reliability)
    joined = salted_join(
        reliability, fairness.select("user_id", "fairness", F.col("n_edges").alias("_nu"),
                                     F.col("fairness_prev").alias("_fp")),
        "user_id", hot.users if hot else None, "product_id")
    return joined.select(
        *SCORED_COLUMNS,
        F.abs(F.col("reliability") - F.col("reliability_prev")).alias("_dr"),
        F.abs(F.col("reliability") - F.col("score")).alias("_ds"),
        (F.abs(F.col("fairness") - F.col("_fp")) / F.col("_nu")).alias("_df"),
        (F.abs(F.col("goodness") - F.col("goodness_prev")) / F.col("_np")).alias("_dg"))


def _run_one(spark: SparkSession, state: DataFrame, cycle_dir: str,
             hot: HotKeys | None) -> tuple[DataFrame, dict]:
    """Run one cycle.  The edges with their new reliability are written first: both the mean
    over a user's edges and the join of that mean back onto them read those files, so goodness
    is joined once.  Writing the scored edges also sums the per-edge delta shares, as observed
    metrics of the same pass.  Each attempt writes to a folder of
    its own; the commit marker, written last, names the finished attempt and holds the
    deltas, so an attempt cut short is never read and never needs deleting."""
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"rev2-deltas-{attempt}")
    reliability = materialize(_with_reliability(state, hot), f"{cycle_dir}/{attempt}/reliability")
    observed = _with_fairness(reliability, hot).observe(
        obs, *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("_df", "_dg", "_dr", "_ds")])
    written = materialize(observed, f"{cycle_dir}/{attempt}/scored")
    m = obs.get
    row = {"fairness_delta": m["_df"], "goodness_delta": m["_dg"],
           "reliability_delta": m["_dr"], "max_delta": max(m["_df"], m["_dg"], m["_dr"]),
           "reliability_delta_against_score": m["_ds"]}
    mark_committed(spark, cycle_dir, json.dumps({"attempt": attempt, "deltas": row}))
    return written.select(*SCORED_COLUMNS), row


def _saved_edges(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """The run's edges, written once under ``work_dir/edges`` (or read back on resume)."""
    folder = f"{work_dir}/edges"
    if not committed(spark, folder):
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        edges.select("user_id", "product_id", F.col("score").cast("double").alias("score")) \
            .write.mode("errorifexists").parquet(f"{folder}/{attempt}")
        mark_committed(spark, folder, json.dumps({"attempt": attempt}))
    attempt = json.loads(read_marker(spark, folder))["attempt"]
    return spark.read.parquet(f"{folder}/{attempt}")


def run_cycles(edges: DataFrame, work_dir: str, n_cycles: int, tol: float | None = None,
               max_new_cycles: int | None = None, init: float = SEED,
               hot: HotKeys | str | None = None) -> RunResult:
    """Run up to ``n_cycles`` cycles, saving each finished cycle under ``work_dir``.

    * The lineage is cut after every cycle (each cycle reads the previous cycle's files),
      so the plan and the work per cycle stay flat however many cycles run.
    * A cycle counts as finished only once its commit marker exists; on a new call with
      the same ``work_dir`` the run resumes after the last finished cycle and never reads a
      half-written one.
    * ``tol`` stops after the first cycle whose ``max_delta`` is below it.
    * ``max_new_cycles`` bounds the cycles run by this call (a time-boxed batch window);
      calling again continues where it stopped.
    * ``hot`` (from :func:`find_graph_hot_keys`, or ``"auto"`` to measure it here) splits
      the joins of very popular products and very active users over many tasks; degrees
      never change between cycles, so it is measured once per edge set.
    * The edges are written once first, so every cycle reads compact columnar files
      instead of re-deriving the edges from their source, and a resumed run continues on
      exactly the edges it started with.
    """
    spark = edges.sparkSession
    edges = _saved_edges(spark, edges, work_dir)
    if hot == "auto":
        hot = find_graph_hot_keys(edges)
    trace: list[dict] = []
    done = 0
    state: DataFrame | None = None
    while done < n_cycles and committed(spark, f"{work_dir}/cycle={done + 1:04d}"):
        done += 1
        cdir = f"{work_dir}/cycle={done:04d}"
        note = json.loads(read_marker(spark, cdir))
        trace.append(note["deltas"])
        state = spark.read.parquet(f"{cdir}/{note['attempt']}/scored").select(*SCORED_COLUMNS)
        if tol is not None and trace[-1]["max_delta"] < tol:
            return RunResult(state, done, trace)
    if state is None:
        state = seed_scores(edges, init)
    ran = 0
    while done < n_cycles and (max_new_cycles is None or ran < max_new_cycles):
        done += 1
        ran += 1
        state, row = _run_one(spark, state, f"{work_dir}/cycle={done:04d}", hot)
        trace.append(row)
        log.info("cycle %d deltas %s", done, row)
        if tol is not None and row["max_delta"] < tol:
            break
    return RunResult(state, done, trace)


def trace_frame(spark: SparkSession, trace: list[dict]) -> DataFrame:
    """The per-cycle deltas as a DataFrame ``cycle, fairness_delta, ..., max_delta``."""
    schema = "cycle int, " + ", ".join(f"{c} double" for c in DELTA_COLUMNS)
    rows = [(i + 1, *[float(t[c]) for c in DELTA_COLUMNS]) for i, t in enumerate(trace)]
    return spark.createDataFrame(rows, schema)
