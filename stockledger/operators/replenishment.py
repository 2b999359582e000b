"""Replenishment orders from a reorder-point policy with fixed lots.

Policy, per product: start with nothing sold and nothing received. Check once
at opening and again after each sale line (in event order) has been counted.
A check orders one lot when ``received - sold <= reorder_point``; the lot is
received at once. A check orders at most one lot.

With ``L`` the lots ordered so far and ``need(i) = floor((sold(i) +
reorder_point) / lot) + 1``, check ``i`` orders exactly when ``L < need(i)``,
so ``L(i) = L(i-1) + [L(i-1) < need(i)]``. That recurrence is sequential, and
returns (negative quantities) break its known closed form, so it is solved
as an exact *speculative scan* that stays parallel for hot products:

1. Spark computes, per row, the cumulative quantity and ``need`` with sliced
   running sums (see ``operators.scan``), and for every time slice of a
   product a lower and an upper bound on ``L`` when the slice starts. The
   bounds come from prefix maxima and minima: ``L`` never exceeds the largest
   ``need`` so far, and never falls below the running maximum of the closed
   form that holds while quantities are non-negative.
2. Each slice replays the recurrence from both bounds (a pandas function
   over the sorted rows of one slice of one product). Runs from different starts never
   cross and their gap never grows, so once the two runs meet, every start in
   between gives the same result from there on.
3. A slice whose input is exact (the first slice, or one after a slice whose
   runs met) is final. Otherwise the previous slice's output range narrows its
   bounds and it is replayed; each round settles at least the next slice of
   every chain, and rounds repeat until all inputs are exact.
"""

from __future__ import annotations

import sys

from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import cut_lineage, ship_by_value
from stockledger.operators.scan import (DEFAULT_TARGET_ROWS, SLICE, Running, add_slices, is_single_slice,
                                         keep_slicing, running)
from stockledger.sources.tables import records

LOT_SIZE = 500
OPENING = datetime(2026, 1, 5, tzinfo=timezone.utc)
ORDER_COLUMNS = ("id", "prod_id", "lot_no", "unit_received", "dt")


def _policy_checks(products: DataFrame, sales: DataFrame, opening: datetime, lot_size: int,
            target_rows: int) -> DataFrame:
    """One row per check with cumulative sold, ``need`` and its position, sliced in time."""
    points = products.where(F.col("reorder_point").isNotNull()).select(
        F.col("id").alias("prod_id"), "reorder_point")
    lines = (records(sales, "prod_id", "unit_sold", "dt")
             .where(F.col("dt").isNotNull() & F.col("unit_sold").isNotNull())
             .join(points, "prod_id")
             .select("prod_id", "reorder_point", "dt", "ingest_offset",
                     F.col("unit_sold").cast("long").alias("qty"), F.lit(1).alias("kind")))
    # The opening check has no time, so it lands in the first slice of its product,
    # and kind 0 orders it before every sale line there.
    opening_rows = points.select("prod_id", "reorder_point", F.lit(None).cast("timestamp").alias("dt"),
                                 F.lit(-1).cast("long").alias("ingest_offset"),
                                 F.lit(0).cast("long").alias("qty"), F.lit(0).alias("kind"))
    order = [F.col("kind"), F.col("dt"), F.col("ingest_offset")]
    checks = add_slices(opening_rows.unionByName(lines), order, target_rows, ["prod_id"])
    need = (F.floor((F.col("sold") + F.col("reorder_point")) / F.lit(lot_size)) + 1).cast("long")
    if is_single_slice(checks):
        # One slice per product: every replay starts from zero lots, so no bounds are needed.
        counted = running(checks, ["prod_id"], order, [Running("sold", "sum", F.col("qty"))])
        return keep_slicing(counted, counted.select(
            "prod_id", SLICE, "dt", "kind", "ingest_offset", need.alias("need"),
            F.lit(None).cast("long").alias("closed"), F.lit(opening).alias("opening_dt")))
    counted = running(checks, ["prod_id"], order, [Running("sold", "sum", F.col("qty")),
                                                   Running("pos", "sum", F.lit(1).cast("long"))])
    counted = keep_slicing(counted, counted.withColumn("pos", F.col("pos") - 1).withColumn("need", need))
    # Lower bound: running max of pos + min(1, min_{j<=pos}(need(j) - j)).
    with_min = running(counted, ["prod_id"], order, [Running("gap", "min", F.col("need") - F.col("pos"))])
    closed = F.col("pos") + F.least(F.lit(1).cast("long"), F.col("gap"))
    return keep_slicing(with_min, with_min.withColumn("closed", closed).withColumn(
        "opening_dt", F.lit(opening)).select(
        "prod_id", SLICE, "dt", "kind", "ingest_offset", "need", "closed", "opening_dt"))


def _slice_bounds(checks: DataFrame) -> DataFrame:
    """Bounds on the lots ordered before each slice of each product."""
    per_slice = checks.groupBy("prod_id", SLICE).agg(F.max("need").alias("max_need"),
                                                     F.max("closed").alias("max_closed"))
    before = Window.partitionBy("prod_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return per_slice.select(
        "prod_id", SLICE,
        F.coalesce(F.max("max_closed").over(before), F.lit(0)).cast("long").alias("x_lo"),
        F.greatest(F.coalesce(F.max("max_need").over(before), F.lit(0)),
                   F.coalesce(F.max("max_closed").over(before), F.lit(0))).cast("long").alias("x_hi"))


def replay(need: np.ndarray, start: int) -> np.ndarray:
    """Lots ordered after each check, starting from ``start`` lots.

    Between returns ``need`` never decreases, and there the recurrence has a
    closed form: checks whose need does not exceed the current lots order
    nothing; from the first one that does (index p), the lots after check i
    are ``min(start + i - p + 1, min over p <= j <= i of need(j) + i - j)``.
    So each stretch between returns is computed with numpy, and only the
    (rare) returns are stepped over one by one.
    """
    need = np.asarray(need, dtype=np.int64)
    out = np.empty(len(need), dtype=np.int64)
    lots = int(start)
    cuts = np.flatnonzero(need[1:] < need[:-1]) + 1
    for a, b in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(need)]])):
        seg = need[a:b]
        p = int(np.searchsorted(seg, lots, side="right"))
        out[a:a + p] = lots
        if p < len(seg):
            k = np.arange(p, len(seg), dtype=np.int64)
            capped = np.minimum.accumulate(seg[p:] - k) + k
            lots_after = np.minimum(lots + (k - p + 1), capped)
            out[a + p:b] = lots_after
            lots = int(lots_after[-1])
    return out


_SUMMARY_SCHEMA = "prod_id long, _slice long, x_lo long, x_hi long, out_lo long, out_hi long"


def _summarise(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["kind", "dt", "ingest_offset"])
    need = pdf["need"].to_numpy()
    lo, hi = int(pdf["x_lo"].iloc[0]), int(pdf["x_hi"].iloc[0])
    out_lo = replay(need, lo)[-1]
    out_hi = out_lo if hi == lo else replay(need, hi)[-1]
    return pd.DataFrame({"prod_id": [pdf["prod_id"].iloc[0]], "_slice": [pdf[SLICE].iloc[0]],
                         "x_lo": [lo], "x_hi": [hi], "out_lo": [out_lo], "out_hi": [out_hi]})


_ORDER_SCHEMA = "prod_id long, lot_no long, dt timestamp"


def _orders(batches):
    """Replay the policy over one partition sorted by product, slice and check order.

    Each (product, slice) run is replayed with ``replay``. A run may continue
    from one Arrow batch into the next, so the current run and its lot count
    carry over between batches.
    """
    key, lots = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        pids, slices = pdf["prod_id"].to_numpy(), pdf[SLICE].to_numpy()
        need, start = pdf["need"].to_numpy(), pdf["x_lo"].to_numpy()
        new_run = np.ones(n, dtype=bool)
        new_run[1:] = (pids[1:] != pids[:-1]) | (slices[1:] != slices[:-1])
        if key == (pids[0], slices[0]):
            new_run[0] = False
        heads = np.flatnonzero(new_run)
        bounds = np.concatenate([[0] if n and not new_run[0] else [], heads, [n]]).astype(np.int64)
        ordered = np.zeros(n, dtype=bool)
        lot_no = np.zeros(n, dtype=np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            before = int(start[a]) if new_run[a] else lots
            after = replay(need[a:b], before)
            lot_no[a:b] = after
            ordered[a:b] = after > np.concatenate([[before], after[:-1]])
            lots = int(after[-1])
        key = (pids[-1], slices[-1])
        picked = pdf[ordered]
        yield pd.DataFrame({"prod_id": picked["prod_id"].to_numpy(), "lot_no": lot_no[ordered],
                            "dt": picked["opening_dt"].where(picked["kind"] == 0, picked["dt"]).to_numpy()})


def _settle(checks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Narrow slice bounds round by round until every slice starts from an exact lot count."""
    spark = checks.sparkSession
    while True:
        open_ = bounds.where(F.col("x_lo") < F.col("x_hi"))
        if open_.isEmpty():
            return bounds
        # Every slice's output range given its current input range; exact inputs give exact outputs.
        pending = open_.select("prod_id").distinct()
        settled = bounds.join(pending, "prod_id", "left_anti")
        summary = (checks.join(pending, "prod_id", "left_semi").join(bounds, ["prod_id", SLICE])
                   .groupBy("prod_id", SLICE).applyInPandas(_summarise, _SUMMARY_SCHEMA))
        prev = Window.partitionBy("prod_id").orderBy(SLICE)
        narrowed = summary.select(
            "prod_id", SLICE,
            F.greatest("x_lo", F.coalesce(F.lag("out_lo").over(prev), F.col("x_lo"))).alias("x_lo"),
            F.least("x_hi", F.coalesce(F.lag("out_hi").over(prev), F.col("x_hi"))).alias("x_hi"))
        bounds = cut_lineage(spark, settled.unionByName(narrowed))


def replenishment_orders(products: DataFrame, sales: DataFrame, opening: datetime = OPENING,
                         lot_size: int = LOT_SIZE, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Deliveries the policy places: one row per lot with a repeatable id."""
    ship_by_value(sys.modules[__name__])
    planned = _policy_checks(products, sales, opening, lot_size, target_rows)
    if is_single_slice(planned):
        # Every product is one slice that starts from zero lots: no bounds to settle.
        staged = planned.withColumn("x_lo", F.lit(0).cast("long"))
    else:
        # With several slices the checks feed the bound rounds and the final
        # replay; they are materialised once in the shared checkpoint folder.
        checks = cut_lineage(sales.sparkSession, planned)
        # Stored, the bounds have a known size, and Spark sends them to the checks, not the checks to them.
        bounds = _settle(checks, cut_lineage(sales.sparkSession, _slice_bounds(checks)))
        staged = checks.join(bounds.select("prod_id", SLICE, "x_lo"), ["prod_id", SLICE])
    orders = (staged.repartition("prod_id", SLICE)
              .sortWithinPartitions("prod_id", SLICE, "kind", "dt", "ingest_offset")
              .mapInPandas(_orders, _ORDER_SCHEMA))
    return orders.select(
        F.concat_ws("-", F.lit("replenishment"), F.col("prod_id").cast("string"),
                    F.col("lot_no").cast("string")).alias("id"),
        "prod_id", "lot_no", F.lit(lot_size).alias("unit_received"), "dt")
