"""Running aggregates over ordered events, safe for hot keys.

A plain running sum is a window partitioned by key, which puts every event of
a key in one task; a product holding a third of all events would then stall a
whole job. Here each busy key's events are first cut into slices of about
``target_rows``. The running aggregate is computed per (key, slice), each
slice's total is carried into the later slices of the same key through a small
broadcast table, and the two are combined where the events lie. No task ever
sees more than one slice of one key.

Cuts are quantiles of a sample in the scan's whole order, not spans of time:
a burst, a stray date or many events of one instant make no slice larger, as
the order's later columns (such as the landing offset) divide equal times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
DEFAULT_TARGET_ROWS = 2_000_000
# Sampled events per slice; their number varies by about a tenth, and a slice's rows with it.
SAMPLES = 100
# Most cuts (about 50 bytes each) that are broadcast.
MAX_BROADCAST_CUTS = 1_000_000
# Most slices of one key that a lookup tells apart, as the steps of its binary search.
_STEPS = [1 << k for k in range(24, -1, -1)]


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``func`` of ``expr`` over rows before (and, if inclusive, at) each row."""
    name: str
    func: str          # "sum", "max" or "min"
    expr: Column
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _single_slice(events: DataFrame) -> DataFrame:
    out = events.withColumn(SLICE, F.lit(0).cast("long"))
    out._single_slice = True
    return out


def keep_slicing(source: DataFrame, derived: DataFrame) -> DataFrame:
    """Carry the single-slice mark of ``source`` over to a frame derived from it row by row."""
    if getattr(source, "_single_slice", False):
        derived._single_slice = True
    return derived


def is_single_slice(df: DataFrame) -> bool:
    return bool(getattr(df, "_single_slice", False))


def _cuts(events: DataFrame, order: list[str | Column], target_rows: int, keys: list[str]) -> DataFrame:
    """Per busy key, the places in its order at which slices end: every SAMPLES-th event of a sample.

    The sample is chosen by a hash of the event, so it is the same whenever it is taken.
    """
    every = max(1, target_rows // SAMPLES)
    sample = events.select(*keys, F.struct(*order).alias("_at")).where(F.pmod(F.xxhash64("_at"), F.lit(every)) == 0)
    # A scan without keys samples the whole table into one window: one event in ``every``.
    ranked = sample.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("_at")))
    per_slice = max(1, round(target_rows / every))
    return (ranked.where(F.col("_n") % per_slice == 0).groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_at")).alias("_cuts")))


def add_slices(events: DataFrame, order: list[str | Column], target_rows: int = DEFAULT_TARGET_ROWS,
               keys: list[str] | None = None) -> DataFrame:
    """Tag rows with a slice number so that a slice of one key holds about ``target_rows`` events.

    ``order`` is the scan's total order within a key; nulls come first. Keys
    with fewer events keep a single slice.

    The cuts are counted first and broadcast when there are at most
    ``MAX_BROADCAST_CUTS``, so the events are not shuffled by a key that may
    be hot. Beyond that bound a sort-merge join is used, and adaptive execution
    splits the partitions of hot keys.
    """
    keys = keys or []
    cuts = _cuts(events, order, target_rows, keys).cache()
    n_cuts = cuts.agg(F.coalesce(F.sum(F.size("_cuts")), F.lit(0))).first()[0]
    if n_cuts == 0:
        # No key needs more than one slice: a plain window per key is bounded.
        cuts.unpersist()
        return _single_slice(events)
    cuts = cuts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_cuts")
    if n_cuts <= MAX_BROADCAST_CUTS:
        cuts = F.broadcast(cuts)
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] or F.lit(True)  # rows without a key stay too
    tagged = events.withColumn("_at", F.struct(*order)).join(cuts, same, "left").drop(*[f"_k_{k}" for k in keys])

    def step(passed: Column, ahead: Column) -> Column:
        """Binary search: pass ``ahead`` more cuts if the last of them still precedes the row."""
        to = passed + ahead
        return F.when((to <= F.size("_cuts")) & (F.get("_cuts", to - 1) < F.col("_at")), to).otherwise(passed)

    slice_no = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
        F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), step))
    return tagged.withColumn(SLICE, slice_no.cast("long")).drop("_at", "_cuts")


def running(events: DataFrame, keys: list[str], order: list[str | Column], aggregates: list[Running]) -> DataFrame:
    """Add each running aggregate as a column; ``events`` must carry ``_slice``.

    Sums over no rows are 0; max and min over no rows are null. When every key
    fits in one slice (see ``add_slices``), a plain window per key is used.
    """
    if getattr(events, "_single_slice", False) and keys:
        w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_ex = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        out = events.select("*", *[_AGG[a.func](a.expr).over(w_in if a.inclusive else w_ex).alias(a.name)
                                   for a in aggregates])
        out = out.select(*events.columns, *[
            (F.coalesce(F.col(a.name), F.lit(0)) if a.func == "sum" else F.col(a.name)).alias(a.name)
            for a in aggregates])
        out._single_slice = True
        return out
    part = [*keys, SLICE]
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ex = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = events.select("*", *[_AGG[a.func](a.expr).over(w_in if a.inclusive else w_ex).alias(f"_l_{a.name}")
                                 for a in aggregates])
    # Slice totals come straight from the events (partial aggregate), sharing the
    # upstream shuffle instead of running the window a second time.
    totals = events.groupBy(*part).agg(*[_AGG[a.func](a.expr).alias(f"_t_{a.name}") for a in aggregates])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1) if keys \
        else Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[_AGG[a.func](F.col(f"_t_{a.name}")).over(before).alias(f"_c_{a.name}")
                                   for a in aggregates])
    # A first slice has nothing before it, so there is one row for each cut. Broadcast, it leaves
    # the events where they are: a shuffled join would move them all again.
    carry = carry.where(F.col(SLICE) > 0).select(*[F.col(c).alias(f"_p_{c}") for c in part], *[f"_c_{a.name}" for a in aggregates])
    joined = local.join(F.broadcast(carry), [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in part], "left")
    out = []
    for a in aggregates:
        lv, cv = F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}")
        if a.func == "sum":
            out.append((F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0))).alias(a.name))
        elif a.func == "max":
            out.append(F.greatest(lv, cv).alias(a.name))
        else:
            out.append(F.least(lv, cv).alias(a.name))
    return joined.select(*events.columns, *out)
