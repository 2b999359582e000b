"""Hot keys in ordered scans: slices stay bounded and results stay exact."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockledger.operators.scan import SLICE, Running, add_slices, running


def skewed_events(spark, rows=6000):
    """Product 1 holds a third of the rows; the others share the rest."""
    start = dt.datetime(2026, 1, 5)
    data = [(1 if i % 3 == 0 else 2 + i % 50, start + dt.timedelta(minutes=i), i, (i * 7) % 11 - 3)
            for i in range(rows)]
    return spark.createDataFrame(data, "prod_id long, dt timestamp, ingest_offset long, qty int")


ORDER = ["dt", "ingest_offset"]


def test_hot_key_is_split_into_bounded_slices(spark):
    events = add_slices(skewed_events(spark, 30_000), ORDER, target_rows=1500, keys=["prod_id"])
    sizes = events.groupBy("prod_id", SLICE).count()
    assert sizes.where("prod_id = 1").count() >= 5
    assert sizes.agg(F.max("count")).first()[0] <= 2 * 1500
    assert sizes.where("prod_id <> 1").agg(F.max(SLICE)).first()[0] == 0


def test_bursts_and_stray_dates_make_no_large_slice(spark):
    """A made-up history: a stray date, a burst within a second, and thousands of events of one instant."""
    start = dt.datetime(2026, 1, 5)
    times = ([dt.datetime(1971, 1, 1)] + [start + dt.timedelta(hours=i) for i in range(2000)]
             + [start + dt.timedelta(days=9, microseconds=i) for i in range(20_000)] + [start + dt.timedelta(days=30)] * 20_000)
    events = spark.createDataFrame([(1, t, i) for i, t in enumerate(times)], "prod_id long, dt timestamp, ingest_offset long")
    for keys in (["prod_id"], None):
        sliced = add_slices(events, ORDER, target_rows=2000, keys=keys)
        spans = sliced.groupBy(SLICE).agg(F.count("*").alias("n"), F.min(F.struct(*ORDER)).alias("low"),
                                          F.max(F.struct(*ORDER)).alias("high")).orderBy(SLICE).collect()
        assert max(r.n for r in spans) <= 2 * 2000 and len(spans) <= 2 * len(times) / 2000
        assert all(a.high < b.low for a, b in zip(spans, spans[1:]))


def test_sliced_running_sum_equals_a_plain_window(spark):
    raw = skewed_events(spark)
    order = ORDER
    sliced = running(add_slices(raw, order, target_rows=300, keys=["prod_id"]), ["prod_id"], order,
                     [Running("total", "sum", F.col("qty").cast("long")),
                      Running("low", "min", F.col("qty"), inclusive=False)])
    w = Window.partitionBy("prod_id").orderBy(*order)
    plain = raw.select("ingest_offset",
                       F.sum(F.col("qty").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
                       F.min("qty").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("low"))
    got = {r.ingest_offset: (r.total, r.low) for r in sliced.select("ingest_offset", "total", "low").collect()}
    assert got == {r.ingest_offset: (r.total, r.low) for r in plain.collect()}


def test_carrying_totals_into_later_slices_does_not_move_the_events(spark):
    sliced = add_slices(skewed_events(spark), ORDER, target_rows=300, keys=["prod_id"])
    once = running(sliced, ["prod_id"], ORDER, [Running("total", "sum", F.col("qty").cast("long"))])
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
