"""Event-ordered stock history: running stock, alerts, stockouts, daily closing stock.

Events are sale records (side 'sale') and delivery records (side 'delivery')
with a product and an event time. Per product they are ordered by time, then
sales before deliveries, then landing offset. Missing quantities count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.timeutil import utc_day
from stockledger.operators.scan import (DEFAULT_TARGET_ROWS, SLICE, Running, add_slices,
                                         keep_slicing, running)
from stockledger.sources.tables import records

EVENT_ORDER = ("dt", "side_rank", "ingest_offset")
ALLOWED_DELAY_MS = 15_000


def stock_events(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sale and delivery records with a product and a time, as signed stock movements."""
    def side(df, name, rank, qty, sign):
        return (records(df, "prod_id", qty, "dt")
                .where(F.col("prod_id").isNotNull() & F.col("dt").isNotNull())
                .select(F.lit(name).alias("side"), F.lit(rank).alias("side_rank"), "ingest_offset",
                        "prod_id", "dt", F.col(qty).alias("units"),
                        (F.lit(sign) * F.coalesce(F.col(qty), F.lit(0))).cast("long").alias("delta")))
    return (side(sales, "sale", 0, "unit_sold", -1)
            .unionByName(side(deliveries, "delivery", 1, "unit_received", 1)))


def running_stock(sales: DataFrame, deliveries: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Cumulative sold, received and on hand after each event, plus event count and prior on hand."""
    events = add_slices(stock_events(sales, deliveries), [F.col(c) for c in EVENT_ORDER], target_rows, ["prod_id"])
    sold = F.when(F.col("side") == "sale", -F.col("delta")).otherwise(F.lit(0).cast("long"))
    received = F.when(F.col("side") == "delivery", F.col("delta")).otherwise(F.lit(0).cast("long"))
    out = running(events, ["prod_id"], [F.col(c) for c in EVENT_ORDER], [
        Running("cum_sold", "sum", sold), Running("cum_received", "sum", received),
        Running("event_no", "sum", F.lit(1).cast("long"))])
    return keep_slicing(out, out.withColumn("on_hand", F.col("cum_received") - F.col("cum_sold"))
                        .withColumn("on_hand_before", F.col("on_hand") - F.col("delta")))


def running_stock_report(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    return running_stock(sales, deliveries).select(
        "side", "ingest_offset", "prod_id", "dt", "units", "cum_sold", "cum_received", "on_hand")


def reorder_alerts(products: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Events after which stock falls to or below the catalog reorder point from above it.

    The catalog is fixed-size, so joining it after the scan is a broadcast the
    planner sizes from the table itself.
    """
    points = products.where(F.col("reorder_point").isNotNull()).select(
        F.col("id").alias("prod_id"), "reorder_point")
    ledger = running_stock(sales, deliveries).join(points, "prod_id")
    return (ledger.where((F.col("on_hand") <= F.col("reorder_point"))
                         & (F.col("on_hand_before") > F.col("reorder_point")))
            .select("prod_id", "side", "ingest_offset", "dt", "on_hand", "reorder_point"))


def stockout_intervals(sales: DataFrame, deliveries: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Periods with no stock: from the event that emptied a product to the one that restocked it.

    Every slice of a product's events is summed up where it lies, as one row for
    each interval that starts in it and one for what precedes the first of them.
    Only these few rows move on, and join intervals that reach over several slices.
    """
    ledger = running_stock(sales, deliveries, target_rows)
    out, is_start = F.col("on_hand") <= 0, F.col("_starts")
    to_here = Window.partitionBy("prod_id", SLICE).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Plain numbers, not structs, so that Spark adds the rows up by hash without sorting them again.
    parts = (ledger.withColumn("_starts", out & ((F.col("on_hand_before") > 0) | (F.col("event_no") == 1)))
             .withColumn("_part", F.sum(is_start.cast("long")).over(to_here))
             .groupBy("prod_id", SLICE, "_part")
             .agg(F.min(F.when(is_start, F.col("side_rank"))).alias("side_rank"),
                  F.min(F.when(is_start, F.col("ingest_offset"))).alias("start_ingest_offset"),
                  F.min(F.when(is_start, F.col("dt"))).alias("start_dt"),
                  F.min(F.when(~out, F.col("dt"))).alias("end_dt"),
                  F.min(F.when(out, F.col("on_hand"))).alias("min_on_hand")))
    in_order = Window.partitionBy("prod_id").orderBy(SLICE, "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("_interval", F.count("start_ingest_offset").over(in_order)).where("_interval > 0")
            .groupBy("prod_id", "_interval")
            .agg(*[F.min(c).alias(c) for c in ("side_rank", "start_ingest_offset", "start_dt", "end_dt", "min_on_hand")])
            .select("prod_id", F.when(F.col("side_rank") == 0, "sale").otherwise("delivery").alias("start_side"),
                    "start_ingest_offset", "start_dt", "end_dt", "min_on_hand"))


def stockout_summary(intervals: DataFrame) -> DataFrame:
    """Availability per product from its stockout intervals.

    ``hours_out`` adds up the intervals that ended; ``out_now`` says whether the
    last one is still open. One small aggregate over the intervals.
    """
    span = (F.unix_micros("end_dt") - F.unix_micros("start_dt")) / F.lit(3.6e9)
    return (intervals.groupBy("prod_id")
            .agg(F.count(F.lit(1)).alias("stockouts"),
                 (F.count_if(F.col("end_dt").isNull()) > 0).alias("out_now"),
                 F.coalesce(F.sum(span), F.lit(0.0)).alias("hours_out"),
                 F.max(span).alias("longest_hours_out")))


def end_of_day_stock(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per product and UTC day from its first event day to the last day with any event.

    Movements are summed per (product, day) before anything else, so the
    closing-stock window runs over one row per product and day: its size is
    bounded by the calendar, not by the number of events.
    """
    events = stock_events(sales, deliveries).withColumn("day", utc_day(F.col("dt")))
    daily = (events.groupBy("prod_id", "day")
             .agg(F.sum(F.when(F.col("side") == "sale", -F.col("delta")).otherwise(0)).alias("sold"),
                  F.sum(F.when(F.col("side") == "delivery", F.col("delta")).otherwise(0)).alias("received")))
    # Landing copies change no maximum, so the last day comes from the raw rows.
    last_days = [df.where(F.col("prod_id").isNotNull()).agg(utc_day(F.max("dt"))).first()[0] for df in (sales, deliveries)]
    last_day = max(filter(None, last_days), default=None)
    if last_day is None:
        return daily.select("prod_id", "day", "sold", "received",
                            (F.col("received") - F.col("sold")).alias("on_hand"))
    days = (daily.groupBy("prod_id").agg(F.min("day").alias("first_day"))
            .select("prod_id", F.explode(F.sequence("first_day", F.lit(last_day))).alias("day")))
    filled = (days.join(daily, ["prod_id", "day"], "left")
              .select("prod_id", "day", F.coalesce("sold", F.lit(0).cast("long")).alias("sold"),
                      F.coalesce("received", F.lit(0).cast("long")).alias("received")))
    w = Window.partitionBy("prod_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("on_hand", F.sum(F.col("received") - F.col("sold")).over(w))


def late_events(sales: DataFrame, deliveries: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS,
                allowed_delay_ms: int = ALLOWED_DELAY_MS) -> DataFrame:
    """Records that arrived behind their stream's event-time frontier by more than the delay.

    The frontier of a record is the greatest event time among records of the
    same table that arrived strictly before it (arrival order: ingest_ts, then
    ingest_offset). It is a running maximum over the whole table, computed over
    arrival-time slices so that no task holds the whole stream.
    """
    def side(df, source):
        recs = records(df, "prod_id", "dt", "ingest_ts")
        arrival = [F.col("ingest_ts"), F.col("ingest_offset")]
        framed = running(add_slices(recs, arrival, target_rows), [], arrival,
                         [Running("frontier", "max", F.col("dt"), inclusive=False)])
        lag_ms = F.floor((F.unix_micros("frontier") - F.unix_micros("dt")) / 1000).cast("long")
        return (framed.where(F.col("dt").isNotNull() & F.col("frontier").isNotNull())
                .withColumn("lag_ms", lag_ms)
                .where(F.unix_micros("dt") < F.unix_micros("frontier") - F.lit(allowed_delay_ms * 1000))
                .select(F.lit(source).alias("source"), "ingest_offset", "prod_id", "dt", "frontier", "lag_ms"))
    return side(sales, "sale").unionByName(side(deliveries, "delivery"))
