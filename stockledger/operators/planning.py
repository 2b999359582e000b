"""Planning of purchases: lead times, reorder points and demand.

Sale records are sale lines with a product, a time and a quantity, one per
landing offset; returns are negative quantities.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.operators.replenishment import LOT_SIZE, replenishment_orders
from stockledger.operators.scan import DEFAULT_TARGET_ROWS, Running, add_slices, running
from stockledger.session import cut_lineage
from stockledger.sources.tables import records

#: Fortnights before a forecast that the model looks at.
LAGS = 4


def sale_records(sales: DataFrame) -> DataFrame:
    """prod_id, dt, units and ingest_offset of every sale record."""
    return (records(sales, "prod_id", "dt", "unit_sold")
            .where(F.col("prod_id").isNotNull() & F.col("dt").isNotNull() & F.col("unit_sold").isNotNull())
            .select("prod_id", "dt", F.col("unit_sold").cast("long").alias("units"), "ingest_offset"))


def valid_lead_times(lead_times: DataFrame) -> DataFrame:
    return lead_times.where(F.col("lead_days") >= 0).select("prod_id", "lead_days")


def days_after(time: Column, days: Column) -> Column:
    """The instant a number of 24-hour days later."""
    return F.timestamp_micros(F.unix_micros(time) + days.cast("long") * F.lit(86_400_000_000))


def reorder_point_review(products: DataFrame, lead_times: DataFrame, sales: DataFrame,
                         target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Most units sold within one lead time, per product, beside the threshold that has to cover them.

    The window's length differs by product, which no window frame can express.
    So every sale also leaves the window again, one lead time later: the running
    sum of sales and departures is the number of units in the trailing window.
    Sales of one instant are added up first, as they enter the window together,
    and departures follow the sales of their instant, as both ends count.
    """
    leads = valid_lead_times(lead_times)
    sold = (sale_records(sales).groupBy("prod_id", "dt").agg(F.sum("units").alias("units"))
            .join(leads, "prod_id"))
    moves = sold.select("prod_id", "dt", F.lit(0).alias("leaves"), "units").unionByName(
        sold.select("prod_id", days_after(F.col("dt"), F.col("lead_days")).alias("dt"), F.lit(1).alias("leaves"),
                    (-F.col("units")).alias("units")))
    order = ["dt", "leaves"]
    inside = running(add_slices(moves, order, target_rows, ["prod_id"]), ["prod_id"], order,
                     [Running("inside", "sum", F.col("units"))])
    peaks = inside.where("leaves = 0").groupBy("prod_id").agg(F.max("inside").alias("peak_units"))
    peak = F.coalesce("peak_units", F.lit(0).cast("long"))
    return (products.select(F.col("id").alias("prod_id"), "reorder_point").join(leads, "prod_id")
            .join(peaks, "prod_id", "left")
            .select("prod_id", "reorder_point", "lead_days", peak.alias("peak_units"),
                    (peak <= F.col("reorder_point")).alias("covered")))


def orders_with_lead_time(products: DataFrame, lead_times: DataFrame, sales: DataFrame, lot_size: int = LOT_SIZE,
                          target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Orders of the reorder-point policy with their arrival and the stock on hand at that time.

    Lots on their way count as ordered, so the orders are those of
    ``replenishment_orders``. The stock upon arrival needs the units sold until
    then: arrivals join the product's sales in time order, behind the sales of
    their instant, and read the running total. Without a valid lead time the
    order stands, with null arrival and stock.
    """
    # Cutting slices and adding up both read the orders, so they are worked out once.
    orders = cut_lineage(sales.sparkSession, replenishment_orders(products, sales, lot_size=lot_size, target_rows=target_rows))
    arrivals = (orders.join(valid_lead_times(lead_times), "prod_id", "left")
                .select("prod_id", days_after(F.col("dt"), F.col("lead_days")).alias("at"), F.lit(1).alias("arrives"),
                        F.col("lot_no").alias("place"), F.lit(0).cast("long").alias("units"), F.col("dt").alias("order_dt")))
    with_point = products.where(F.col("reorder_point").isNotNull()).select(F.col("id").alias("prod_id"))
    sold = (sale_records(sales).join(with_point, "prod_id", "left_semi")
            .select("prod_id", F.col("dt").alias("at"), F.lit(0).alias("arrives"), F.col("ingest_offset").alias("place"),
                    "units", F.lit(None).cast("timestamp").alias("order_dt")))
    order = ["at", "arrives", "place"]
    totals = running(add_slices(sold.unionByName(arrivals), order, target_rows, ["prod_id"]), ["prod_id"], order,
                     [Running("sold", "sum", F.col("units"))])
    on_hand = F.when(F.col("at").isNotNull(), F.lit(lot_size) * F.col("place") - F.col("sold"))
    return totals.where("arrives = 1").select("prod_id", F.col("place").alias("lot_no"), "order_dt",
                                              F.col("at").alias("arrival_dt"), on_hand.alias("on_hand"))


def _learn(history: DataFrame) -> list[float]:
    """Weights of the LAGS fortnights before the last one that best foretell it, over all products.

    Least squares, where a product counts in inverse proportion to its sales,
    so that busy ones do not decide alone, drawn slightly towards the plain mean.
    Only the sums of squares and products reach the driver. They are exact whole
    numbers, so the order of the rows changes nothing.
    """
    level = sum((F.abs(F.col(f"w{k}")) for k in range(1, LAGS + 2)), F.lit(0))
    weight = F.floor(F.lit(1_000_000) / (1 + level)).cast("decimal(10,0)")
    columns = [F.col(f"w{k}").cast("decimal(14,0)") for k in range(1, LAGS + 2)]
    sums = history.agg(*[F.sum(a * b * weight) for a in columns for b in columns]).first()
    moments = np.array([float(x or 0) for x in sums]).reshape(LAGS + 1, LAGS + 1)
    squares = moments[1:, 1:]
    pull = 0.05 * np.trace(squares) / LAGS + 1
    return np.linalg.solve(squares + pull * np.eye(LAGS), moments[0, 1:] + pull / LAGS).tolist()


def demand_forecast(sales: DataFrame, cutoff: datetime = datetime(2026, 3, 22, tzinfo=timezone.utc),
                    horizon: timedelta = timedelta(days=14)) -> DataFrame:
    """Units of each product expected to sell in the horizon after the cutoff, beside what did sell.

    One row per product with a sale before the cutoff. Its sales are added up
    per horizon-long span counted back from the cutoff, in one aggregate with a
    partial step. The model learns how earlier spans foretell the last one and
    applies that one span later. Only sales before the cutoff are learned from.
    """
    start, span = F.unix_micros(F.lit(cutoff)), F.lit(int(horizon.total_seconds() * 1_000_000))
    # 0 for the span from the cutoff on, 1 for the last one before it, and so on.
    number = F.ceil((start - F.unix_micros("dt")) / span)
    spans = (sale_records(sales).withColumn("n", number).groupBy("prod_id")
             .agg(*[F.coalesce(F.sum(F.when(F.col("n") == k, F.col("units"))), F.lit(0)).cast("long").alias(f"w{k}")
                    for k in range(LAGS + 2)], (F.count_if(F.col("n") > 0) > 0).alias("known"))
             .where("known"))
    weights = _learn(spans)
    expected = sum((F.lit(w) * F.col(f"w{k}") for k, w in enumerate(weights, 1)), F.lit(0.0))
    return spans.select("prod_id", F.col("w1").alias("previous"), F.col("w0").alias("actual"),
                        F.greatest(expected, F.lit(0.0)).alias("forecast"))
