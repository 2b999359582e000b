"""Reports over the inventory, the catalog and sale history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.timeutil import utc_day
from stockledger.sources.tables import records

DAY_MICROS = 86_400_000_000


def low_stock(inventory: DataFrame) -> DataFrame:
    """Products at or below their reorder point (equality counts as low)."""
    return inventory.where(F.col("unit_left") <= F.col("reorder_point"))


def inventory_levels(inventory: DataFrame) -> DataFrame:
    """The stock chart's data: units left beside the reorder point."""
    return inventory.select("prod_id", "prod_name", "unit_left", "reorder_point")


def oversold_products(inventory: DataFrame) -> DataFrame:
    """Products that sold more than was ever delivered (needs ``total_received``)."""
    return (inventory.where(F.col("unit_left") < 0)
            .select("prod_id", "prod_name", "total_sold", "total_received", "unit_left"))


def best_sellers(inventory: DataFrame, k: int | None = None) -> DataFrame:
    """Product names ranked by all-time units sold; products sharing a name add up.

    Names are few (one per product at most), so the ranking window runs over an
    already aggregated, catalog-sized table. With ``k`` only the top ``k`` names
    are returned; Spark plans that as a bounded top-k per task.
    """
    by_name = inventory.groupBy("prod_name").agg(F.sum("total_sold").alias("total_sold"))
    order = [F.col("total_sold").desc_nulls_last(), F.col("prod_name").asc_nulls_last()]
    if k is not None:
        by_name = by_name.orderBy(*order).limit(k)
    ranked = by_name.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("prod_name", "total_sold", ranked["rank"].cast("int").alias("rank"))


def catalog_ledger(products: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sold, received and left for every catalog product, starting from zero."""
    sold = (records(sales, "prod_id", "unit_sold").groupBy("prod_id")
            .agg(F.sum("unit_sold").alias("sold")))
    received = (records(deliveries, "prod_id", "unit_received").groupBy("prod_id")
                .agg(F.sum("unit_received").alias("received")))
    ledger = (products.select(F.col("id").alias("prod_id"), "item_name", "reorder_point")
              .join(sold, "prod_id", "left").join(received, "prod_id", "left"))
    total_sold = F.coalesce(F.col("sold"), F.lit(0).cast("bigint"))
    total_received = F.coalesce(F.col("received"), F.lit(0).cast("bigint"))
    return ledger.select("prod_id", "item_name", "reorder_point",
                         total_sold.alias("total_sold"), total_received.alias("total_received"),
                         (total_received - total_sold).alias("unit_left"))


def stock_valuation(products: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Units left at catalog cost for every catalog product."""
    ledger = catalog_ledger(products, sales, deliveries)
    costs = products.select(F.col("id").alias("prod_id"), "cost_price")
    return (ledger.join(costs, "prod_id")
            .select("prod_id", "unit_left", "cost_price",
                    (F.col("unit_left").cast("decimal(20,0)") * F.col("cost_price"))
                    .cast("decimal(38,2)").alias("stock_value")))


def unmatched_products(products: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Products that lack sales or deliveries, and where each one appears."""
    catalog = products.where(F.col("id").isNotNull()).select(F.col("id").alias("prod_id")).distinct() \
        .withColumn("in_catalog", F.lit(True))
    sold = sales.where(F.col("prod_id").isNotNull()).select("prod_id").distinct() \
        .withColumn("has_sales", F.lit(True))
    delivered = deliveries.where(F.col("prod_id").isNotNull()).select("prod_id").distinct() \
        .withColumn("has_deliveries", F.lit(True))
    every = catalog.join(sold, "prod_id", "full").join(delivered, "prod_id", "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c)
             for c in ("in_catalog", "has_sales", "has_deliveries")]
    return (every.select("prod_id", *flags)
            .where(~(F.col("has_sales") & F.col("has_deliveries"))))


def line_value():
    """Units times carried price, null unless both are present."""
    return (F.col("unit_sold").cast("decimal(10,0)") * F.col("regular_unit_price"))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Lines, units and value per product, each line valued at the price it carried."""
    return (records(sales, "prod_id", "unit_sold", "regular_unit_price")
            .where(F.col("prod_id").isNotNull())
            .groupBy("prod_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_sold").alias("units"),
                 F.sum(line_value()).cast("decimal(38,2)").alias("revenue")))


def gross_margin_by_product(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales value, cost at catalog cost, and margin per catalog product with sales.

    Lines are first summed per product into units and value (partial aggregation
    absorbs hot products); cost is then units times the catalog's unit cost, which
    equals the sum of per-line costs exactly.
    """
    valued = (records(sales, "prod_id", "unit_sold", "regular_unit_price")
              .where(F.col("prod_id").isNotNull())
              .withColumn("priced", F.col("unit_sold").isNotNull() & F.col("regular_unit_price").isNotNull())
              .groupBy("prod_id")
              .agg(F.sum(F.when(F.col("priced"), line_value())).alias("revenue"),
                   F.sum(F.when(F.col("priced"), F.col("unit_sold"))).alias("priced_units")))
    catalog = products.select(F.col("id").alias("prod_id"), "cost_price")
    cost = (F.col("priced_units").cast("decimal(20,0)") * F.col("cost_price"))
    out = valued.join(catalog, "prod_id").select(
        "prod_id", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        cost.cast("decimal(38,2)").alias("cost"))
    return out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)"))


def receipt_totals(sales: DataFrame) -> DataFrame:
    """Per receipt: lines, distinct products, units, value and time span.

    Receipts are small (a few lines), so grouping by receipt id spreads evenly.
    """
    return (records(sales, "id", "prod_id", "unit_sold", "regular_unit_price", "dt")
            .where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("prod_id").alias("products"),
                 F.sum("unit_sold").alias("units"),
                 F.sum(line_value()).cast("decimal(38,2)").alias("amount"),
                 F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))


def daily_top_sellers(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units sold on each UTC day.

    Units are summed per (day, product) first, so the ranking window sees one
    row per product and day, never raw lines.
    """
    daily = (records(sales, "prod_id", "unit_sold", "dt")
             .where(F.col("prod_id").isNotNull() & F.col("dt").isNotNull())
             .groupBy(utc_day(F.col("dt")).alias("day"), "prod_id")
             .agg(F.sum("unit_sold").alias("units"))
             .where(F.col("units").isNotNull()))
    w = Window.partitionBy("day").orderBy(F.col("units").desc(), F.col("prod_id").asc())
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "prod_id", "units"))


def sliding_sales_windows(sales: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Store-wide receipts, lines and units per sliding event-time window.

    A receipt's lines between two borders of windows are added up first, where
    copies of a record meet as well. A receipt counts in a window only with its
    first lines there, which its lines before them tell. So no line is copied for
    each window that it lies in, and a receipt's rows are bounded by the calendar.
    """
    micros = lambda span: F.expr(f"unix_micros(timestamp_micros(0) + interval '{span}')")
    behind = lambda time: F.pmod(time, micros(slide))  # how long ago the last multiple of the slide was
    timed = (sales.where(F.col("dt").isNotNull())
             .select("id", "unit_sold", "dt", "ingest_offset", (F.unix_micros("dt") - behind(F.unix_micros("dt"))).alias("opened"),
                     (F.unix_micros("dt") - behind(F.unix_micros("dt") - micros(length))).alias("closed"))
             .repartition("id", "opened"))
    spans = (records(timed).groupBy("id", "opened", "closed")
             .agg(F.min("dt").alias("dt"), F.count(F.lit(1)).alias("n"), F.sum("unit_sold").alias("sold")))
    # Lines without a receipt are no group: they are dealt out by their time.
    receipt = ["id", F.when(F.col("id").isNull(), F.col("opened"))]
    before = F.lag("dt").over(Window.partitionBy(*receipt).orderBy("dt"))
    first = F.col("id").isNotNull() & (F.col("before").isNull() | (F.col("before") < F.col("w.start")))
    return (spans.withColumn("before", before).select("*", F.window("dt", length, slide).alias("w"))
            .groupBy("w").agg(F.count_if(first).alias("receipts"), F.sum("n").alias("lines"), F.sum("sold").alias("units"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "receipts", "lines", "units"))


def stock_cover_days(inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Days of stock left per inventory product at its recent daily sales rate.

    The rate is the units sold over the last ``days`` UTC days of sale history
    (ending on the latest day with a sale), divided by ``days``. Cover is units
    left over that rate; it is null when the product sold nothing net in the
    period. Lines are summed per product before joining the inventory.
    """
    lines = records(sales, "prod_id", "unit_sold", "dt").where(
        F.col("prod_id").isNotNull() & F.col("dt").isNotNull())
    last = sales.where(F.col("prod_id").isNotNull()).agg(F.unix_micros(F.max("dt"))).first()[0]
    if last is None:
        recent = lines.limit(0).groupBy("prod_id").agg(F.sum("unit_sold").alias("units_recent"))
    else:
        start = (last // DAY_MICROS - days + 1) * DAY_MICROS
        recent = (lines.where(F.col("dt") >= F.timestamp_micros(F.lit(start)))
                  .groupBy("prod_id").agg(F.sum("unit_sold").alias("units_recent")))
    rate = F.coalesce(F.col("units_recent"), F.lit(0)).cast("double") / F.lit(float(days))
    return (inventory.join(recent, "prod_id", "left")
            .select("prod_id", "unit_left",
                    F.coalesce(F.col("units_recent"), F.lit(0).cast("long")).alias(f"units_{days}d"),
                    rate.alias("avg_daily_units"),
                    F.when(rate > 0, F.col("unit_left") / rate).alias("cover_days")))
