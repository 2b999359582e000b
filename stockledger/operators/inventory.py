"""The inventory: units sold and units left per product.

Two forms are offered:

* ``current_inventory`` groups sales by product *and* the attributes carried on
  each sale line (name, price, reorder point), then joins delivery totals by
  product. A product whose attributes changed has one row per combination.
* ``inventory`` keeps one row per product: all its sales, and the attributes of
  its latest sale line. It is the form the streaming job maintains, expressed
  as aggregation only, so the same plan runs on streams.

Both aggregate before joining, so each side shuffles at most one partial row per
product per task; a product holding a large share of all lines is absorbed by
the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.sources.tables import records

ATTRIBUTES = ("prod_name", "regular_unit_price", "reorder_point")
INVENTORY_COLUMNS = ("prod_id", "prod_name", "regular_unit_price", "reorder_point",
                     "total_sold", "unit_left")


def latest_sale_attributes() -> Column:
    """Struct whose maximum is the latest sale line: by dt (null earliest), then offset."""
    return F.struct(F.col("dt").isNotNull().alias("has_dt"), F.col("dt"), F.col("ingest_offset"),
                    *[F.col(c) for c in ATTRIBUTES])


def units_sold(sales: DataFrame) -> DataFrame:
    """All-time units sold per product and carried attribute combination.

    Nulls group together; a null product id forms its own groups.
    """
    return (records(sales, "prod_id", *ATTRIBUTES, "unit_sold")
            .groupBy("prod_id", *ATTRIBUTES)
            .agg(F.sum("unit_sold").alias("total_sold"), F.count(F.lit(1)).alias("lines")))


def units_received(deliveries: DataFrame) -> DataFrame:
    """All-time units received and number of delivery records per product."""
    return (records(deliveries, "prod_id", "unit_received")
            .groupBy("prod_id")
            .agg(F.sum("unit_received").alias("total_received"),
                 F.count(F.lit(1)).alias("deliveries")))


def stock_balance(joined: DataFrame) -> DataFrame:
    """Project the inventory columns; units left may be negative."""
    return joined.select(
        "prod_id", "prod_name", "regular_unit_price", "reorder_point", "total_sold",
        (F.col("total_received") - F.col("total_sold")).alias("unit_left"))


def current_inventory(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sale totals per product and attribute combination, joined to delivery totals."""
    sold = units_sold(sales).where(F.col("prod_id").isNotNull()).drop("lines")
    received = units_received(deliveries).where(F.col("prod_id").isNotNull()).drop("deliveries")
    return stock_balance(sold.join(received, "prod_id"))


def sale_totals(sales: DataFrame) -> DataFrame:
    """Per product: units sold, sale records and the latest carried attributes."""
    return (records(sales, "prod_id", "unit_sold", "dt", *ATTRIBUTES)
            .where(F.col("prod_id").isNotNull())
            .groupBy("prod_id")
            .agg(F.sum("unit_sold").alias("total_sold"),
                 F.count(F.lit(1)).alias("sale_records"),
                 F.max(latest_sale_attributes()).alias("latest"))
            .select("prod_id", "total_sold", "sale_records",
                    *[F.col("latest")[c].alias(c) for c in ATTRIBUTES]))


def delivery_totals(deliveries: DataFrame) -> DataFrame:
    """Per product: units received and delivery records."""
    return (records(deliveries, "prod_id", "unit_received")
            .where(F.col("prod_id").isNotNull())
            .groupBy("prod_id")
            .agg(F.sum("unit_received").alias("total_received"),
                 F.count(F.lit(1)).alias("delivery_records")))


def inventory_with_received(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The keyed inventory plus ``total_received``; products need a sale and a delivery."""
    return (sale_totals(sales).join(delivery_totals(deliveries), "prod_id")
            .select("prod_id", *ATTRIBUTES, "total_sold", "total_received",
                    (F.col("total_received") - F.col("total_sold")).alias("unit_left")))


def inventory(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per product that has been both sold and delivered."""
    return inventory_with_received(sales, deliveries).select(*INVENTORY_COLUMNS)


def inventory_as_of(sales: DataFrame, deliveries: DataFrame, as_of) -> DataFrame:
    """The inventory counting only events whose time precedes ``as_of``.

    The time filter sits on the scans, so it reaches the Parquet reader.
    """
    cut = F.lit(as_of).cast("timestamp")
    return inventory(sales.where(F.col("dt") < cut), deliveries.where(F.col("dt") < cut))


def enrich_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale records with the catalog's current name, price and reorder point, by product key.

    The attributes carried on the line are replaced. Lines whose product is
    missing from the catalog give no row. The catalog is fixed-size, so the
    planner broadcasts it and the lines never shuffle.
    """
    catalog = products.select(F.col("id").alias("prod_id"), F.col("item_name").alias("prod_name"),
                              F.col("price").alias("regular_unit_price"), "reorder_point")
    return (records(sales, "id", "prod_id", "unit_sold", "dt").join(catalog, "prod_id")
            .select("ingest_offset", "id", "prod_id", "prod_name", "unit_sold", "reorder_point",
                    "regular_unit_price", "dt"))
