"""Checks of what was published against the records that it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.changelog import read_upsert_table
from stockledger.sources.tables import records


def changelog_audit(changes: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Products on which the inventory changelog and totals rebuilt from all records disagree.

    ``status`` is 'missing' for a product that only the records have (with a sale
    and a delivery), 'extra' for one that only the changelog has, and 'different'
    where a total differs; null equals null. Both sides are one row per product
    before they are joined.
    """
    published = read_upsert_table(changes).select(
        "prod_id", F.col("total_sold").alias("published_sold"), F.col("unit_left").alias("published_left"), F.lit(True).alias("published"))
    sold = (records(sales, "prod_id", "unit_sold").where("prod_id IS NOT NULL").groupBy("prod_id")
            .agg(F.sum("unit_sold").alias("rebuilt_sold")))
    received = (records(deliveries, "prod_id", "unit_received").where("prod_id IS NOT NULL").groupBy("prod_id")
                .agg(F.sum("unit_received").alias("received")))
    rebuilt = sold.join(received, "prod_id").select(
        "prod_id", "rebuilt_sold", (F.col("received") - F.col("rebuilt_sold")).alias("rebuilt_left"), F.lit(True).alias("rebuilt"))
    same = F.col("published_sold").eqNullSafe(F.col("rebuilt_sold")) & F.col("published_left").eqNullSafe(F.col("rebuilt_left"))
    status = (F.when(F.col("published").isNull(), F.lit("missing")).when(F.col("rebuilt").isNull(), F.lit("extra"))
              .when(~same, F.lit("different")))
    return (published.join(rebuilt, "prod_id", "full_outer").withColumn("status", status).where("status IS NOT NULL")
            .select("prod_id", "status", "published_sold", "rebuilt_sold", "published_left", "rebuilt_left"))
