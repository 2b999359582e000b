"""Approximate aggregates with bounded error.

Both sketches merge across tasks (HyperLogLog++ registers, Greenwald-Khanna
summaries), so they aggregate map-side and never gather a product's lines in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.sources.tables import records

# Logarithm of the distinct-count sketch's buckets: exact for small counts and
# well inside a 5% bound for large ones.
DISTINCT_BUCKETS = 14
# Rank accuracy of the quantile sketch: error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_receipts_by_product(sales: DataFrame, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimated distinct receipts per product, and the exact number of rows."""
    return (sales.where(F.col("prod_id").isNotNull())
            .groupBy("prod_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", buckets)).cast("double").alias("receipts_estimate"),
                 F.count(F.lit(1)).alias("lines")))


def approx_unit_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per line, per product."""
    q = F.percentile_approx("unit_sold", [0.5, 0.9, 0.99], accuracy)
    return (records(sales, "prod_id", "unit_sold")
            .where(F.col("prod_id").isNotNull() & F.col("unit_sold").isNotNull())
            .groupBy("prod_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("prod_id", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
