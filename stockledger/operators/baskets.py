"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a receipt that are paired in one go.
BLOCK = 64


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """Every pair of different products of each basket (a sorted array ``items``), lower id first.

    A basket of at most ``block`` products is paired where it lies. A larger
    one is cut into blocks, and each pair of blocks goes to a task of its
    own, so one huge receipt does not load one task.
    """
    later = F.transform("items", lambda x, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias("prod_a"), y.alias("prod_b"))))
    within = baskets.where(F.size("items") <= block).select(F.inline(F.flatten(later)))
    cut = (baskets.where(F.size("items") > block)
           .withColumn("starts", F.expr(f"sequence(1, size(items), {block})"))
           .select("items", F.explode("starts").alias("i"), "starts")
           .select(F.slice("items", F.col("i"), F.lit(block)).alias("left"), "i", "items", "starts")
           .select("left", "i", "items", F.explode(F.filter("starts", lambda j: j >= F.col("i"))).alias("j"))
           .select("left", F.slice("items", F.col("j"), F.lit(block)).alias("right"))
           .repartition(F.xxhash64("left", "right")))
    across = (cut.select(F.explode("left").alias("prod_a"), "right").select("prod_a", F.explode("right").alias("prod_b"))
              .where("prod_a < prod_b"))
    return within.unionByName(across)


def products_bought_together(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products: the receipts that hold both, and how much more often than chance that is.

    A receipt holds the distinct products of its lines. ``lift`` is the number of
    receipts with both, times all receipts with a product, divided by those with
    one and those with the other. Quantities and repeated lines do not matter.

    Lines are reduced to one set per receipt with a partial step, and pairs are
    counted before they are shuffled.
    """
    lines = sales.where(F.col("id").isNotNull() & F.col("prod_id").isNotNull())
    baskets = lines.groupBy("id").agg(F.array_sort(F.collect_set("prod_id")).alias("items"))
    pairs = _pairs(baskets, block).groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("receipts"))
    held = baskets.select(F.explode("items").alias("prod_id")).groupBy("prod_id").agg(F.count(F.lit(1)).alias("held"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(held.select(F.col("prod_id").alias("prod_a"), F.col("held").alias("held_a")), "prod_a")
            .join(held.select(F.col("prod_id").alias("prod_b"), F.col("held").alias("held_b")), "prod_b")
            .select("prod_a", "prod_b", "receipts",
                    (F.col("receipts").cast("double") * total / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift")))
