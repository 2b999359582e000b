"""The command-line runner finds the named queries and writes their results."""

import os

from stockledger.__main__ import available, main


def test_lists_the_named_queries():
    names = available()
    for name in ("inventory", "low_stock", "running_stock", "replenishment_job", "decode_sale_messages",
                 "inventory_job", "dashboard_snapshot_job"):
        assert name in names


def test_writes_a_query_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "low_stock")
    main(["low_stock", small_dir, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
