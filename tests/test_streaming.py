"""Streaming jobs over small inputs that the tests build, landed file by file."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.plans import jobs as plan_jobs

T = dt.datetime
# Products, sale lines and deliveries below are made up for the test.
PRODUCTS = [(1, "Tea, loose", 100), (2, "Notebook", 495), (3, "Candle", 150), (5, "Twine", 250),
            (6, "Notebook", 300)]
# Sale lines per landing batch: (id, prod_id, unit_sold, dt, offset). Batch 4 holds a sale one hour late.
SALES = {
    1: [("r1", 1, 3, T(2024, 1, 1, 10, 0, 1), 1), ("r1", 2, 5, T(2024, 1, 1, 10, 0, 1, 10000), 2),
        ("r2", 5, 2, T(2024, 1, 1, 10, 0, 3), 3)],
    2: [("r3", 6, 10, T(2024, 1, 1, 10, 1), 4), ("r3", 1, 4, T(2024, 1, 1, 10, 1, 0, 10000), 5)],
    4: [("r0", 1, 6, T(2024, 1, 1, 9), 6), ("r0", 1, 6, T(2024, 1, 1, 9), 6)],
}
DELIVERIES = {
    1: [("s1", 1, 500, T(2024, 1, 1, 8), 1), ("s2", 2, 500, T(2024, 1, 1, 8), 2), ("s3", 3, 500, T(2024, 1, 1, 8), 3)],
    3: [("s4", 1, 500, T(2024, 1, 1, 10, 2), 4), ("s5", 6, 8, T(2024, 1, 1, 10, 2), 5)],
}


def _land(spark, folder, batch, rows, sale):
    names = {pid: name for pid, name, _ in PRODUCTS}
    points = {pid: rp for pid, _, rp in PRODUCTS}
    if sale:
        data = [(i, p, names[p], q, points[p], None, t, t, o) for i, p, q, t, o in rows]
        schema = schemas.RECEIPT_LINES
    else:
        data = [(i, p, q, t, t, o) for i, p, q, t, o in rows]
        schema = schemas.DELIVERIES
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/batch-{batch:03d}")


def test_stream_equals_batch(spark, medium_dir):
    from stockledger.plans import inventory as plans
    from tests.compare import assert_same_rows
    assert_same_rows(plan_jobs.inventory_job(spark, medium_dir), plans.INVENTORY_SQL, medium_dir)


def _changes(spark, folder, batch, rows):
    data = [(p, o, T(2026, 3, 1, 0, 0, o), None if k is None else k.encode(), None if v is None else v.encode())
            for p, o, k, v in rows]
    spark.createDataFrame(data, schemas.CHANGELOG).coalesce(1).write.parquet(f"{folder}/batch-{batch:03d}")


@pytest.mark.parametrize("name", ["dashboard_snapshot_job", "maintain_snapshot"])
def test_snapshot_jobs_match_batch_reads(spark, medium_dir, name):
    from stockledger.operators import changelog
    from stockledger.sources.tables import read_table
    changes = read_table(spark, medium_dir, "inventory_changes")
    expected = changelog.dashboard_table(changes) if name.startswith("dashboard") else changelog.read_upsert_table(changes)
    got = getattr(plan_jobs, name)(spark, medium_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_bounded_state_drops_known_late_rows(spark, scratch):
    """Made-up sales: the watermark passes an hour before a late line and a late copy arrive."""
    for batch, rows in enumerate([[("a", 1, 3, T(2024, 1, 1, 10), 1)], [("b", 1, 5, T(2024, 1, 1, 12), 2)], [("c", 1, 1, T(2024, 1, 1, 12, 1), 3)],
                                  [("d", 1, 7, T(2024, 1, 1, 9), 4), ("c", 1, 1, T(2024, 1, 1, 12, 1), 5), ("e", 1, 2, T(2024, 1, 1, 12, 2), 6)]]):
        _land(spark, f"{scratch}/receipt_lines.parquet", batch, rows, True)
        _land(spark, f"{scratch}/deliveries.parquet", batch, [("s", 1, 100, rows[-1][3], batch)], False)
    bounded = {r.prod_id: (r.total_sold, r.unit_left) for r in plan_jobs.watermark_bounded_inventory(spark, scratch, max_files=1).collect()}
    assert bounded == {1: (3 + 5 + 1 + 1 + 2, 400 - 12)}
    assert {r.id for r in plan_jobs.dedupe_within_watermark(spark, scratch, max_files=1).collect()} == {"a", "b", "c", "e"}
    changes = plan_jobs.inventory_delta_batches(spark, scratch, max_files=1).orderBy("batch_id").collect()
    assert [r.total_sold for r in changes] == [3, 8, 9, 19]


def test_lines_without_a_receipt_survive_the_bounded_dedupe(spark, medium_dir, scratch):
    lines = spark.read.parquet(f"{medium_dir}/receipt_lines.parquet").limit(300)
    lines = lines.withColumn("id", F.lit(None).cast("string")).withColumn("dt", F.timestamp_seconds(F.lit(1_700_000_000)))
    lines.union(lines.limit(50)).write.parquet(f"{scratch}/receipt_lines.parquet")  # made-up landing copies
    spark.read.parquet(f"{medium_dir}/deliveries.parquet").limit(1).write.parquet(f"{scratch}/deliveries.parquet")
    kept = plan_jobs.dedupe_within_watermark(spark, str(scratch))
    written = spark.read.parquet(f"{scratch}/receipt_lines.parquet")
    assert kept.count() == written.select("ingest_offset").distinct().count()
