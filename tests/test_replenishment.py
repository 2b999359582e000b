import datetime as dt
import os

import pytest

from stockledger.operators import replenishment
from stockledger.sources.tables import read_table
from tests import brute

OPENING = dt.datetime(2026, 1, 5)


def sequential_orders(data_dir, lot=500):
    """The policy applied line by line, as a plain loop."""
    products = {r["id"]: r["reorder_point"] for r in brute.rows(os.path.join(data_dir, "products.parquet"))
                if r["reorder_point"] is not None}
    lines = {}
    for r in brute.rows(os.path.join(data_dir, "receipt_lines.parquet")):
        if r["prod_id"] in products and r["dt"] is not None and r["unit_sold"] is not None:
            lines[r["ingest_offset"]] = r
    by_product = {}
    for r in lines.values():
        by_product.setdefault(r["prod_id"], []).append(r)
    out = set()
    for pid, rp in products.items():
        sold = received = lots = 0
        checks = [(None, 0)] + [(r["dt"], r["unit_sold"]) for r in
                                sorted(by_product.get(pid, []), key=lambda r: (r["dt"], r["ingest_offset"]))]
        for when, qty in checks:
            sold += qty
            if received - sold <= rp:
                received += lot
                lots += 1
                t = OPENING if when is None else when.astimezone(dt.timezone.utc).replace(tzinfo=None)
                out.add((pid, lots, t))
    return out


def _got(df):
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.unit_received == 500 for r in rows)
    return {(r.prod_id, r.lot_no, r.dt) for r in rows}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_matches_sequential_policy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    df = replenishment.replenishment_orders(read_table(spark, data_dir, "products"),
                                            read_table(spark, data_dir, "receipt_lines"))
    assert _got(df) == sequential_orders(data_dir)


def test_many_slices_settle_to_the_same_orders(spark, medium_dir):
    """Tiny slices force several speculative rounds; the orders must not change."""
    df = replenishment.replenishment_orders(read_table(spark, medium_dir, "products"),
                                            read_table(spark, medium_dir, "receipt_lines"),
                                            target_rows=400)
    assert _got(df) == sequential_orders(medium_dir)


def test_one_lot_per_check(spark):
    # A made-up product and sale history, with a bulk sale and a return.
    products = spark.createDataFrame([(1, 100)], "id long, reorder_point int")
    sales = spark.createDataFrame(
        [("r1", 1, 1200, dt.datetime(2026, 2, 1, 10), 1), ("r2", 1, 1, dt.datetime(2026, 2, 1, 11), 2),
         ("r3", 1, 1, dt.datetime(2026, 2, 1, 12), 3), ("r4", 1, -900, dt.datetime(2026, 2, 1, 13), 4),
         ("r5", 1, 1500, dt.datetime(2026, 2, 1, 14), 5)],
        "id string, prod_id long, unit_sold int, dt timestamp, ingest_offset long")
    got = sorted((r.lot_no, r.dt) for r in replenishment.replenishment_orders(products, sales).collect())
    # Opening lot, one lot at each of the next two sales, none after the return, one after the last sale.
    assert got == [(1, OPENING), (2, dt.datetime(2026, 2, 1, 10)), (3, dt.datetime(2026, 2, 1, 11)),
                   (4, dt.datetime(2026, 2, 1, 14))]


def test_random_histories_with_returns_and_bulk_sales(spark):
    """Random sale histories, sliced very finely, against the plain sequential policy."""
    import random
    rng = random.Random(7)
    products, sales, expected = [], [], set()
    offset = 0
    for pid in range(1, 301):
        rp = rng.choice([0, 50, 120, 350, 499, 500, 900])
        products.append((pid, rp))
        sold = received = lots = 0
        if received - sold <= rp:
            received, lots = received + 500, lots + 1
            expected.add((pid, lots, OPENING))
        t = dt.datetime(2026, 1, 5, 1)
        for _ in range(rng.randint(0, 60 if pid > 3 else 600)):
            t += dt.timedelta(minutes=rng.randint(0, 90))
            qty = rng.choice([1, 2, 5, 10, 40, 700, 1499, -3, -900, 0])
            offset += 1
            sales.append((f"r{offset}", pid, qty, t, offset))
            sold += qty
            if received - sold <= rp:
                received, lots = received + 500, lots + 1
                expected.add((pid, lots, t))
    pdf = spark.createDataFrame(products, "id long, reorder_point int")
    sdf = spark.createDataFrame(sales, "id string, prod_id long, unit_sold int, dt timestamp, ingest_offset long")
    got = replenishment.replenishment_orders(pdf, sdf, target_rows=40)
    assert _got(got) == expected


def test_bounds_of_slices_are_worked_out_before_they_meet_the_checks(spark):
    products = spark.createDataFrame([(1, 100)], "id long, reorder_point int")
    sales = spark.range(3000).selectExpr("1L AS prod_id", "1 AS unit_sold", "timestamp_seconds(1770000000 + id) AS dt", "id AS ingest_offset")
    orders = replenishment.replenishment_orders(products, sales, target_rows=300)
    assert orders.count() == 7
    assert "Window" not in orders._jdf.queryExecution().executedPlan().toString()


def test_applying_upserts_twice_changes_nothing(spark, medium_dir):
    from stockledger.operators import changelog
    changes = read_table(spark, medium_dir, "inventory_changes")
    snapshot = changelog.read_upsert_table(changes.where("offset % 2 = 0"))
    latest = changelog.as_table(changelog.latest_by_key(
        changelog.keyed_records(changes).where("value IS NOT NULL"), "prod_id", "offset"))
    once = changelog.apply_upserts(snapshot, latest)
    twice = changelog.apply_upserts(once, latest)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
