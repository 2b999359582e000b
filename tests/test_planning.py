"""Planning queries against reference SQL and plain replays."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockledger.operators import audit, baskets, planning
from stockledger.plans import planning as plans
from stockledger.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_replenishment import sequential_orders

HOUR = dt.timedelta(hours=1)


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, t) for t in ("products", "lead_times", "receipt_lines"))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["reorder_point_review", "products_bought_together"])
def test_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert assert_same_rows(getattr(plans, name)(spark, data_dir), getattr(plans, name.upper() + "_SQL"), data_dir)


def test_windows_cross_slices(spark, small_dir):
    reviewed = planning.reorder_point_review(*_tables(spark, small_dir), target_rows=150)
    assert_same_rows(reviewed, plans.REORDER_POINT_REVIEW_SQL, small_dir)


def test_windows_with_returns_and_equal_times(spark):
    """Made-up sales: two of one instant count together, and both ends of a window count."""
    t = dt.datetime(2026, 2, 1)
    products = spark.createDataFrame([(1, 9), (2, None), (3, 5), (4, 5)], "id long, reorder_point int")
    leads = spark.createDataFrame([(1, 1), (2, 0), (3, 3), (4, None), (5, 2)], "prod_id long, lead_days int")
    sales = spark.createDataFrame([(1, t, 5, 1), (1, t + 24 * HOUR, 9, 2), (1, t + 24 * HOUR, -4, 3), (1, t + 49 * HOUR, 2, 4), (2, t, -3, 5)],
                                  "prod_id long, dt timestamp, unit_sold int, ingest_offset long")
    got = {tuple(r) for r in planning.reorder_point_review(products, leads, sales).collect()}
    assert got == {(1, 9, 1, 10, False), (2, None, 0, -3, None), (3, 5, 3, 0, True)}


@pytest.mark.parametrize("data, rows", [("medium_dir", 2_000_000), ("odd_dir", 2_000_000), ("small_dir", 200)])
def test_lots_arrive_after_their_lead_time(spark, request, data, rows):
    data_dir = request.getfixturevalue(data)
    days = {r["prod_id"]: r["lead_days"] for r in brute.rows(os.path.join(data_dir, "lead_times.parquet"))}
    sold = defaultdict(dict)
    for r in brute.rows(os.path.join(data_dir, "receipt_lines.parquet")):
        if None not in (r["prod_id"], r["dt"], r["unit_sold"]):
            sold[r["prod_id"]][r["ingest_offset"]] = r["dt"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["unit_sold"]
    want = set()
    for prod_id, lot, when in sequential_orders(data_dir):
        lead = days.get(prod_id)
        arrival = when + dt.timedelta(days=lead) if lead is not None and lead >= 0 else None
        want.add((prod_id, lot, when, arrival, None if arrival is None else
                  500 * lot - sum(n for t, n in sold[prod_id].values() if t <= arrival)))
    assert {tuple(r) for r in planning.orders_with_lead_time(*_tables(spark, data_dir), target_rows=rows).collect()} == want


def test_one_huge_receipt_is_paired_in_blocks(spark):
    """Made-up receipts: one with 150 products, some with few, and a repeated line."""
    lines = [("big", k) for k in range(150)] + [("a", 1), ("a", 2), ("a", 2), ("b", 2), (None, 3), ("c", None)]
    sales = spark.createDataFrame(lines, "id string, prod_id long")
    rows = {(r.prod_a, r.prod_b): (r.receipts, round(r.lift, 9)) for r in baskets.products_bought_together(sales, block=16).collect()}
    assert len(rows) == 150 * 149 // 2 and rows[1, 2] == (2, 2 * 3 / (2 * 3)) and rows[3, 149] == (1, 3.0)
    assert baskets.products_bought_together(sales.limit(0)).count() == 0


def test_audit_finds_planted_differences(spark, medium_dir):
    """A changelog made from the records agrees with them, but for what is then changed in it."""
    sales, deliveries = (read_table(spark, medium_dir, t) for t in ("receipt_lines", "deliveries"))
    _, rows = duckdb_rows("""WITH s AS (SELECT prod_id, sum(unit_sold) AS n FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY 1),
      d AS (SELECT prod_id, sum(unit_received) AS n FROM (SELECT DISTINCT * FROM deliveries) GROUP BY 1)
      SELECT prod_id, CAST(s.n AS BIGINT), CAST(d.n - s.n AS BIGINT) FROM s JOIN d USING (prod_id)""", medium_dir)
    rows = sorted(rows)
    (gone, *_), (changed, sold, left) = rows[:2]
    published = [r for r in rows if r[0] != gone and r[0] != changed] + [(changed, sold, left + 1), (-5, 1, None)]
    changes = spark.createDataFrame(published, "prod_id long, total_sold long, unit_left long").select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.encode(F.to_json(F.struct("prod_id")), "UTF-8").alias("key"), F.encode(F.to_json(F.struct("*")), "UTF-8").alias("value"))
    found = {tuple(r) for r in audit.changelog_audit(changes, sales, deliveries).collect()}
    assert found == {(gone, "missing", None, rows[0][1], None, rows[0][2]), (-5, "extra", 1, None, None, None),
                     (changed, "different", sold, sold, left + 1, left)}


def test_forecast_beats_the_last_fortnight_and_ignores_later_sales(spark, medium_dir):
    sales = read_table(spark, medium_dir, "receipt_lines")
    rows = planning.demand_forecast(sales).collect()
    assert sum(abs(r.forecast - r.actual) for r in rows) < 0.9 * sum(abs(r.previous - r.actual) for r in rows)
    later = F.when(F.col("dt") >= "2026-03-22", F.col("unit_sold") * 3).otherwise(F.col("unit_sold")).cast("int")
    again = planning.demand_forecast(sales.withColumn("unit_sold", later).repartition(7)).collect()
    assert {(r.prod_id, r.forecast) for r in again} == {(r.prod_id, r.forecast) for r in rows}
    assert all(r.forecast >= 0 for r in rows) and planning.demand_forecast(sales.limit(0)).count() == 0


def test_orders_are_worked_out_once_for_their_arrivals(spark, small_dir):
    arrivals = planning.orders_with_lead_time(*_tables(spark, small_dir), target_rows=200)
    assert "MapInPandas" not in arrivals._jdf.queryExecution().executedPlan().toString()
