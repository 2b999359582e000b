import pytest

from stockledger.operators import history
from stockledger.plans import history as plans
from stockledger.sources.tables import read_table
from tests.compare import assert_same_rows

QUERIES = ["running_stock", "reorder_alerts", "stockout_intervals", "stockout_summary", "end_of_day_stock",
           "late_events"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium_dir, name):
    df = getattr(plans, name)(spark, medium_dir)
    assert_same_rows(df, getattr(plans, name.upper() + "_SQL"), medium_dir)


def test_many_slices_give_the_same_running_stock(spark, medium_dir):
    """Tiny slices split every product across many tasks; results must not change."""
    sales = read_table(spark, medium_dir, "receipt_lines")
    deliveries = read_table(spark, medium_dir, "deliveries")
    df = history.running_stock(sales, deliveries, target_rows=700).select(
        "side", "ingest_offset", "prod_id", "dt", "units", "cum_sold", "cum_received", "on_hand")
    assert_same_rows(df, plans.RUNNING_STOCK_SQL, medium_dir)


def test_many_slices_give_the_same_late_events(spark, medium_dir):
    sales = read_table(spark, medium_dir, "receipt_lines")
    deliveries = read_table(spark, medium_dir, "deliveries")
    assert_same_rows(history.late_events(sales, deliveries, target_rows=300), plans.LATE_EVENTS_SQL, medium_dir)


@pytest.mark.parametrize("name", ["stockout_intervals", "reorder_alerts"])
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_stockouts_that_reach_over_many_slices(spark, medium_dir):
    sales, deliveries = (read_table(spark, medium_dir, t) for t in ("receipt_lines", "deliveries"))
    assert_same_rows(history.stockout_intervals(sales, deliveries, target_rows=700), plans.STOCKOUT_INTERVALS_SQL, medium_dir)


def test_stockout_summary_over_many_slices(spark, medium_dir):
    sales, deliveries = (read_table(spark, medium_dir, t) for t in ("receipt_lines", "deliveries"))
    intervals = history.stockout_intervals(sales, deliveries, target_rows=700)
    assert_same_rows(history.stockout_summary(intervals), plans.STOCKOUT_SUMMARY_SQL, medium_dir)
