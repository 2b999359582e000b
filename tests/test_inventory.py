import pytest

from stockledger.plans import inventory as plans
from tests.compare import assert_same_rows

QUERIES = ["current_inventory", "units_sold", "units_received", "low_stock", "inventory_levels",
           "oversold_products", "best_sellers", "top_sellers", "inventory_as_of", "register_views",
           "catalog_ledger", "stock_valuation", "unmatched_products", "revenue_by_product",
           "gross_margin_by_product", "receipt_totals", "daily_top_sellers", "stock_cover_days"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium_dir, name):
    df = getattr(plans, name)(spark, medium_dir)
    assert_same_rows(df, getattr(plans, name.upper() + "_SQL"), medium_dir)


@pytest.mark.parametrize("name", ["inventory", "current_inventory", "catalog_ledger", "best_sellers"])
def test_odd_tables(spark, odd_dir, name):
    df = getattr(plans, name)(spark, odd_dir)
    assert_same_rows(df, getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_sliding_windows(spark, medium_dir):
    df = plans.sliding_sales_windows(spark, medium_dir)
    assert_same_rows(df, plans.SLIDING_SALES_WINDOWS_SQL, medium_dir)
