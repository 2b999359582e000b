import math

import pytest

from stockledger.plans import quality as plans
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = ["dedupe_receipt_lines", "repeated_receipt_lines", "duplicate_delivery_ids",
           "sale_constraint_violations", "catalog_constraint_violations", "quantity_anomalies",
           "orphan_product_references", "attribute_changes", "catalog_drift", "landing_duplicates",
           "prices_at_scale_zero"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium_dir, name):
    df = getattr(plans, name)(spark, medium_dir)
    assert_same_rows(df, getattr(plans, name.upper() + "_SQL"), medium_dir)


@pytest.mark.parametrize("name", ["repeated_receipt_lines", "catalog_constraint_violations",
                                  "duplicate_delivery_ids", "catalog_drift"])
def test_odd_tables(spark, odd_dir, name):
    df = getattr(plans, name)(spark, odd_dir)
    assert_same_rows(df, getattr(plans, name.upper() + "_SQL"), odd_dir)


def test_distinct_estimates_within_five_percent(spark, medium_dir):
    got = {r.prod_id: (r.receipts_estimate, r.lines)
           for r in plans.approx_distinct_receipts_by_product(spark, medium_dir).collect()}
    _, exact = duckdb_rows("SELECT prod_id, count(DISTINCT id), count(*) FROM receipt_lines "
                           "WHERE prod_id IS NOT NULL GROUP BY prod_id", medium_dir)
    assert len(got) == len(exact)
    for prod_id, receipts, lines in exact:
        estimate, got_lines = got[prod_id]
        assert got_lines == lines
        assert abs(estimate - receipts) <= 0.05 * receipts


def test_quantiles_within_rank_error(spark, medium_dir):
    got = {r.prod_id: r for r in plans.approx_unit_quantiles(spark, medium_dir).collect()}
    _, rows = duckdb_rows("SELECT prod_id, list(unit_sold ORDER BY unit_sold) FROM "
                          "(SELECT DISTINCT * FROM receipt_lines) WHERE prod_id IS NOT NULL "
                          "AND unit_sold IS NOT NULL GROUP BY prod_id", medium_dir)
    assert len(got) == len(rows)
    for prod_id, values in rows:
        n = len(values)
        r = got[prod_id]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
