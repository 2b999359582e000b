"""Queries for planning purchases and checking what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import audit, baskets, planning
from stockledger.sources.tables import read_table


def reorder_point_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product's reorder point covers the most units sold within its lead time."""
    return planning.reorder_point_review(*(read_table(spark, data_dir, t) for t in ("products", "lead_times", "receipt_lines")))


def replenishment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the reorder-point policy, when it arrives and the stock then on hand."""
    return planning.orders_with_lead_time(*(read_table(spark, data_dir, t) for t in ("products", "lead_times", "receipt_lines")))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected to sell in the two weeks after 2026-03-22, and what did sell."""
    return planning.demand_forecast(read_table(spark, data_dir, "receipt_lines"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on common receipts, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "receipt_lines"))


def changelog_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose published inventory differs from the records."""
    return audit.changelog_audit(*(read_table(spark, data_dir, t) for t in ("inventory_changes", "receipt_lines", "deliveries")))


# Reference SQL (DuckDB).
_SALES = """s AS (SELECT DISTINCT prod_id, dt, unit_sold, ingest_offset FROM receipt_lines
                  WHERE prod_id IS NOT NULL AND dt IS NOT NULL AND unit_sold IS NOT NULL)"""

REORDER_POINT_REVIEW_SQL = f"""WITH {_SALES},
  l AS (SELECT prod_id, lead_days FROM lead_times WHERE lead_days >= 0),
  w AS (SELECT a.prod_id, a.ingest_offset, sum(b.unit_sold) AS units
        FROM s a JOIN l ON l.prod_id = a.prod_id
             JOIN s b ON b.prod_id = a.prod_id AND b.dt <= a.dt AND b.dt >= a.dt - l.lead_days * INTERVAL 24 HOUR
        GROUP BY 1, 2),
  k AS (SELECT prod_id, max(units) AS peak FROM w GROUP BY 1)
SELECT p.id AS prod_id, p.reorder_point, l.lead_days, CAST(coalesce(k.peak, 0) AS BIGINT) AS peak_units,
       coalesce(k.peak, 0) <= p.reorder_point AS covered
FROM products p JOIN l ON l.prod_id = p.id LEFT JOIN k ON k.prod_id = p.id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH
  b AS (SELECT DISTINCT id, prod_id FROM receipt_lines WHERE id IS NOT NULL AND prod_id IS NOT NULL),
  h AS (SELECT prod_id, count(*) AS n FROM b GROUP BY 1),
  p AS (SELECT x.prod_id AS prod_a, y.prod_id AS prod_b, count(*) AS receipts
        FROM b x JOIN b y ON x.id = y.id AND x.prod_id < y.prod_id GROUP BY 1, 2)
SELECT prod_a, prod_b, receipts,
       CAST(receipts AS DOUBLE) * (SELECT count(DISTINCT id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN h a ON a.prod_id = prod_a JOIN h c ON c.prod_id = prod_b"""
