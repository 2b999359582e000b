"""Inventory queries: totals, balances, rankings and exports of the inventory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import inventory as inv
from stockledger.operators import reports
from stockledger.sources.tables import read_table

# Instant used by the point-in-time inventory query.
AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, deliveries = _tables(spark, data_dir, "receipt_lines", "deliveries")
    return inv.current_inventory(sales, deliveries)


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    (sales,) = _tables(spark, data_dir, "receipt_lines")
    return inv.units_sold(sales)


def units_received(spark: SparkSession, data_dir: str) -> DataFrame:
    (deliveries,) = _tables(spark, data_dir, "deliveries")
    return inv.units_received(deliveries)


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, deliveries = _tables(spark, data_dir, "receipt_lines", "deliveries")
    return inv.inventory(sales, deliveries)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_stock(inventory(spark, data_dir))


def inventory_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_levels(inventory(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_sellers(inventory(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.best_sellers(inventory(spark, data_dir), k).select("rank", "prod_name", "total_sold")


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, deliveries = _tables(spark, data_dir, "receipt_lines", "deliveries")
    return reports.oversold_products(inv.inventory_with_received(sales, deliveries))


def inventory_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    sales, deliveries = _tables(spark, data_dir, "receipt_lines", "deliveries")
    return inv.inventory_as_of(sales, deliveries, as_of)


def catalog_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_ledger(*_tables(spark, data_dir, "products", "receipt_lines", "deliveries"))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_valuation(*_tables(spark, data_dir, "products", "receipt_lines", "deliveries"))


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_products(*_tables(spark, data_dir, "products", "receipt_lines", "deliveries"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_product(*_tables(spark, data_dir, "receipt_lines"))


def gross_margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gross_margin_by_product(*_tables(spark, data_dir, "products", "receipt_lines"))


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.receipt_totals(*_tables(spark, data_dir, "receipt_lines"))


def daily_top_sellers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.daily_top_sellers(*_tables(spark, data_dir, "receipt_lines"), k=k)


def sliding_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sliding_sales_windows(*_tables(spark, data_dir, "receipt_lines"))


def enrich_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    products, sales = _tables(spark, data_dir, "products", "receipt_lines")
    return inv.enrich_sales(sales, products)


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock left per inventory product at its sales rate over the last 28 days."""
    sales = read_table(spark, data_dir, "receipt_lines")
    return reports.stock_cover_days(inventory(spark, data_dir), sales)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register sales, shipments, products and inventory as views; return the inventory view."""
    from stockledger.operators.views import register_views as register
    products, sales, deliveries = _tables(spark, data_dir, "products", "receipt_lines", "deliveries")
    register(spark, sales=sales, shipments=deliveries, products=products,
             inventory=inv.inventory(sales, deliveries))
    return spark.sql("SELECT * FROM inventory")


# Reference SQL (DuckDB) for the queries above. Record views keep one row per
# landing offset; copies are identical rows, so DISTINCT * gives the records.
def _records_cte(where: str = "") -> str:
    return f"""
  s AS (SELECT DISTINCT * FROM receipt_lines {where}),
  d AS (SELECT DISTINCT * FROM deliveries {where})"""


_RECORDS = _records_cte()

_INVENTORY_BODY = """,
  sold AS (SELECT prod_id, CAST(sum(unit_sold) AS BIGINT) AS total_sold FROM s
           WHERE prod_id IS NOT NULL GROUP BY prod_id),
  recv AS (SELECT prod_id, CAST(sum(unit_received) AS BIGINT) AS total_received FROM d
           WHERE prod_id IS NOT NULL GROUP BY prod_id),
  latest AS (SELECT prod_id, prod_name, regular_unit_price, reorder_point,
                    row_number() OVER (PARTITION BY prod_id
                                       ORDER BY dt DESC NULLS LAST, ingest_offset DESC) AS rn
             FROM s WHERE prod_id IS NOT NULL),
  inv AS (SELECT sold.prod_id, latest.prod_name, latest.regular_unit_price, latest.reorder_point,
                 sold.total_sold, recv.total_received,
                 recv.total_received - sold.total_sold AS unit_left
          FROM sold JOIN recv USING (prod_id)
          JOIN latest ON latest.prod_id = sold.prod_id AND latest.rn = 1)"""

_INVENTORY = _RECORDS + _INVENTORY_BODY

INVENTORY_SQL = "WITH" + _INVENTORY + """
SELECT prod_id, prod_name, regular_unit_price, reorder_point, total_sold, unit_left FROM inv"""

CURRENT_INVENTORY_SQL = "WITH" + _RECORDS + """,
  t AS (SELECT prod_id, prod_name, regular_unit_price, reorder_point,
               CAST(sum(unit_sold) AS BIGINT) AS total_sold
        FROM s WHERE prod_id IS NOT NULL
        GROUP BY prod_id, prod_name, regular_unit_price, reorder_point),
  r AS (SELECT prod_id, CAST(sum(unit_received) AS BIGINT) AS total_received
        FROM d WHERE prod_id IS NOT NULL GROUP BY prod_id)
SELECT t.prod_id, t.prod_name, t.regular_unit_price, t.reorder_point, t.total_sold,
       r.total_received - t.total_sold AS unit_left
FROM t JOIN r ON t.prod_id = r.prod_id"""

UNITS_SOLD_SQL = "WITH" + _RECORDS + """
SELECT prod_id, prod_name, regular_unit_price, reorder_point,
       CAST(sum(unit_sold) AS BIGINT) AS total_sold, count(*) AS lines
FROM s GROUP BY prod_id, prod_name, regular_unit_price, reorder_point"""

UNITS_RECEIVED_SQL = "WITH" + _RECORDS + """
SELECT prod_id, CAST(sum(unit_received) AS BIGINT) AS total_received, count(*) AS deliveries
FROM d GROUP BY prod_id"""

LOW_STOCK_SQL = "WITH" + _INVENTORY + """
SELECT prod_id, prod_name, regular_unit_price, reorder_point, total_sold, unit_left
FROM inv WHERE unit_left <= reorder_point"""

INVENTORY_LEVELS_SQL = "WITH" + _INVENTORY + """
SELECT prod_id, prod_name, unit_left, reorder_point FROM inv"""

OVERSOLD_PRODUCTS_SQL = "WITH" + _INVENTORY + """
SELECT prod_id, prod_name, total_sold, total_received, unit_left FROM inv WHERE unit_left < 0"""

_BY_NAME = """,
  names AS (SELECT prod_name, CAST(sum(total_sold) AS BIGINT) AS total_sold FROM inv GROUP BY prod_name),
  ranked AS (SELECT prod_name, total_sold,
                    CAST(row_number() OVER (ORDER BY total_sold DESC NULLS LAST,
                                            prod_name ASC NULLS LAST) AS INTEGER) AS rank
             FROM names)"""

BEST_SELLERS_SQL = "WITH" + _INVENTORY + _BY_NAME + """
SELECT prod_name, total_sold, rank FROM ranked"""

TOP_SELLERS_SQL = "WITH" + _INVENTORY + _BY_NAME + """
SELECT rank, prod_name, total_sold FROM ranked WHERE rank <= 10"""

INVENTORY_AS_OF_SQL = ("WITH" + _records_cte("WHERE dt < TIMESTAMPTZ '2026-03-01 00:00:00+00'")
                       + _INVENTORY_BODY + """
SELECT prod_id, prod_name, regular_unit_price, reorder_point, total_sold, unit_left FROM inv""")

REGISTER_VIEWS_SQL = INVENTORY_SQL

CATALOG_LEDGER_SQL = "WITH" + _RECORDS + """,
  sold AS (SELECT prod_id, sum(unit_sold) AS v FROM s GROUP BY prod_id),
  recv AS (SELECT prod_id, sum(unit_received) AS v FROM d GROUP BY prod_id)
SELECT p.id AS prod_id, p.item_name, p.reorder_point,
       CAST(coalesce(sold.v, 0) AS BIGINT) AS total_sold,
       CAST(coalesce(recv.v, 0) AS BIGINT) AS total_received,
       CAST(coalesce(recv.v, 0) - coalesce(sold.v, 0) AS BIGINT) AS unit_left
FROM products p LEFT JOIN sold ON sold.prod_id = p.id LEFT JOIN recv ON recv.prod_id = p.id"""

STOCK_VALUATION_SQL = "WITH" + _RECORDS + """,
  sold AS (SELECT prod_id, sum(unit_sold) AS v FROM s GROUP BY prod_id),
  recv AS (SELECT prod_id, sum(unit_received) AS v FROM d GROUP BY prod_id),
  l AS (SELECT p.id AS prod_id, p.cost_price,
               CAST(coalesce(recv.v, 0) - coalesce(sold.v, 0) AS BIGINT) AS unit_left
        FROM products p LEFT JOIN sold ON sold.prod_id = p.id LEFT JOIN recv ON recv.prod_id = p.id)
SELECT prod_id, unit_left, cost_price, CAST(unit_left * cost_price AS DECIMAL(38,2)) AS stock_value FROM l"""

UNMATCHED_PRODUCTS_SQL = """WITH
  ids AS (SELECT id AS prod_id FROM products WHERE id IS NOT NULL
          UNION SELECT prod_id FROM receipt_lines WHERE prod_id IS NOT NULL
          UNION SELECT prod_id FROM deliveries WHERE prod_id IS NOT NULL),
  f AS (SELECT prod_id,
               prod_id IN (SELECT id FROM products WHERE id IS NOT NULL) AS in_catalog,
               prod_id IN (SELECT prod_id FROM receipt_lines WHERE prod_id IS NOT NULL) AS has_sales,
               prod_id IN (SELECT prod_id FROM deliveries WHERE prod_id IS NOT NULL) AS has_deliveries
        FROM ids)
SELECT * FROM f WHERE NOT (has_sales AND has_deliveries)"""

REVENUE_BY_PRODUCT_SQL = "WITH" + _RECORDS + """
SELECT prod_id, count(*) AS lines, CAST(sum(unit_sold) AS BIGINT) AS units,
       CAST(sum(unit_sold * regular_unit_price) AS DECIMAL(38,2)) AS revenue
FROM s WHERE prod_id IS NOT NULL GROUP BY prod_id"""

GROSS_MARGIN_BY_PRODUCT_SQL = "WITH" + _RECORDS + """,
  g AS (SELECT p.id AS prod_id,
               sum(CASE WHEN s.unit_sold IS NOT NULL AND s.regular_unit_price IS NOT NULL
                        THEN s.unit_sold * s.regular_unit_price END) AS revenue,
               sum(CASE WHEN s.unit_sold IS NOT NULL AND s.regular_unit_price IS NOT NULL
                        THEN s.unit_sold * p.cost_price END) AS cost
        FROM products p JOIN s ON s.prod_id = p.id GROUP BY p.id)
SELECT prod_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS margin FROM g"""

RECEIPT_TOTALS_SQL = "WITH" + _RECORDS + """
SELECT id, count(*) AS lines, count(DISTINCT prod_id) AS products,
       CAST(sum(unit_sold) AS BIGINT) AS units,
       CAST(sum(unit_sold * regular_unit_price) AS DECIMAL(38,2)) AS amount,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM s WHERE id IS NOT NULL GROUP BY id"""

DAILY_TOP_SELLERS_SQL = "WITH" + _RECORDS + """,
  daily AS (SELECT CAST(timezone('UTC', dt) AS DATE) AS day, prod_id,
                   CAST(sum(unit_sold) AS BIGINT) AS units
            FROM s WHERE prod_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2),
  ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY units DESC, prod_id) AS INTEGER)
                    AS rank, prod_id, units FROM daily WHERE units IS NOT NULL)
SELECT day, rank, prod_id, units FROM ranked WHERE rank <= 5"""

SLIDING_SALES_WINDOWS_SQL = "WITH" + _RECORDS + """,
  q AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', dt)) AS b FROM s WHERE dt IS NOT NULL),
  w AS (SELECT b - (INTERVAL 15 MINUTE) * k AS window_start, id, unit_sold FROM q, range(4) t(k))
SELECT timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_start + INTERVAL 1 HOUR) AS window_end,
       count(DISTINCT id) AS receipts, count(*) AS lines, CAST(sum(unit_sold) AS BIGINT) AS units
FROM w GROUP BY window_start"""


def catalog_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    from stockledger.sources.catalog import with_catalog_defaults
    return with_catalog_defaults(read_table(spark, data_dir, "products"))


CATALOG_WITH_DEFAULTS_SQL = "SELECT *, CAST(0 AS INTEGER) AS max_inventory FROM products"

ENRICH_RECEIPT_LINES_SQL = "WITH" + _RECORDS + """
SELECT s.ingest_offset, s.id, s.prod_id, p.item_name AS prod_name, s.unit_sold, p.reorder_point,
       p.price AS regular_unit_price, s.dt
FROM s JOIN products p ON p.id = s.prod_id"""

STOCK_COVER_DAYS_SQL = "WITH" + _INVENTORY + """,
  lines AS (SELECT prod_id, unit_sold, CAST(timezone('UTC', dt) AS DATE) AS day FROM s
            WHERE prod_id IS NOT NULL AND dt IS NOT NULL),
  recent AS (SELECT prod_id, sum(unit_sold) AS u FROM lines
             WHERE day >= (SELECT max(day) FROM lines) - INTERVAL 27 DAY GROUP BY prod_id)
SELECT inv.prod_id, inv.unit_left, CAST(coalesce(recent.u, 0) AS BIGINT) AS units_28d,
       CAST(coalesce(recent.u, 0) AS DOUBLE) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(recent.u, 0) > 0
            THEN CAST(inv.unit_left AS DOUBLE) / (CAST(recent.u AS DOUBLE) / 28.0) END AS cover_days
FROM inv LEFT JOIN recent ON recent.prod_id = inv.prod_id"""
