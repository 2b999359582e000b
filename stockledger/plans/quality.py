"""Data-quality queries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import quality, sketches
from stockledger.sources.tables import read_table


def dedupe_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_receipt_lines(read_table(spark, data_dir, "receipt_lines"))


def repeated_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_receipt_lines(read_table(spark, data_dir, "receipt_lines"))


def duplicate_delivery_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_delivery_ids(read_table(spark, data_dir, "deliveries"))


def sale_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sale_constraint_violations(read_table(spark, data_dir, "receipt_lines"))


def catalog_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_constraint_violations(read_table(spark, data_dir, "products"))


def quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_anomalies(read_table(spark, data_dir, "receipt_lines"),
                                      read_table(spark, data_dir, "deliveries"))


def orphan_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_product_references(read_table(spark, data_dir, "products"),
                                             read_table(spark, data_dir, "receipt_lines"),
                                             read_table(spark, data_dir, "deliveries"))


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.attribute_changes(read_table(spark, data_dir, "receipt_lines"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_drift(read_table(spark, data_dir, "products"),
                                 read_table(spark, data_dir, "receipt_lines"))


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_duplicates(read_table(spark, data_dir, "receipt_lines"),
                                      read_table(spark, data_dir, "deliveries"))


def prices_at_scale_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prices_at_scale_zero(read_table(spark, data_dir, "receipt_lines"))


def approx_distinct_receipts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_receipts_by_product(read_table(spark, data_dir, "receipt_lines"))


def approx_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unit_quantiles(read_table(spark, data_dir, "receipt_lines"))


# Reference SQL (DuckDB).
_S = "s AS (SELECT DISTINCT * FROM receipt_lines)"
_D = "d AS (SELECT DISTINCT * FROM deliveries)"

_FIRST_LINE = f"""WITH {_S},
  o AS (SELECT *, CASE WHEN id IS NOT NULL AND prod_id IS NOT NULL THEN
               first_value(ingest_offset) OVER (PARTITION BY id, prod_id
                   ORDER BY dt ASC NULLS FIRST, unit_sold ASC NULLS FIRST, ingest_offset) END AS kept_offset
        FROM s)"""

DEDUPE_RECEIPT_LINES_SQL = _FIRST_LINE + """
SELECT id, prod_id, prod_name, unit_sold, reorder_point, regular_unit_price, dt, ingest_ts, ingest_offset
FROM o WHERE kept_offset IS NULL OR kept_offset = ingest_offset"""

REPEATED_RECEIPT_LINES_SQL = _FIRST_LINE + """
SELECT o.ingest_offset, o.id, o.prod_id, o.unit_sold, o.dt, o.kept_offset,
       (o.unit_sold IS NOT DISTINCT FROM k.unit_sold AND o.dt IS NOT DISTINCT FROM k.dt
        AND o.prod_name IS NOT DISTINCT FROM k.prod_name
        AND o.reorder_point IS NOT DISTINCT FROM k.reorder_point
        AND o.regular_unit_price IS NOT DISTINCT FROM k.regular_unit_price) AS same_content
FROM o JOIN s k ON k.ingest_offset = o.kept_offset
WHERE o.kept_offset IS NOT NULL AND o.kept_offset <> o.ingest_offset"""

DUPLICATE_DELIVERY_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT ingest_offset) AS records,
       count(DISTINCT (prod_id, unit_received, dt)) AS versions,
       count(DISTINCT (prod_id, unit_received, dt)) > 1 AS conflicting
FROM deliveries GROUP BY id HAVING count(*) > 1"""

SALE_CONSTRAINT_VIOLATIONS_SQL = f"""WITH {_S},
  r AS (SELECT ingest_offset, concat_ws(',',
          CASE WHEN id IS NULL THEN 'null_id' END,
          CASE WHEN prod_id IS NULL THEN 'null_prod_id' END,
          CASE WHEN unit_sold IS NULL THEN 'null_unit_sold' END,
          CASE WHEN regular_unit_price IS NULL THEN 'null_regular_unit_price' END,
          CASE WHEN length(id) > 255 THEN 'long_id' END,
          CASE WHEN length(prod_name) > 255 THEN 'long_prod_name' END) AS reasons FROM s)
SELECT ingest_offset, reasons FROM r WHERE reasons <> ''"""

CATALOG_CONSTRAINT_VIOLATIONS_SQL = """WITH
  c AS (SELECT id, count(*) AS n FROM products GROUP BY id),
  r AS (SELECT p.id, concat_ws(',',
          CASE WHEN item_name IS NULL THEN 'null_item_name' END,
          CASE WHEN price IS NULL THEN 'null_price' END,
          CASE WHEN cost_price IS NULL THEN 'null_cost_price' END,
          CASE WHEN length(item_name) > 255 THEN 'long_item_name' END,
          CASE WHEN length(description) > 255 THEN 'long_description' END,
          CASE WHEN c.n > 1 THEN 'duplicate_id' END) AS reasons
        FROM products p LEFT JOIN c ON c.id = p.id)
SELECT id, reasons FROM r WHERE reasons <> ''"""

QUANTITY_ANOMALIES_SQL = f"""WITH {_S}, {_D}
SELECT 'sale' AS source, ingest_offset, prod_id, unit_sold AS quantity, dt FROM s
WHERE unit_sold IS NULL OR unit_sold < 0
UNION ALL
SELECT 'delivery', ingest_offset, prod_id, unit_received, dt FROM d
WHERE unit_received IS NULL OR unit_received < 0"""

ORPHAN_PRODUCT_REFERENCES_SQL = f"""WITH {_S}, {_D},
  e AS (SELECT 'sale' AS source, prod_id, dt FROM s UNION ALL SELECT 'delivery', prod_id, dt FROM d)
SELECT source, prod_id, count(*) AS records, min(dt) AS first_dt, max(dt) AS last_dt
FROM e WHERE prod_id IS NOT NULL AND prod_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
GROUP BY source, prod_id"""

ATTRIBUTE_CHANGES_SQL = f"""WITH {_S},
  c AS (SELECT prod_id, prod_name, regular_unit_price, reorder_point, count(*) AS lines,
               min(dt) AS first_dt, max(dt) AS last_dt
        FROM s WHERE prod_id IS NOT NULL GROUP BY ALL),
  m AS (SELECT prod_id FROM c GROUP BY prod_id HAVING count(*) >= 2)
SELECT c.* FROM c JOIN m USING (prod_id)"""

CATALOG_DRIFT_SQL = f"""WITH {_S},
  x AS (SELECT p.id AS prod_id, count(*) AS lines,
               count(*) FILTER (WHERE s.prod_name IS DISTINCT FROM p.item_name) AS name_diff,
               count(*) FILTER (WHERE s.regular_unit_price IS DISTINCT FROM p.price) AS price_diff,
               count(*) FILTER (WHERE s.reorder_point IS DISTINCT FROM p.reorder_point) AS reorder_diff
        FROM products p JOIN s ON s.prod_id = p.id GROUP BY p.id)
SELECT * FROM x WHERE name_diff + price_diff + reorder_diff > 0"""

LANDING_DUPLICATES_SQL = """
SELECT 'sale' AS source, ingest_offset, count(*) AS rows FROM receipt_lines
GROUP BY ingest_offset HAVING count(*) > 1
UNION ALL
SELECT 'delivery', ingest_offset, count(*) FROM deliveries GROUP BY ingest_offset HAVING count(*) > 1"""

PRICES_AT_SCALE_ZERO_SQL = f"""WITH {_S}
SELECT ingest_offset, regular_unit_price,
       CAST(round(regular_unit_price, 0) AS DECIMAL(10,2)) AS price_scale0 FROM s"""
