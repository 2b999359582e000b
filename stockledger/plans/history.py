"""Event-ordered stock history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import history
from stockledger.sources.tables import read_table


def _sd(spark, data_dir):
    return read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "deliveries")


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.running_stock_report(*_sd(spark, data_dir))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reorder_alerts(read_table(spark, data_dir, "products"), *_sd(spark, data_dir))


def stockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stockout_intervals(*_sd(spark, data_dir))


def stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how often and for how long it ran out of stock, and whether it is out now."""
    return history.stockout_summary(history.stockout_intervals(*_sd(spark, data_dir)))


def end_of_day_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.end_of_day_stock(*_sd(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_events(*_sd(spark, data_dir))


# Reference SQL (DuckDB).
_LEDGER = """WITH
  s AS (SELECT DISTINCT * FROM receipt_lines),
  d AS (SELECT DISTINCT * FROM deliveries),
  e AS (SELECT 'sale' AS side, 0 AS r, ingest_offset, prod_id, dt, unit_sold AS units,
               -coalesce(unit_sold, 0) AS delta
        FROM s WHERE prod_id IS NOT NULL AND dt IS NOT NULL
        UNION ALL
        SELECT 'delivery', 1, ingest_offset, prod_id, dt, unit_received, coalesce(unit_received, 0)
        FROM d WHERE prod_id IS NOT NULL AND dt IS NOT NULL),
  c AS (SELECT *,
               CAST(sum(CASE WHEN side = 'sale' THEN -delta ELSE 0 END) OVER w AS BIGINT) AS cum_sold,
               CAST(sum(CASE WHEN side = 'delivery' THEN delta ELSE 0 END) OVER w AS BIGINT) AS cum_received,
               row_number() OVER w AS n
        FROM e WINDOW w AS (PARTITION BY prod_id ORDER BY dt, r, ingest_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
  l AS (SELECT *, cum_received - cum_sold AS on_hand FROM c)"""

RUNNING_STOCK_SQL = _LEDGER + """
SELECT side, ingest_offset, prod_id, dt, units, cum_sold, cum_received, on_hand FROM l"""

REORDER_ALERTS_SQL = _LEDGER + """
SELECT l.prod_id, side, ingest_offset, dt, on_hand, p.reorder_point
FROM l JOIN products p ON p.id = l.prod_id
WHERE p.reorder_point IS NOT NULL AND on_hand <= p.reorder_point AND on_hand - delta > p.reorder_point"""

_INTERVALS = _LEDGER + """,
  f AS (SELECT *, (on_hand <= 0 AND (on_hand - delta > 0 OR n = 1)) AS st FROM l),
  g AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY prod_id ORDER BY dt, r, ingest_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f),
  a AS (SELECT prod_id, k, min(dt) FILTER (WHERE on_hand > 0) AS end_dt,
               CAST(min(on_hand) FILTER (WHERE on_hand <= 0) AS BIGINT) AS min_on_hand
        FROM g WHERE k > 0 GROUP BY prod_id, k),
  iv AS (SELECT g.prod_id, g.side AS start_side, g.ingest_offset AS start_ingest_offset, g.dt AS start_dt,
                a.end_dt, a.min_on_hand
         FROM g JOIN a ON a.prod_id = g.prod_id AND a.k = g.k WHERE g.st)"""

STOCKOUT_INTERVALS_SQL = _INTERVALS + """
SELECT * FROM iv"""

STOCKOUT_SUMMARY_SQL = _INTERVALS + """
SELECT prod_id, count(*) AS stockouts, count(*) FILTER (WHERE end_dt IS NULL) > 0 AS out_now,
       coalesce(sum(date_diff('microsecond', start_dt, end_dt)), 0) / 3.6e9 AS hours_out,
       max(date_diff('microsecond', start_dt, end_dt)) / 3.6e9 AS longest_hours_out
FROM iv GROUP BY prod_id"""

END_OF_DAY_STOCK_SQL = _LEDGER + """,
  daily AS (SELECT prod_id, CAST(timezone('UTC', dt) AS DATE) AS day,
                   CAST(sum(CASE WHEN side = 'sale' THEN -delta ELSE 0 END) AS BIGINT) AS sold,
                   CAST(sum(CASE WHEN side = 'delivery' THEN delta ELSE 0 END) AS BIGINT) AS received
            FROM e GROUP BY 1, 2),
  firsts AS (SELECT prod_id, min(day) AS fd FROM daily GROUP BY prod_id),
  lastday AS (SELECT max(day) AS ld FROM daily),
  days AS (SELECT prod_id, CAST(unnest(generate_series(fd, ld, INTERVAL 1 DAY)) AS DATE) AS day
           FROM firsts, lastday),
  filled AS (SELECT days.prod_id, days.day, coalesce(sold, 0) AS sold, coalesce(received, 0) AS received
             FROM days LEFT JOIN daily ON daily.prod_id = days.prod_id AND daily.day = days.day)
SELECT prod_id, day, sold, received,
       CAST(sum(received - sold) OVER (PARTITION BY prod_id ORDER BY day) AS BIGINT) AS on_hand
FROM filled"""

LATE_EVENTS_SQL = """WITH
  s AS (SELECT DISTINCT * FROM receipt_lines),
  d AS (SELECT DISTINCT * FROM deliveries),
  f AS (SELECT 'sale' AS source, ingest_offset, prod_id, dt,
               max(dt) OVER (ORDER BY ingest_ts, ingest_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM s
        UNION ALL
        SELECT 'delivery', ingest_offset, prod_id, dt,
               max(dt) OVER (ORDER BY ingest_ts, ingest_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) FROM d)
SELECT source, ingest_offset, prod_id, dt, frontier,
       CAST(floor(date_diff('microsecond', dt, frontier) / 1000) AS BIGINT) AS lag_ms
FROM f WHERE dt IS NOT NULL AND frontier IS NOT NULL AND dt < frontier - INTERVAL 15 SECOND"""


def replenishment_job(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Orders placed by the reorder-point policy, published as keyless delivery messages.

    Messages go to ``sink`` (a folder of message files; a fresh folder under the
    shared checkpoint folder by default). The orders are materialised once and
    both published and returned from there; ids repeat on reruns.
    """
    from stockledger.operators import replenishment
    from stockledger.session import cut_lineage, new_checkpoint
    from stockledger.sinks.messages import publish_events
    from stockledger.sources.topics import DELIVERY_TOPIC
    orders = cut_lineage(spark, replenishment.replenishment_orders(read_table(spark, data_dir, "products"),
                                                                   read_table(spark, data_dir, "receipt_lines")))
    publish_events(orders.select("id", "prod_id", "unit_received", "dt"),
                   sink or new_checkpoint(spark, "delivery_messages"), topic=DELIVERY_TOPIC)
    return orders
