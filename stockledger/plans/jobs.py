"""Streaming jobs run to completion over landed tables.

Each function streams the landed tables of ``data_dir`` from their beginning,
processes everything available, and returns the job's resulting table read
back from what the job wrote (changelog, update log, snapshot or archive).
Checkpoints and outputs go under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.inventory import INVENTORY_COLUMNS
from stockledger.plans.inventory import INVENTORY_SQL as _INVENTORY_SQL
from stockledger.session import new_checkpoint
from stockledger.sinks import jdbc
from stockledger.sources.tables import read_table, table_path
from stockledger.streaming import inventory as inv_stream
from stockledger.streaming import jobs
from stockledger.streaming.sources import stream_changelog, stream_deliveries, stream_messages, stream_sales
from stockledger.streaming.topics import start_topic_inventory
from stockledger.streaming.updates import AVAILABLE_NOW, await_all, compact, read_log, start_update_log

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url(name: str) -> str:
    """An in-memory embedded database, visible only inside this Spark driver process."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"


def landed_streams(spark: SparkSession, data_dir: str, max_files: int | None = None):
    """Both landed streams; ``max_files`` bounds a micro-batch."""
    return (stream_sales(spark, table_path(data_dir, "receipt_lines"), max_files),
            stream_deliveries(spark, table_path(data_dir, "deliveries"), max_files))


def run_inventory(spark: SparkSession, sales: DataFrame, deliveries: DataFrame, name: str,
                  print_changes: bool = False, dedupe: str = "exact") -> str:
    """Run the inventory job over everything available; returns its changelog folder."""
    root = new_checkpoint(spark, name)
    q = inv_stream.start_inventory_job(sales, deliveries, f"{root}/changelog", f"{root}/checkpoint",
                                       trigger=AVAILABLE_NOW, dedupe=dedupe, query_name=f"{name}_{uuid.uuid4().hex[:6]}",
                                       print_changes=print_changes)
    await_all([q])
    return f"{root}/changelog"


def inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory as the last upsert per product in the published changelog.

    Each batch of changes is also printed to the console as it is published.
    """
    path = run_inventory(spark, *landed_streams(spark, data_dir), "inventory_job", print_changes=True)
    return inv_stream.compacted_changelog(spark, path)


def topic_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory straight from the raw messages of the sale and delivery topics.

    Undecodable messages go to a quarantine beside the changelog; changed rows are printed.
    """
    root = new_checkpoint(spark, "topic_inventory")
    await_all(start_topic_inventory(stream_messages(spark, table_path(data_dir, "topic_messages")), f"{root}/changelog",
                                    f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW, print_changes=True))
    return inv_stream.compacted_changelog(spark, f"{root}/changelog")


def inventory_delta_batches(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Every upsert the inventory job sent, per micro-batch."""
    path = run_inventory(spark, *landed_streams(spark, data_dir, max_files), "inventory_delta_batches")
    return inv_stream.changelog_batches(spark, path)


def print_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job printing each micro-batch of changes; returns the printed rows."""
    path = run_inventory(spark, *landed_streams(spark, data_dir), "print_inventory_changes", print_changes=True)
    return inv_stream.changelog_batches(spark, path)


def running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_checkpoint(spark, "running_totals")
    q = start_update_log(jobs.running_totals(*landed_streams(spark, data_dir)), f"{root}/log", f"{root}/checkpoint")
    await_all([q])
    return compact(spark, f"{root}/log", ["prod_id"],
                   ["prod_id", "total_sold", "total_received", "sale_records", "delivery_records"])


def hourly_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_checkpoint(spark, "hourly_sales")
    sales, _ = landed_streams(spark, data_dir)
    q = start_update_log(jobs.hourly_sales(sales), f"{root}/log", f"{root}/checkpoint")
    await_all([q])
    return compact(spark, f"{root}/log", ["window_start", "prod_id"], ["window_start", "prod_id", "lines", "units"])


def dedupe_within_watermark(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    root = new_checkpoint(spark, "dedupe_within_watermark")
    sales, _ = landed_streams(spark, data_dir, max_files)
    q = start_update_log(jobs.dedupe_within_watermark(sales), f"{root}/log", f"{root}/checkpoint", mode="append")
    await_all([q])
    return read_log(spark, f"{root}/log").drop("batch_id")


def watermark_bounded_inventory(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    root = new_checkpoint(spark, "watermark_bounded_inventory")
    q = start_update_log(jobs.watermark_bounded_inventory(*landed_streams(spark, data_dir, max_files)),
                         f"{root}/log", f"{root}/checkpoint")
    await_all([q])
    return compact(spark, f"{root}/log", ["prod_id"], list(INVENTORY_COLUMNS))


def _run_snapshot(spark: SparkSession, data_dir: str, name: str, dashboard: bool) -> DataFrame:
    root = new_checkpoint(spark, name)
    changes = stream_changelog(spark, table_path(data_dir, "inventory_changes"))
    q = jobs.start_snapshot(changes, f"{root}/table", f"{root}/checkpoint", dashboard, AVAILABLE_NOW)
    await_all([q])
    current = jobs.read_snapshot(spark, f"{root}/table")
    if current is None:
        from stockledger.schemas import INVENTORY
        return spark.createDataFrame([], INVENTORY)
    return current


def maintain_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned inventory table kept from the changelog stream; upserts and deletes applied."""
    return _run_snapshot(spark, data_dir, "maintain_snapshot", dashboard=False)


def dashboard_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's table: last non-empty value per product; deletes ignored."""
    return _run_snapshot(spark, data_dir, "dashboard_snapshot", dashboard=True)


def _archive(spark, name, table, stream, writer_factory, url, properties):
    root = new_checkpoint(spark, name)
    url, properties = (url, properties) if url else (derby_url(name), DERBY)
    jdbc.create_archive(spark, url, table, properties)
    q = jobs.start_archive(stream, writer_factory(url, f"{root}/quarantine", properties), f"{root}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return jdbc.read_archive(spark, url, table, properties)


def archive_sales_job(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Every accepted sale line in the database at ``url``.

    Without one, an embedded database in this driver process takes its place,
    which suits a local session only.
    """
    sales, _ = landed_streams(spark, data_dir)
    return _archive(spark, "archive_sales", jdbc.SALES_ARCHIVE, sales, jobs.sales_archive_writer, url, properties)


def archive_shipments_job(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Every delivery id once in the database at ``url`` (default: as in ``archive_sales_job``)."""
    _, deliveries = landed_streams(spark, data_dir)
    return _archive(spark, "archive_shipments", jdbc.SHIPMENTS_ARCHIVE, deliveries, jobs.shipments_archive_writer, url, properties)


def all_sinks_job(spark: SparkSession, data_dir: str, job_name: str = "stock_pipeline", url: str | None = None,
                  properties: dict | None = None) -> DataFrame:
    """The inventory changelog and both archives as one named job, each sink with its own checkpoint.

    Waits until all sinks have caught up, and stops the others as soon as one
    fails. Returns the final inventory. ``url``: as in ``archive_sales_job``.
    """
    root = new_checkpoint(spark, job_name)
    url, properties = (url, properties) if url else (derby_url(job_name), DERBY)
    for table in (jdbc.SALES_ARCHIVE, jdbc.SHIPMENTS_ARCHIVE):
        jdbc.create_archive(spark, url, table, properties)
    spark.sparkContext.setJobGroup(job_name, "inventory changelog and archives")
    sales, deliveries = landed_streams(spark, data_dir)
    run = uuid.uuid4().hex[:6]
    queries = [
        inv_stream.start_inventory_job(sales, deliveries, f"{root}/changelog", f"{root}/inventory_ckpt",
                                       trigger=AVAILABLE_NOW, query_name=f"{job_name}_inventory_{run}"),
        jobs.start_archive(sales, jobs.sales_archive_writer(url, f"{root}/sales_quarantine", properties),
                           f"{root}/sales_ckpt", AVAILABLE_NOW, f"{job_name}_sales_{run}"),
        jobs.start_archive(deliveries, jobs.shipments_archive_writer(url, f"{root}/shipments_quarantine", properties),
                           f"{root}/shipments_ckpt", AVAILABLE_NOW, f"{job_name}_shipments_{run}"),
    ]
    try:
        await_all(queries)
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description"):
            spark.sparkContext.setLocalProperty(name, None)
    return inv_stream.compacted_changelog(spark, f"{root}/changelog")


def replenishment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening lots of the whole catalog and the orders placed on the sale stream, read back from their log."""
    root = new_checkpoint(spark, "replenishment_stream")
    sales, _ = landed_streams(spark, data_dir)
    await_all([jobs.start_replenishment(sales, read_table(spark, data_dir, "products"), f"{root}/log", f"{root}/checkpoint", AVAILABLE_NOW)])
    return read_log(spark, f"{root}/log").drop("batch_id")


# Reference SQL (DuckDB) for the final tables the jobs leave behind.
INVENTORY_JOB_SQL = _INVENTORY_SQL
ALL_SINKS_JOB_SQL = _INVENTORY_SQL

RUNNING_TOTALS_STREAM_SQL = """WITH
  s AS (SELECT DISTINCT * FROM receipt_lines WHERE prod_id IS NOT NULL),
  d AS (SELECT DISTINCT * FROM deliveries WHERE prod_id IS NOT NULL),
  a AS (SELECT prod_id, sum(unit_sold) AS sold, count(*) AS n FROM s GROUP BY prod_id),
  b AS (SELECT prod_id, sum(unit_received) AS recv, count(*) AS n FROM d GROUP BY prod_id)
SELECT coalesce(a.prod_id, b.prod_id) AS prod_id, CAST(a.sold AS BIGINT) AS total_sold,
       CAST(b.recv AS BIGINT) AS total_received, coalesce(a.n, 0) AS sale_records,
       coalesce(b.n, 0) AS delivery_records
FROM a FULL JOIN b ON a.prod_id = b.prod_id"""

HOURLY_SALES_WINDOWS_SQL = """WITH s AS (SELECT DISTINCT * FROM receipt_lines)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', dt))) AS window_start, prod_id,
       count(*) AS lines, CAST(sum(unit_sold) AS BIGINT) AS units
FROM s WHERE prod_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2"""

ARCHIVE_SALES_JOB_SQL = """WITH s AS (SELECT DISTINCT * FROM receipt_lines)
SELECT id, prod_id, prod_name, unit_sold, reorder_point, regular_unit_price, dt FROM s
WHERE id IS NOT NULL AND prod_id IS NOT NULL AND unit_sold IS NOT NULL
  AND regular_unit_price IS NOT NULL AND length(id) <= 255 AND coalesce(length(prod_name), 0) <= 255"""

ARCHIVE_SHIPMENTS_JOB_SQL = """WITH d AS (SELECT DISTINCT * FROM deliveries WHERE length(id) <= 255),
  r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_offset) AS rn FROM d)
SELECT id, prod_id, unit_received, dt FROM r WHERE rn = 1"""
