"""Queries over raw topic messages and the keyed inventory changelog."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import changelog
from stockledger.sources import topics
from stockledger.sources.tables import read_table

# Split point: the table as it stood before this instant absorbs the changes landed from it on.
UPSERT_CUT = datetime(2026, 3, 1, tzinfo=timezone.utc)


def decode_sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.decode_sale_messages(read_table(spark, data_dir, "topic_messages"))


def decode_delivery_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.decode_delivery_messages(read_table(spark, data_dir, "topic_messages"))


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.quarantined(read_table(spark, data_dir, "topic_messages"))


def read_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.read_upsert_table(read_table(spark, data_dir, "inventory_changes"))


def apply_upserts(spark: SparkSession, data_dir: str, cut: datetime = UPSERT_CUT) -> DataFrame:
    """Merge the changes landed from ``cut`` on into the table as it stood before ``cut``."""
    changes = read_table(spark, data_dir, "inventory_changes")
    before = changes.where(F.col("timestamp") < F.lit(cut))
    after = changes.where(F.col("timestamp") >= F.lit(cut))
    snapshot = changelog.read_upsert_table(before)
    upserts = changelog.keyed_records(after).where(F.col("value").isNotNull())
    latest = changelog.as_table(changelog.latest_by_key(upserts, "prod_id", "offset"))
    return changelog.apply_upserts(snapshot, latest)


def changelog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.changelog_key_conflicts(read_table(spark, data_dir, "inventory_changes"))


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.drop_empty_messages(read_table(spark, data_dir, "inventory_changes"))


# Reference SQL (DuckDB) where plain SQL can state the result.
DROP_EMPTY_MESSAGES_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value
FROM inventory_changes WHERE value IS NOT NULL AND octet_length(value) > 0"""


def sale_event_publish(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Publish sale records as keyless JSON messages in the sale-event format.

    Messages go to ``sink`` (a folder of message files; a fresh folder under the
    shared checkpoint folder by default). Returns each message with the landing
    offset of its record. The encoded records are materialised once and both
    published and returned from there.
    """
    from stockledger.session import cut_lineage, new_checkpoint
    from stockledger.sinks.messages import event_json
    from stockledger.sources.tables import records
    recs = records(read_table(spark, data_dir, "receipt_lines"), *SALE_EVENT_FIELDS)
    encoded = cut_lineage(spark, recs.select("ingest_offset", event_json(SALE_EVENT_FIELDS).alias("value")))
    (encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                    F.lit(topics.SALE_TOPIC).alias("topic"))
     .write.option("compression", "zstd").parquet(sink or new_checkpoint(spark, "sale_messages")))
    return encoded


SALE_EVENT_FIELDS = ["id", "prod_id", "prod_name", "unit_sold", "reorder_point", "regular_unit_price", "dt"]


def encode_inventory_upserts(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Inventory rows as keyed changelog messages, written to ``sink`` (a fresh folder by default)."""
    from stockledger.operators import inventory as inv
    from stockledger.session import cut_lineage, new_checkpoint
    from stockledger.sinks.messages import inventory_upserts
    encoded = cut_lineage(spark, inventory_upserts(inv.inventory(read_table(spark, data_dir, "receipt_lines"),
                                                                 read_table(spark, data_dir, "deliveries"))))
    (encoded.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
     .write.parquet(sink or new_checkpoint(spark, "inventory_upserts")))
    return encoded
