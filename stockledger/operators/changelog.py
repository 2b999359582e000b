"""The keyed inventory changelog: reading it back, merging and checking it.

A changelog record has a JSON key ``{"prod_id": n}`` and a JSON value holding
the inventory row; a null value (tombstone) deletes the key. Within a key, a
higher offset is a later record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import jsonfields as J
from stockledger.sources.tables import messages as one_per_message

VALUE_FIELDS = (("prod_name", "string"), ("regular_unit_price", "decimal(10,2)"),
                ("reorder_point", "int"), ("total_sold", "bigint"), ("unit_left", "bigint"))
INVENTORY_COLUMNS = ("prod_id",) + tuple(n for n, _ in VALUE_FIELDS)


def integer_prod_id(payload: Column) -> Column:
    """``prod_id`` of a JSON payload when it is an integer, else null."""
    v = J.parse_payload(payload)
    return F.when(J.is_object(v) & J.is_integer(v, "prod_id"), J.get(v, "prod_id", "bigint"))


def value_fields(payload: Column) -> list[Column]:
    """The inventory fields of a JSON value; missing or JSON null gives null."""
    return parsed_value_fields(J.parse_payload(payload))


def parsed_value_fields(v: Column) -> list[Column]:
    """The inventory fields of an already parsed value."""
    out = []
    for name, spark_type in VALUE_FIELDS:
        col = J.money(v, name) if spark_type.startswith("decimal") else J.get(v, name, spark_type)
        out.append(col.alias(name))
    return out


def usable_value() -> Column:
    """A tombstone, or a value that is a JSON object. Empty and malformed values are not."""
    value = F.col("value")
    return value.isNull() | ((F.length(value) > 0) & J.is_object(J.parse_payload(value)))


def keyed_records(changes: DataFrame) -> DataFrame:
    """One row per record with a usable key and value: partition, offset, timestamp, prod_id, value."""
    return (one_per_message(changes, "timestamp", "key", "value")
            .withColumn("prod_id", integer_prod_id(F.col("key")))
            .where(F.col("prod_id").isNotNull() & usable_value())
            .select("partition", "offset", "timestamp", "prod_id", "value"))


def latest_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """The last row per key by ``order`` (highest wins), as one aggregate with a partial step."""
    others = [c for c in df.columns if c != key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]))
    return df.groupBy(key).agg(latest.alias("_l")).select(key, *[F.col("_l")[c].alias(c)
                                                                  for c in list(order) + others])


def decode_values(df: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` plus the inventory fields of ``value``, parsing each value once."""
    return (df.select(*keep, J.parse_payload(F.col("value")).alias("_v"))
            .select(*keep, *parsed_value_fields(F.col("_v"))))


def as_table(latest: DataFrame) -> DataFrame:
    """Decode the latest records into inventory rows, dropping keys whose last word was a delete."""
    return decode_values(latest.where(F.col("value").isNotNull()), "prod_id")


def read_upsert_table(changes: DataFrame) -> DataFrame:
    """The changelog compacted into a table: last record per key wins, tombstones delete."""
    return as_table(latest_by_key(keyed_records(changes), "prod_id", "offset"))


def apply_upserts(snapshot: DataFrame, changes: DataFrame, key: str = "prod_id") -> DataFrame:
    """Replace the snapshot rows of keys present in ``changes`` and append new keys.

    ``changes`` holds one row per key (see ``latest_by_key``). Matching is by
    column name; the anti-join and union keep every untouched snapshot row.
    """
    kept = snapshot.join(changes.select(key).distinct(), key, "left_anti")
    return kept.unionByName(changes.select(*snapshot.columns), allowMissingColumns=True)


def changelog_key_conflicts(changes: DataFrame) -> DataFrame:
    """Records whose key is missing or unreadable, or names another product than the value."""
    recs = one_per_message(changes, "key", "value").select(
        "partition", "offset",
        integer_prod_id(F.col("key")).alias("key_prod_id"),
        integer_prod_id(F.col("value")).alias("value_prod_id"))
    reason = (F.when(F.col("key_prod_id").isNull(), F.lit("missing_key"))
              .when(F.col("value_prod_id").isNotNull()
                    & (F.col("value_prod_id") != F.col("key_prod_id")), F.lit("mismatch")))
    return recs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def drop_empty_messages(changes: DataFrame) -> DataFrame:
    """Messages that carry a value, with key and value as text; values are not parsed."""
    return (one_per_message(changes, "key", "value")
            .where(F.col("value").isNotNull() & (F.length("value") > 0))
            .select("partition", "offset", F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))


def dashboard_rows(changes: DataFrame) -> DataFrame:
    """Records the dashboard can show: non-empty JSON object values with a prod_id inside.

    The product is taken from the value. Tombstones are skipped, so they delete nothing.
    """
    return (one_per_message(changes, "timestamp", "value")
            .where(F.col("value").isNotNull() & (F.length("value") > 0))
            .withColumn("prod_id", integer_prod_id(F.col("value")))
            .where(F.col("prod_id").isNotNull())
            .select("partition", "offset", "timestamp", "prod_id", "value"))


def dashboard_table(changes: DataFrame) -> DataFrame:
    """The dashboard's table: per product the value with the greatest timestamp, then offset."""
    latest = latest_by_key(dashboard_rows(changes), "prod_id", "timestamp", "offset")
    return decode_values(latest, "prod_id")
