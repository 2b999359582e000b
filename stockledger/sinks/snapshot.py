"""A versioned snapshot table kept from a change stream.

Each micro-batch writes a complete new version of the table, once, with a
commit marker (see ``sinks.batches``). Readers take the highest committed
version, so a version is never overwritten while it is read, and a batch that
is replayed after a failure finds its marker and writes nothing.

Rows carry their ordering columns and a ``_deleted`` flag, so a delete is kept
as a row and an older change arriving later cannot resurrect a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.changelog import latest_by_key
from stockledger.sinks.batches import batch_path, committed, is_committed, write_batch


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(committed(spark, path))


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The stored rows (with ordering columns and ``_deleted``) of a committed version."""
    versions = committed_versions(spark, path)
    if version is None:
        if not versions:
            return None
        version = versions[-1]
    return spark.read.parquet(batch_path(spark, path, version))


def read_current(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The current table: latest committed version without deleted keys."""
    stored = read_version(spark, path)
    if stored is None:
        return None
    return stored.where(~F.col("_deleted")).select(*columns)


def apply_batch(spark: SparkSession, path: str, batch: DataFrame, batch_id: int, key: str,
                order: list[str]) -> bool:
    """Merge one batch of changes (key, order columns, fields, ``_deleted``) into a new version.

    Returns False when the batch was already committed (a replay).
    """
    if is_committed(spark, path, batch_id):
        return False
    previous = committed_versions(spark, path)
    merged = batch
    if previous:
        merged = read_version(spark, path, previous[-1]).unionByName(batch)
    return write_batch(latest_by_key(merged, key, *order), path, batch_id)
