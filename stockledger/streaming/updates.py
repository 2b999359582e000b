"""Running streaming queries to completion and keeping their update logs.

An update-mode query emits, per micro-batch, the rows whose aggregate changed.
``update_log_writer`` stores each batch once (see ``sinks.batches``; a
replayed batch adds nothing), and ``compact`` reads the log back as a table:
the last update per key wins.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.changelog import latest_by_key
from stockledger.sinks.batches import read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}


def update_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def start_update_log(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
                     trigger: dict | None = None, query_name: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).foreachBatch(update_log_writer(path)).start()


def await_all(queries) -> None:
    """Wait until every query has finished; stop the rest and raise as soon as one fails."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                if q.awaitTermination(0.5):
                    pending.remove(q)
            except StreamingQueryException:
                for other in pending:
                    other.stop()
                raise


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path)


def compact(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Last update per key across the log."""
    log = read_log(spark, path)
    if len(keys) == 1:
        return latest_by_key(log, keys[0], "batch_id").select(*columns)
    packed = log.withColumn("_key", F.struct(*keys))
    return latest_by_key(packed.drop(*keys), "_key", "batch_id").select("_key.*", "*").select(*columns)
