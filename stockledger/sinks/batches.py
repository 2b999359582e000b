"""Write-once micro-batch output with commit markers.

A batch's rows go to a fresh folder ``batch_id=<n>/attempt=<id>``; once the
write has finished, an empty marker ``_commits/<n>_<id>_<source>`` commits that
attempt. The source is the streaming query's id, which its checkpoint keeps, and
the query's own number of the batch: a replayed batch finds its marker and writes
nothing, while a new run adds its batches behind those of earlier ones. An attempt
that died before its marker is never read and never deleted. Readers take
only committed attempts, using partition pruning on the two folder levels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def run_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being written; empty outside of one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def _marks(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Number, attempt and source of every committed batch."""
    fs, jvm = _fs(spark, root)
    marks = jvm.org.apache.hadoop.fs.Path(f"{root}/_commits")
    if not fs.exists(marks):
        return []
    names = [status.getPath().getName().split("_", 2) for status in fs.listStatus(marks)]
    return [(int(number), attempt, source) for number, attempt, source in names]


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether this batch of the present streaming query has been written.

    Outside of a query, a batch is known by its number in the folder.
    """
    run, marks = run_id(spark), _marks(spark, root)
    return f"{run}.{batch_id}" in {m[2] for m in marks} if run else batch_id in {m[0] for m in marks}


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed attempt id per batch number."""
    return {number: attempt for number, attempt, _ in _marks(spark, root)}


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one batch once; returns False when the batch was already committed."""
    spark = df.sparkSession
    if is_committed(spark, root, batch_id):
        return False
    attempt, source = uuid.uuid4().hex, f"{run_id(spark)}.{batch_id}"
    number = max([batch_id, *(n + 1 for n in committed(spark, root))]) if run_id(spark) else batch_id
    df.write.option("compression", "zstd").parquet(f"{root}/batch_id={number}/attempt={attempt}")
    fs, jvm = _fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{root}/_commits/{number}_{attempt}_{source}"), False).close()
    return True


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    attempt = committed(spark, root).get(batch_id)
    return None if attempt is None else f"{root}/batch_id={batch_id}/attempt={attempt}"


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed batches with a ``batch_id`` column."""
    done = committed(spark, root)
    if not done and schema is not None:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    reader = spark.read.option("basePath", root)
    stored = reader.parquet(*[f"{root}/batch_id={b}/attempt={a}" for b, a in sorted(done.items())])
    return stored.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")
