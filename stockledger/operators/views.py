"""Named views for users' SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Register each DataFrame (batch or streaming) as a temporary view under its keyword.

    Streaming frames become streaming views: ``spark.sql`` over them returns a
    streaming DataFrame that can be started with ``writeStream``.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
