"""Landed tables and their record views.

The landing may write a record more than once; copies share ``ingest_offset``
and are identical. Every count and sum in this library is over *records*, so
each reader below offers a record view that keeps one row per offset.

Deduplication is a ``distinct`` over the projected columns plus the offset: it
plans as a hash aggregate with a map-side partial step (copies usually land
together, so most are removed before the shuffle), and it only moves the
columns the query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` (Parquet, one file or folder per table)."""
    return spark.read.parquet(table_path(data_dir, name))


def records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per landed record, keeping ``columns`` and ``ingest_offset``.

    With no columns given, all columns are kept.
    """
    cols = list(columns) if columns else list(df.columns)
    if "ingest_offset" not in cols:
        cols.append("ingest_offset")
    return df.select(*cols).distinct()


def messages(df: DataFrame, *columns: str) -> DataFrame:
    """One row per topic message: copies share topic, partition and offset."""
    keys = [c for c in ("topic", "partition", "offset") if c in df.columns]
    cols = list(columns) if columns else [c for c in df.columns if c not in keys]
    return df.select(*keys, *[c for c in cols if c not in keys]).distinct()
