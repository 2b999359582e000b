"""Streaming reads of landed tables.

A landed table is a folder of Parquet files (or a single file) that grows as
the landing appends. It is read as a file stream with its declared schema;
``max_files`` bounds each micro-batch so a backlog is worked off in steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockledger import schemas


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``; a single file is streamed from its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_sales(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, path, schemas.RECEIPT_LINES, max_files)


def stream_deliveries(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, path, schemas.DELIVERIES, max_files)


def stream_changelog(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, path, schemas.CHANGELOG, max_files)


def stream_messages(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Messages of any topics, landed in the broker's columns."""
    return stream_files(spark, path, schemas.MESSAGES, max_files)
