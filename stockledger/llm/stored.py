"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockledger.session import new_checkpoint


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under `spark.checkpoint.dir` and return it read back.

    Later jobs then start from files that every executor reaches, so a lost executor costs
    only its running tasks. The files stay until the folder is emptied.
    """
    spark = df.sparkSession
    path = new_checkpoint(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
