from pyspark.sql import functions as F

from stockledger.session import cut_lineage


def test_materialised_rows_are_compressed_columns(spark):
    rows = spark.range(50).select("id", F.when(F.col("id") > 9, F.array("id")).alias("items"))
    cut = cut_lineage(spark, rows)
    assert sorted(cut.collect()) == sorted(rows.collect())
    assert cut.inputFiles() and all(".zstd.parquet" in name for name in cut.inputFiles())
