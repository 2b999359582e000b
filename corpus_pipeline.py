"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps, with
the columns of `documents`; the last one returns the pieces of the sequences. Every stage works on
all that the one before has kept, and `run` writes each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.jaccardjoin import jaccard_components
from stockledger.llm.packing import pack_documents
from stockledger.llm.queries import vocabulary
from stockledger.llm.repeats import remove_repeats
from stockledger.llm.stored import stored
from stockledger.llm.toxicity import fit_examples, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples do not show to be toxic (a probability of 0.3 or more)."""
    examples = fit_examples(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity(docs, examples).filter("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles agree by 80 %."""
    groups = jaccard_components(docs, width=5, percent=80).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 bytes and more that an earlier document holds.

    Where a cut splits a character, the rest of it goes too.
    """
    cut = remove_repeats(docs)
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    changed = F.col("n_removed") > 0
    return (cut.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
