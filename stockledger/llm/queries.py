"""Each operator over its whole table, as functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.alignment import align_tokenizers
from stockledger.llm.annsearch import nearest_neighbours
from stockledger.llm.bpe import bpe_digests
from stockledger.llm.jaccardjoin import jaccard_components
from stockledger.llm.licenses import license_scan
from stockledger.llm.maintext import main_text
from stockledger.llm.neardup import near_duplicates
from stockledger.llm.packing import pack_documents
from stockledger.llm.repeats import remove_repeats
from stockledger.llm.secretscan import NOVEL, secret_scan
from stockledger.llm.tokencounts import token_counts
from stockledger.llm.toxicity import fit_examples
from stockledger.llm.toxicity import toxicity as score_toxicity


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(_documents(spark, data_dir), vocabulary())


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their four-word shingles, as components."""
    return jaccard_components(_documents(spark, data_dir), width=4, percent=85)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe_digests(_documents(spark, data_dir), vocabulary())


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a window of 2048."""
    return token_counts(_documents(spark, data_dir), vocabulary())


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scan(_documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels, by a checksum of the id, is held out."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    examples = fit_examples(docs, labels.filter(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), examples).drop("text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as components."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.98)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    return remove_repeats(_documents(spark, data_dir).select("doc_id", "text"), length=50, digest=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def secret_spans(found: DataFrame) -> DataFrame:
    """Found secrets as counts per rule, all spans as text, and the SHA-256 of the text of the rules' own."""
    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.first, s.last)), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base, counts = F.filter("found", lambda s: s.kind != NOVEL), map(count, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by rule and by what compression cannot explain."""
    return secret_spans(secret_scan(_documents(spark, data_dir)))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level vocabulary and a SentencePiece model cut every document, with digests of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"), digest=True).withColumnRenamed("groups", "groups_sha256")
