"""Streaming jobs that read raw topic messages: the inventory, its quarantine, and followers of the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import jsonfields as J
from stockledger.operators.changelog import parsed_value_fields
from stockledger.sources.topics import DELIVERY_TOPIC, SALE_TOPIC, classify_stream, read_topic
from stockledger.streaming.inventory import start_inventory_job
from stockledger.streaming.offsets import each_record_once
from stockledger.streaming.sources import stream_changelog
from stockledger.streaming.updates import start_update_log

#: Where a message stands in its topic. Of sales of one instant, the highest offset is the latest, then the highest partition.
POSITION = ("offset", "partition")


def start_topic_inventory(messages: DataFrame, changelog: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
                          dedupe: str = "exact", print_changes: bool = False) -> list:
    """Keep the inventory from a stream of raw sale and delivery messages; returns its two queries.

    One query decodes both topics and publishes changed products as keyed upserts.
    The other writes undecodable messages to ``quarantine`` with their reason.
    Each has its own checkpoint below ``checkpoint`` and resumes from there.
    Decoding keeps no state; repeated messages are removed by topic, partition and
    offset (``dedupe``: see ``streaming.inventory``).
    """
    sides = [classify_stream(messages, topic) for topic in (SALE_TOPIC, DELIVERY_TOPIC)]
    sales, deliveries = (side.where("reason IS NULL") for side in sides)
    refused = [side.where("reason IS NOT NULL").select("topic", "partition", "offset", "reason", "value") for side in sides]
    once = each_record_once(refused[0].unionByName(refused[1]), "offset", within=("topic", "partition"))
    return [start_inventory_job(sales, deliveries, changelog, f"{checkpoint}/inventory", trigger=trigger, dedupe=dedupe,
                                query_name=None, print_changes=print_changes, position=POSITION),
            start_update_log(once, quarantine, f"{checkpoint}/quarantine", "append", trigger)]


def _joined_at(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The last offset per partition when this consumer first joined, kept beside its checkpoint.

    One row per partition of the topic. It is written once: a later start finds it and keeps it.
    """
    place = f"{checkpoint}_joined"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/_SUCCESS")
    if not hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        there = spark.read.option("recursiveFileLookup", "true").schema("partition int, offset long").parquet(path)
        there.groupBy("partition").agg(F.max("offset").alias("last")).coalesce(1).write.mode("overwrite").parquet(place)
    return spark.read.schema("partition int, last long").parquet(place)


def tail_changelog(spark: SparkSession, path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Changelog records that land in the folder ``path`` after this consumer first joined, each once.

    The latest position counts only at the first start. Afterwards the query's
    ``checkpoint`` holds the progress, and what landed while it was stopped is read.
    """
    joined = _joined_at(spark, path, checkpoint)
    later = (stream_changelog(spark, path, max_files).join(F.broadcast(joined), "partition", "left")
             .where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last"))
    return each_record_once(later, "offset", within=("partition",))


def tail_changelog_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "sale_info") -> DataFrame:
    """As ``tail_changelog``, from a broker, whose source has such a start position itself."""
    return read_topic(spark, bootstrap_servers, topic, starting_offsets="latest")


def inventory_states(changes: DataFrame) -> DataFrame:
    """The inventory row in each changelog record's value. Empty values and those that are no JSON object are skipped."""
    parsed = (changes.where(F.length("value") > 0)
              .select("partition", "offset", F.explode(F.array(J.parse_payload(F.col("value")))).alias("v")).where(J.is_object(F.col("v"))))
    return parsed.select("partition", "offset", J.get(F.col("v"), "prod_id", "bigint").alias("prod_id"), *parsed_value_fields(F.col("v")))


def start_tail(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Write the inventory states of followed changelog records to a log at ``path``."""
    return start_update_log(inventory_states(changes), path, checkpoint, "append", trigger)
