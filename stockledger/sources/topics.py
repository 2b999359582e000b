"""Raw topic messages: reading and decoding sale and delivery events.

Messages have the columns of Spark's Kafka source (topic, partition, offset,
timestamp, key, value), whether they come from a broker or from files landed
in that layout, so one decoder serves both.

Decoding is strict about kinds: a message whose payload is not a UTF-8 JSON
object, whose fields have the wrong JSON kind, or whose event time is not
``yyyy-MM-dd HH:mm:ss[.SSS]`` goes to a quarantine with a reason rather than
being guessed at. JSON null and missing fields decode to null; unknown fields
are ignored. In strict mode a quarantined message fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import jsonfields as J
from stockledger.functions.timeutil import parse_utc_text

SALE_TOPIC = "sale_transaction"
DELIVERY_TOPIC = "inventory_shipment"

# Field kinds of each event: (name, kind, Spark type).
SALE_FIELDS = (("id", "string", "string"), ("prod_id", "integer", "bigint"),
               ("prod_name", "string", "string"), ("unit_sold", "integer", "int"),
               ("reorder_point", "integer", "int"), ("regular_unit_price", "number", "decimal(10,2)"))
DELIVERY_FIELDS = (("id", "string", "string"), ("prod_id", "integer", "bigint"),
                   ("unit_received", "integer", "int"))
FIELDS_BY_TOPIC = {SALE_TOPIC: SALE_FIELDS, DELIVERY_TOPIC: DELIVERY_FIELDS}


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Subscribe to a broker topic with Spark's Kafka source (needs the connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
            .load())


def _typed(v: Column, name: str, kind: str, spark_type: str) -> Column:
    if kind == "number":
        return J.money(v, name)
    return J.get(v, name, spark_type)


_KIND_TEST = {"string": lambda k: k == "STRING",
              "integer": lambda k: k.isin(*J.INTEGER_KINDS),
              "number": lambda k: k.isin(*J.INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")}


def _with_value(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic. Null and empty values are skipped: they are neither events nor errors."""
    return messages.where((F.col("topic") == topic) & F.col("value").isNotNull() & (F.length("value") > 0))


def _typed_fields(parsed: DataFrame, topic: str) -> DataFrame:
    """Typed fields and quarantine reason of messages with their parsed payload ``v``.

    Each field's JSON kind and typed value are computed once and then tested, so
    no expression is evaluated twice. The reason is 'invalid_json', else
    'invalid_type', else 'invalid_dt', else null.
    """
    fields = FIELDS_BY_TOPIC[topic]
    v = F.col("v")
    per_field = parsed.select(
        "topic", "partition", "offset", "value", J.is_object(v).alias("_object"),
        *[J.kind(v, name).alias(f"_k_{name}") for name, _, _ in fields],
        *[_typed(v, name, kind, t).alias(name) for name, kind, t in fields],
        J.kind(v, "dt").alias("_k_dt"),
        parse_utc_text(J.get(v, "dt", "string")).alias("dt"))
    types_ok = F.lit(True)
    for name, kind, _ in fields:
        k = F.col(f"_k_{name}")
        types_ok = types_ok & (k.isNull() | (k == "VOID") | (_KIND_TEST[kind](k) & F.col(name).isNotNull()))
    kd = F.col("_k_dt")
    dt_ok = kd.isNull() | (kd == "VOID") | ((kd == "STRING") & F.col("dt").isNotNull())
    reason = (F.when(~F.col("_object"), F.lit("invalid_json"))
              .when(~types_ok, F.lit("invalid_type"))
              .when(~dt_ok, F.lit("invalid_dt")))
    return per_field.select("topic", "partition", "offset", "value",
                            *[name for name, _, _ in fields], "dt", reason.alias("reason"))


def classify(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, one row per message, with typed fields and a quarantine reason."""
    # One row per message. The payload is parsed inside the aggregate, so the
    # parsed value is a materialised column that later filters cannot inline
    # back into a re-parse.
    parsed = (_with_value(messages, topic).groupBy("topic", "partition", "offset")
              .agg(F.first("value").alias("value"), F.first(J.parse_payload(F.col("value"))).alias("v")))
    return _typed_fields(parsed, topic)


def classify_stream(messages: DataFrame, topic: str) -> DataFrame:
    """As ``classify``, row by row, for a stream: without state, so copies of a message stay.

    Exploding an array of one element takes the aggregate's place in keeping the
    parsed value from being parsed again by each later filter.
    """
    parsed = _with_value(messages, topic).select(
        "topic", "partition", "offset", "value", F.explode(F.array(J.parse_payload(F.col("value")))).alias("v"))
    return _typed_fields(parsed, topic)


def decode_events(messages: DataFrame, topic: str, on_error: str = "quarantine") -> DataFrame:
    """Typed events of one topic, with partition and offset.

    ``on_error='quarantine'`` drops undecodable messages (see ``quarantined``);
    ``on_error='fail'`` raises on the first one.
    """
    fields = FIELDS_BY_TOPIC[topic]
    classified = classify(messages, topic)
    if on_error == "fail":
        classified = classified.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit(f"undecodable message on {topic}: "), F.col("reason"),
                                   F.lit(" at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string")))))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return (classified.where(F.col("reason").isNull())
            .select("partition", "offset", *[name for name, _, _ in fields], "dt"))


def quarantined(messages: DataFrame, topics=(SALE_TOPIC, DELIVERY_TOPIC)) -> DataFrame:
    """Undecodable messages of the given topics, with the reason and the raw value."""
    parts = [classify(messages, t).where(F.col("reason").isNotNull())
             .select("topic", "partition", "offset", "reason", "value") for t in topics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_sale_messages(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return decode_events(messages, SALE_TOPIC, on_error)


def decode_delivery_messages(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return decode_events(messages, DELIVERY_TOPIC, on_error)
