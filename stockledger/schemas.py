"""Declared schemas of the inputs and outputs.

Landed tables carry the event fields plus the position they were written at
(``ingest_offset``) and when (``ingest_ts``). Product keys and totals are
64-bit so that large catalogs and all-time sums cannot overflow.
"""

from pyspark.sql.types import (BinaryType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(10, 2)

# Sale line as it travels on the sale topic.
SALE_EVENT = StructType([
    StructField("id", StringType()),
    StructField("prod_id", LongType()),
    StructField("prod_name", StringType()),
    StructField("unit_sold", IntegerType()),
    StructField("reorder_point", IntegerType()),
    StructField("regular_unit_price", MONEY),
    StructField("dt", TimestampType()),
])

# Delivery as it travels on the delivery topic.
DELIVERY_EVENT = StructType([
    StructField("id", StringType()),
    StructField("prod_id", LongType()),
    StructField("unit_received", IntegerType()),
    StructField("dt", TimestampType()),
])

_LANDING = [StructField("ingest_ts", TimestampType()), StructField("ingest_offset", LongType())]

# Sale lines and deliveries as landed from their topics.
RECEIPT_LINES = StructType(SALE_EVENT.fields + _LANDING)
DELIVERIES = StructType(DELIVERY_EVENT.fields + _LANDING)

PRODUCTS = StructType([
    StructField("id", LongType()),
    StructField("item_name", StringType()),
    StructField("price", MONEY),
    StructField("cost_price", MONEY),
    StructField("reorder_point", IntegerType()),
    StructField("description", StringType()),
])

# The keyed inventory: one row per product.
INVENTORY = StructType([
    StructField("prod_id", LongType()),
    StructField("prod_name", StringType()),
    StructField("regular_unit_price", MONEY),
    StructField("reorder_point", IntegerType()),
    StructField("total_sold", LongType()),
    StructField("unit_left", LongType()),
])

# Raw records of a message topic, in the column layout of Spark's Kafka source.
MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

CHANGELOG = StructType([f for f in MESSAGES.fields if f.name != "topic"])

# Longest text the relational archive and catalog tables accept.
MAX_TEXT_LENGTH = 255
