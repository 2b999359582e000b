"""Retail stock analytics on Spark.

Keeps each product's units sold and units left from streams or tables of sale
lines and deliveries, flags low stock, derives replenishment orders, ranks best
sellers, checks data quality, and publishes results as keyed changelogs,
snapshots and database archives.

Layout:
    sources/    readers for landed tables, topic messages, CSV and JDBC catalogs
    functions/  column-level helpers: JSON decoding, UTC time text, money
    operators/  DataFrame-to-DataFrame transformations (batch and streaming)
    sinks/      changelog messages, versioned snapshots, JDBC archives
    streaming/  long-running Structured Streaming jobs
    plans/      named end-to-end queries over a folder of tables
"""

__all__ = ["session", "schemas"]
