"""UTC days and event-time text do not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockledger.functions.timeutil import parse_utc_text, utc_day, utc_text


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_days_and_text_are_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = [dt.datetime(2026, 3, 8, 9, 59, 59, 999999, tzinfo=dt.timezone.utc),
                    dt.datetime(2026, 11, 1, 23, 30, 0, 123000, tzinfo=dt.timezone.utc),
                    dt.datetime(2026, 1, 5, 0, 0, tzinfo=dt.timezone.utc)]
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        rows = df.select(utc_day(F.col("ts")).alias("day"), utc_text(F.col("ts")).alias("text"),
                         F.unix_micros(parse_utc_text(utc_text(F.col("ts")))).alias("back")).collect()
        assert [r.day for r in rows] == [t.date() for t in instants]
        assert [r.text for r in rows] == ["2026-03-08 09:59:59.999", "2026-11-01 23:30:00.123",
                                          "2026-01-05 00:00:00.000"]
        expected = [int(t.timestamp() * 1_000_000) // 1000 * 1000 for t in instants]
        assert [r.back for r in rows] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_malformed_event_time_text_gives_null(spark):
    # Made-up timestamp text, some of it deliberately malformed.
    texts = ["2026-02-30 10:00:00", "2026/02/01 10:00:00", "", "2026-02-01 10:00:00.1234", "2026-02-01 10:00:00.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_utc_text(F.col("t")).alias("ts")).collect()]
    assert got[:4] == [None, None, None, None] and got[4] is not None
