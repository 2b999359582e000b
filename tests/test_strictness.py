"""Messages, times and sinks at their edges: nothing sloppy gets in, and nothing gets lost."""

from __future__ import annotations

import contextlib
import uuid

import pytest
from pyspark.sql import functions as F

from stockledger.functions.jsonfields import parse_payload
from stockledger.functions.timeutil import parse_utc_text
from stockledger.operators.scan import SLICE, add_slices
from stockledger.sinks.batches import read_batches
from stockledger.streaming.updates import start_update_log


@pytest.mark.parametrize(("text", "accepted"), [
    # Payloads made up for the test.
    ('{"id":"a"}', True), (' {"id":"a"} ', True), ('{"id":"a"} trailing', False), ('{"id":"a"},0] junk', False),
    ('{"id":"a"}], [', False), ('{"id":"a"},{"id":"b"}', False), ("", False),
])
def test_a_payload_is_one_json_value(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "t string").select(parse_payload(F.encode("t", "UTF-8")).isNotNull()).first()
    assert row[0] is accepted


def test_event_times_have_real_seconds_and_nothing_behind(spark):
    texts = ["2026-01-05 10:00:59.5", "2026-01-05 10:00:60", "2026-01-05 10:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_utc_text(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_rows_without_a_key_stay_when_busy_keys_are_sliced(spark):
    events = spark.range(1000).select(F.when(F.col("id") >= 10, F.lit("a")).alias("k"), F.timestamp_seconds("id").alias("t"))
    assert add_slices(events, ["t"], 100, ["k"]).count() == 1000
    assert SLICE in add_slices(events, ["t"], 100, ["k"]).columns


def test_a_new_run_adds_to_a_folder_and_a_restart_does_not(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/in")
    for checkpoint, total in (("one", 5), ("one", 5), ("two", 10)):
        stream = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
        start_update_log(stream, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}", "append").awaitTermination()
        assert read_batches(spark, f"{tmp_path}/out").count() == total
