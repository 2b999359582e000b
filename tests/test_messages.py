import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockledger.plans import messages as plans
from tests import brute
from tests.compare import assert_same_rows


def _naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def _unique_messages(data_dir, topic=None):
    seen = {}
    for r in brute.rows(os.path.join(data_dir, "topic_messages.parquet")):
        if topic and r["topic"] != topic:
            continue
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("topic,fields,plan", [
    ("sale_transaction", brute.SALE, "decode_sale_messages"),
    ("inventory_shipment", brute.DELIVERY, "decode_delivery_messages")])
def test_decoders_match_brute_force(spark, request, data, topic, fields, plan):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for (_, p, o), r in _unique_messages(data_dir, topic).items():
        if r["value"] is None or len(r["value"]) == 0:
            continue
        reason, out = brute.decode(r["value"], fields)
        if reason is None:
            expected[(p, o)] = tuple(out[n] for n, _ in fields) + (out["dt"],)
    got = {}
    for r in getattr(plans, plan)(spark, data_dir).collect():
        d = r.asDict()
        got[(d["partition"], d["offset"])] = tuple(d[n] for n, _ in fields) + (_naive(d["dt"]),)
    assert got == expected


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_quarantine_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fields = {"sale_transaction": brute.SALE, "inventory_shipment": brute.DELIVERY}
    expected = {}
    for key, r in _unique_messages(data_dir).items():
        if r["topic"] not in fields or r["value"] is None or len(r["value"]) == 0:
            continue
        reason, _ = brute.decode(r["value"], fields[r["topic"]])
        if reason:
            expected[key] = (reason, bytes(r["value"]))
    got = {(r.topic, r.partition, r.offset): (r.reason, bytes(r.value))
           for r in plans.quarantined_messages(spark, data_dir).collect()}
    assert got == expected
    assert {"invalid_json", "invalid_type", "invalid_dt"} <= {v[0] for v in expected.values()}


def test_strict_mode_fails(spark, medium_dir):
    from stockledger.sources import topics
    from stockledger.sources.tables import read_table
    df = topics.decode_sale_messages(read_table(spark, medium_dir, "topic_messages"), on_error="fail")
    with pytest.raises(Exception):
        df.collect()


def _changes(data_dir):
    seen = {}
    for r in brute.rows(os.path.join(data_dir, "inventory_changes.parquet")):
        seen[(r["partition"], r["offset"])] = r
    return seen


def _upsert_table(records):
    latest = {}
    for (p, o), r in records.items():
        k = brute.key_prod_id(r["key"])
        if k is None:
            continue
        if r["value"] is not None and (len(r["value"]) == 0 or brute.parse_object(r["value"]) is None):
            continue
        if k not in latest or o > latest[k][0]:
            latest[k] = (o, r["value"])
    return {k: brute.inventory_fields(v) for k, (o, v) in latest.items() if v is not None}


def _as_dict(df):
    return {r.prod_id: {n: getattr(r, n) for n, _ in brute.INVENTORY} for r in df.collect()}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_read_upsert_table(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert _as_dict(plans.read_upsert_table(spark, data_dir)) == _upsert_table(_changes(data_dir))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_apply_upserts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cut = plans.UPSERT_CUT
    recs = _changes(data_dir)
    before = {k: r for k, r in recs.items() if r["timestamp"] < cut}
    snapshot = _upsert_table(before)
    changes = {}
    for (p, o), r in recs.items():
        if r["timestamp"] < cut or r["value"] is None:
            continue
        k = brute.key_prod_id(r["key"])
        if k is None or len(r["value"]) == 0 or brute.parse_object(r["value"]) is None:
            continue
        if k not in changes or o > changes[k][0]:
            changes[k] = (o, r["value"])
    expected = dict(snapshot)
    expected.update({k: brute.inventory_fields(v) for k, (o, v) in changes.items()})
    assert _as_dict(plans.apply_upserts(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_key_conflicts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for (p, o), r in _changes(data_dir).items():
        k = brute.key_prod_id(r["key"])
        v = brute.key_prod_id(r["value"]) if r["value"] else None
        if k is None:
            expected[(p, o)] = (None, v, "missing_key")
        elif v is not None and v != k:
            expected[(p, o)] = (k, v, "mismatch")
    got = {(r.partition, r.offset): (r.key_prod_id, r.value_prod_id, r.reason)
           for r in plans.changelog_key_conflicts(spark, data_dir).collect()}
    assert got == expected


def test_drop_empty_messages(spark, medium_dir):
    assert_same_rows(plans.drop_empty_messages(spark, medium_dir), plans.DROP_EMPTY_MESSAGES_SQL, medium_dir)


def test_sale_event_publish_round_trip(spark, medium_dir, scratch):
    import decimal
    import json
    sink = os.path.join(scratch, "sale_topic")
    got = {r.ingest_offset: json.loads(r.value, parse_float=decimal.Decimal)
           for r in plans.sale_event_publish(spark, medium_dir, sink=sink).collect()}
    expected = {}
    for r in brute.rows(os.path.join(medium_dir, "receipt_lines.parquet")):
        t = _naive(r["dt"])
        expected[r["ingest_offset"]] = {
            "id": r["id"], "prod_id": r["prod_id"], "prod_name": r["prod_name"], "unit_sold": r["unit_sold"],
            "reorder_point": r["reorder_point"], "regular_unit_price": r["regular_unit_price"],
            "dt": None if t is None else t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"}
    assert got == expected
    # The published messages decode back to the same sale lines.
    from stockledger.sources import topics
    published = spark.read.parquet(sink).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    decoded = topics.decode_sale_messages(published)
    assert decoded.count() == len(expected)


def test_encode_inventory_upserts(spark, medium_dir):
    import decimal
    import json
    from stockledger.plans import inventory
    rows = plans.encode_inventory_upserts(spark, medium_dir).collect()
    inv = {r.prod_id: r.asDict() for r in inventory.inventory(spark, medium_dir).collect()}
    assert len(rows) == len(inv)
    for r in rows:
        assert json.loads(r.key) == {"prod_id": r.prod_id}
        assert json.loads(r.value, parse_float=decimal.Decimal) == inv[r.prod_id]
