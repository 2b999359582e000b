"""Streams of raw topic messages against the batch results of the decoded ones."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from stockledger import schemas
from stockledger.sources.tables import read_table
from stockledger.sources.topics import quarantined
from stockledger.streaming import topics
from stockledger.streaming.updates import AVAILABLE_NOW, await_all, read_log
from tests import brute


def _expected(data_dir):
    """The inventory by a plain pass over all messages."""
    seen, sales, received = set(), defaultdict(list), defaultdict(list)
    for m in brute.rows(os.path.join(data_dir, "topic_messages.parquet")):
        place = m["topic"], m["partition"], m["offset"]
        if not m["value"] or place in seen:
            continue
        seen.add(place)
        sale = m["topic"] == "sale_transaction"
        reason, event = brute.decode(m["value"], brute.SALE if sale else brute.DELIVERY)
        if not reason and event["prod_id"] is not None:
            (sales if sale else received)[event["prod_id"]].append((event, m["offset"], m["partition"]))

    def total(rows, name):
        units = [e[name] for e, *_ in rows if e[name] is not None]
        return sum(units) if units else None

    out = set()
    for prod_id in sales.keys() & received.keys():
        last, *_ = max(sales[prod_id], key=lambda r: (r[0]["dt"] is not None, r[0]["dt"] or dt.datetime.min, r[1], r[2]))
        sold, got = total(sales[prod_id], "unit_sold"), total(received[prod_id], "unit_received")
        out.add((prod_id, last["prod_name"], last["regular_unit_price"], last["reorder_point"], sold,
                 None if None in (sold, got) else got - sold))
    return out


def test_a_follower_reads_later_records_once(spark, scratch):
    """Made-up changelog records: a consumer joins after the first ones, stops, and comes back."""
    def land(name, *rows):
        records = [(p, o, dt.datetime(2026, 3, 1), None, None if v is None else v.encode()) for p, o, v in rows]
        spark.createDataFrame(records, schemas.CHANGELOG).coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def follow():
        changes = topics.tail_changelog(spark, f"{scratch}/in", f"{scratch}/ckpt", max_files=1)
        await_all([topics.start_tail(changes, f"{scratch}/out", f"{scratch}/ckpt", AVAILABLE_NOW)])
        return [tuple(r)[:5] for r in read_log(spark, f"{scratch}/out").drop("batch_id").orderBy("partition", "offset").collect()]

    land("a", (0, 1, '{"prod_id": 1}'), (1, 7, '{"prod_id": 2}'))
    assert follow() == []
    land("b", (0, 2, '{"prod_id": 1, "prod_name": " T\\u00e9 "}'), (0, 1, '{"prod_id": 1}'), (1, 8, None), (1, 9, "no json"))
    assert follow() == [(0, 2, 1, " Té ", None)]
    land("c", (0, 2, '{"prod_id": 1, "prod_name": " T\\u00e9 "}'), (0, 3, '{"prod_id": null}'), (2, 0, '{"prod_id": 5, "reorder_point": 4}'))
    assert follow() == [(0, 2, 1, " Té ", None), (0, 3, None, None, None), (2, 0, 5, None, None)]
