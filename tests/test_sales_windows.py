"""Sliding windows over sale lines against counting by hand."""

import re
from datetime import datetime, timedelta, timezone

from stockledger.operators.reports import sliding_sales_windows

START = datetime(2026, 1, 5, tzinfo=timezone.utc)
# Minutes after the start, receipt and units of made-up sale lines.
LINES = [(0, "a", 1), (14, "a", 2), (15, "a", 3), (70, "a", 4), (29, "b", 5), (30, "b", None), (31, None, 6), (31, None, 7), (200, "c", -1)]


def _sales(spark):
    rows = [(receipt, units, START + timedelta(minutes=at), k) for k, (at, receipt, units) in enumerate(LINES)]
    return spark.createDataFrame([*rows, rows[1], rows[6], ("d", 9, None, 99)], "id string, unit_sold int, dt timestamp, ingest_offset long")


def _by_hand(length):
    out = {}
    for slot in range(-20, 20):
        inside = [line for line in LINES if slot * 15 <= line[0] < slot * 15 + length]
        if inside:
            units = [u for _, _, u in inside if u is not None]
            out[slot * 15] = (len({r for _, r, _ in inside if r}), len(inside), sum(units) if units else None)
    return out


def _found(windows):
    rows = windows.selectExpr(f"(unix_seconds(window_start) - {int(START.timestamp())}) div 60 AS at", "receipts", "lines", "units").collect()
    return {r["at"]: (r.receipts, r.lines, r.units) for r in rows}


def test_windows_count_receipts_lines_and_units(spark):
    assert _found(sliding_sales_windows(_sales(spark))) == _by_hand(60)


def test_length_need_not_be_a_multiple_of_the_slide(spark):
    assert _found(sliding_sales_windows(_sales(spark), "50 minutes")) == _by_hand(50)


def test_lines_are_not_shuffled_once_per_window(spark):
    windows = sliding_sales_windows(_sales(spark))
    windows.collect()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", windows._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("id#" in k and "window#" in k for k in keys)
