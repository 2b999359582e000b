"""Plan shape checks: pushdown, pruning, no Python in the hot path, bounded windows."""

import re

import pytest

from stockledger.plans import history, inventory, messages, quality


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [(inventory, "current_inventory"), (inventory, "inventory"), (inventory, "catalog_ledger"),
         (inventory, "receipt_totals"), (inventory, "sliding_sales_windows"), (quality, "repeated_receipt_lines"),
         (quality, "catalog_drift"), (history, "running_stock"), (history, "stockout_intervals"),
         (history, "end_of_day_stock"), (messages, "decode_sale_messages"), (messages, "read_upsert_table")]


@pytest.mark.parametrize("module,name", BATCH)
def test_no_python_evaluation(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_time_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(inventory.inventory_as_of(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(dt,", text)


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(inventory.inventory(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("ingest_ts" not in s for s in schemas)
    assert all("description" not in s for s in schemas)


@pytest.mark.parametrize("module,name", [(history, "running_stock"), (history, "reorder_alerts"),
                                         (inventory, "daily_top_sellers"), (quality, "dedupe_receipt_lines")])
def test_event_windows_are_partitioned(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), "a window over event rows must be partitioned"
