"""Plain-Python restatements of message rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

DT_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,3})?$")
SALE = (("id", "string"), ("prod_id", "long"), ("prod_name", "string"), ("unit_sold", "int"),
        ("reorder_point", "int"), ("regular_unit_price", "number"))
DELIVERY = (("id", "string"), ("prod_id", "long"), ("unit_received", "int"))
INVENTORY = (("prod_name", "string"), ("regular_unit_price", "number"), ("reorder_point", "int"),
             ("total_sold", "long"), ("unit_left", "long"))


def rows(path):
    return pq.read_table(path).to_pylist()


def parse_object(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_float=decimal.Decimal)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_dt(text):
    m = DT_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or ".0")[1:].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None


def money(x):
    q = decimal.Decimal(x).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal("100000000") else None


def convert(x, kind):
    """Typed value, or the string 'BAD' when the JSON kind is wrong."""
    if x is None:
        return None
    if kind == "string":
        return x if isinstance(x, str) else "BAD"
    if kind in ("int", "long"):
        if isinstance(x, bool) or not isinstance(x, int):
            return "BAD"
        limit = 2 ** 31 if kind == "int" else 2 ** 63
        return x if -limit <= x < limit else "BAD"
    if isinstance(x, bool) or not isinstance(x, (int, decimal.Decimal, float)):
        return "BAD"
    m = money(x)
    return "BAD" if m is None else m


def decode(raw, fields):
    """(reason, typed dict) for one message value."""
    obj = parse_object(raw)
    if obj is None:
        return "invalid_json", None
    out = {}
    for name, kind in fields:
        v = convert(obj.get(name), kind)
        if v == "BAD":
            return "invalid_type", None
        out[name] = v
    t = obj.get("dt")
    if t is not None:
        if not isinstance(t, str) or parse_dt(t) is None:
            return "invalid_dt", None
        out["dt"] = parse_dt(t)
    else:
        out["dt"] = None
    return None, out


def key_prod_id(raw):
    obj = parse_object(raw)
    if obj is None:
        return None
    v = obj.get("prod_id")
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def inventory_fields(raw):
    obj = parse_object(raw)
    out = {}
    for name, kind in INVENTORY:
        v = convert(obj.get(name), kind)
        out[name] = None if v == "BAD" else v
    return out
