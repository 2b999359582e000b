"""Repair of chat turns: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of user and assistant.
Depth-first branch and bound looks for the cheapest edits. Its stack holds partial edits; a
branch ends where its cost and a lower bound of the turns ahead exceed the best whole repair, or
where an earlier branch came to the same place at no higher cost. What is left at the end is
proved best.

A task reads its conversations turn by turn and searches CHUNK turns at a time, once from each
state that the turns before may end in, so a long conversation needs no more memory than a
chunk and its own edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation that are searched together.
CHUNK = 64
#: Cost of each edit, and of a cut-off turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

_SPACE = " \t\n\v\f\r"
_FINE, _GONE, _CUT = range(3)  # no fault, must be deleted (blank or duplicate), cut off
#: What the kept turns end in: nothing yet, system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_INITIAL = {_USER: "u", _ASSISTANT: "a"}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_COUNTS = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
_SCHEMA = "conv_id long, " + "".join(f"{c} long, " for c in _COUNTS) + "audit string, repaired {}"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _next(state: int) -> int:
    """The state after the one turn of user or assistant that may follow."""
    return _ASSISTANT if state == _USER else _USER


def _bounds(turns: list[tuple[str, int]]) -> list[int]:
    """For each position, a cost that all turns from there on need at least.

    A faulty turn needs a deletion, one of an unknown role an edit, and of two neighbours with
    the same role one needs an edit or something between them.
    """
    bound, after = [0], ""
    for initial, fault in reversed(turns):
        if fault == _FINE:
            pair = initial == after or initial not in tuple("sua")
            bound.append(bound[-1] + pair)
            after = "" if pair else initial
        else:
            bound.append(bound[-1] + DELETE)
            after = after if fault == _GONE else ""
    return bound[::-1]


def search(turns: list[tuple[str, int]], state: int = _START, last: bool = True) -> dict[int, tuple[int, str]]:
    """Cheapest edits of turns (initial of the role, fault) that follow turns ending in `state`.

    Returns cost and audit, the edits' initials; of equal costs the first audit in ASCII order. With
    `last` they complete the conversation and have the key _START; else there is one for each
    state in which they can end.
    """
    bound, best = _bounds(turns), {}
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if seen.get((at, state), (cost + 1,)) <= (cost, audit):
            continue
        if len(best) == (1 if last else 4):
            most, least_audit = max(best.values())
            if (cost + bound[at], audit) > (most, least_audit[: len(audit)]):
                continue
        seen[at, state] = cost, audit
        follow = _next(state)
        options = [(INSERT, "I", at, follow)]
        if at < len(turns):
            initial, fault = turns[at]
            options.append((DELETE, "D", at + 1, state))
            if fault != _GONE:
                stay = TRUNCATED if fault == _CUT else 0
                if initial == _INITIAL[follow]:
                    options.append((stay + KEEP, "K", at + 1, follow))
                else:
                    options.append((stay + REROLE, "R", at + 1, follow))
                    if initial == "s" and state == _START:
                        options.append((stay + KEEP, "K", at + 1, _SYSTEM))
        elif not last or state in (_START, _ASSISTANT):
            end = _START if last else state
            best[end] = min(best.get(end, (cost, audit)), (cost, audit))
            continue
        options.sort(reverse=True)  # the cheapest comes off the stack first
        stack.extend((to, then, cost + more, audit + edit) for more, edit, to, then in options)
    return best


def _edited(turns: list[tuple[str, str]], audit: str, state: int) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits of an audit."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = _SYSTEM if edit == "K" and role[:1] == "s" else _next(state)
        out.append((role if edit == "K" else _ROLES[state], text))
    return out


def _repair(rows: Iterator[tuple], digest: bool) -> tuple:
    """Counts, audit and repaired turns of one conversation, given as rows of turn, role, text and `again`."""
    blank = duplicate = truncated = illegal = distinct = 0
    low = high = before = last = None
    ends = {_START: (0, "", hashlib.sha256() if digest else [])}
    turns: list[tuple[str, int]] = []
    texts: list[tuple[str, str]] = []

    def settle(final: bool) -> None:
        nonlocal ends
        found = {}
        for state, (cost, audit, done) in ends.items():
            for end, (more, edits) in search(turns, state, final).items():
                if end not in found or (cost + more, audit + edits) < found[end][:2]:
                    found[end] = cost + more, audit + edits, edits, state, done
        ends = {}
        for end, (cost, audit, edits, state, done) in found.items():
            new, done = _edited(texts, edits, state), done.copy()
            if digest:
                started = audit[: len(audit) - len(edits)].strip("D")
                done.update(("\n" * bool(started and new) + "\n".join(f"{role}:{text}" for role, text in new)).encode())
            else:
                done.extend(new)
            ends[end] = cost, audit, done
        turns.clear()
        texts.clear()

    for turn, role, text, again in rows:
        if len(turns) == CHUNK:
            settle(False)
        if turn is not None:
            distinct += turn != high
            low, high = turn if low is None else low, turn
        body = text.rstrip(_SPACE)
        if not body:
            blank, fault = blank + 1, _GONE
        elif again or (turn, role, text) == last:
            duplicate, fault = duplicate + 1, _GONE
        elif body[-1] not in ".!?":
            truncated, fault = truncated + 1, _CUT
        else:
            fault = _FINE
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before, last = role[:1], (turn, role, text)
        turns.append((role[:1], fault))
        texts.append((role, text))
    settle(True)
    cost, audit, done = ends[_START]
    gaps = 0 if low is None else high - low + 1 - distinct
    return (gaps, blank, duplicate, truncated, illegal, cost, audit,
            done.hexdigest() if digest else [{"role": r, "text": t} for r, t in done])


def _conversations(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    kinds = [pa.int64()] * (len(_COUNTS) + 1) + [pa.string(), pa.string() if digest else _TURNS]
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        found = conv_id, *_repair((row[1:] for row in own), digest)
        yield pa.record_batch([pa.array([x], t) for x, t in zip(found, kinds, strict=True)], ["conv_id", *_COUNTS, "audit", "repaired"])


def repair_turns(turns: DataFrame, digest: bool = False) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number
    (nulls first), then role and text; a null role or text is one space. A turn's first fault counts:
    blank (white space only), duplicate (role and text came before) or truncated (it does not end in
    `.`, `!` or `?`). Edits: K keeps a turn (0), R makes it the user's or assistant's (1), D deletes
    it (2; blank and duplicate turns must go), I inserts an empty one (5); a truncated turn that stays
    costs 5 more. Only the first letter of a role counts.

    One row per conversation: conv_id, gaps (missing numbers between the least and the greatest),
    blank, duplicate, truncated, illegal (neighbours that may not follow each other, before the repair),
    cost, audit (the edits' letters; of equal costs the first in ASCII order) and repaired, the
    turns as role and text, or with `digest` the SHA-256 of their `role:text` lines. Rows without a
    conv_id are one conversation.

    Turns that come again are found by a join of digests. Each conversation is read in one task, as its
    digest needs its turns in order, but that task holds only CHUNK of them at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    key = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256))
    keyed = rows.withColumn("place", place).withColumn("key", key)
    repeated = (keyed.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("final"))
                .filter("first < final").select("key", "first"))
    marked = keyed.join(repeated, "key", "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("again"))
    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(partial(_conversations, digest=digest), _SCHEMA.format("string" if digest else "array<struct<role: string, text: string>>")))
