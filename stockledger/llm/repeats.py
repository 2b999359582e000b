"""Removal of passages that repeat across documents, byte for byte.

A passage is removed where each of its strings of `length` bytes also starts in a document with a smaller id.
All equal strings of that length contain the same anchor: the 24 bytes with the smallest hash among
theirs. So the corpus is searched in two steps, each dealt out by anchor:

1. anchors that only one document has are dropped, most of the corpus with them;
2. the text around each anchor that is left (as far as the strings reach that it stands for) meets
   the text around its other places, and a Burrows-Wheeler transform of the different ones finds the
   strings they share.

The transform's suffixes fall into runs with a common prefix. Starting from the first letters,
each round extends all strings by one letter to the left, which yields the borders between
suffixes that share one letter, two letters and so on; it stops at `length`, and runs without a
border share at least that much. Copies within a slice of documents are settled there, so a
passage that very many documents share travels once per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from stockledger.llm.textarrays import hashes, mix, slices, utf8

#: Bytes of an anchor.
ANCHOR = 24
#: Text bytes whose anchors meet in one task, about.
SHARE = 8 << 20
_SLICE = 4 << 20
_PART = 2 << 20  # text around anchors that one transform orders
_STRETCH = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = zstandard.compress(b"")
_BIG = np.iinfo(np.int64).max


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of `length` bytes within documents, in runs of strings with the same one.

    Returns each run's anchor (its hash), its document's position, and its first and last string's start.
    """
    count = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if count < 1:
        return none.view(np.uint64), none, none, none
    at = np.empty(count, np.int64)
    for begin in range(0, count, _STRETCH):  # in stretches that stay in the processor's cache
        stretch = data[begin : begin + _STRETCH + length - 1]
        found = _anchor_hashes(stretch)
        least = (found >> np.uint64(32) << np.uint64(32)) | np.arange(len(found), dtype=np.uint64)
        size, wide = 1, length - ANCHOR + 1
        while 2 * size <= wide:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(least) + size - wide], least[wide - size :])
        at[begin : begin + len(least)] = (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + begin

    ends = bounds[1:] - length + 1  # a document's strings start before here
    some = ends > bounds[:-1]
    inside = np.zeros(count + 2, np.int8)
    np.add.at(inside, bounds[:-1][some] + 1, 1)
    np.add.at(inside, ends[some] + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8).astype(bool)
    inside = np.append(inside, False)
    edge = np.ones(count + 1, bool)
    np.not_equal(at[1:], at[:-1], out=edge[1:-1])
    edge[bounds[:-1][some]] = True
    first = np.flatnonzero(inside[1:-2] & (edge[:-1] | ~inside[:-3]))
    last = np.flatnonzero(inside[1:-2] & (edge[1:] | ~inside[2:-1]))
    doc = np.searchsorted(bounds, first, "right") - 1
    return _anchor_hashes(data, at[first]), doc, first, last


def _anchor_hashes(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ANCHOR bytes from each place (or from those in `at`)."""
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    size = len(data) - ANCHOR + 1
    parts = [lanes[k : k + size] if at is None else lanes[at + k] for k in range(0, ANCHOR, 8)]
    out = parts[0] * _ODD
    for part in parts[1:]:
        out = ((out ^ (out >> np.uint64(29))) + part) * _ODD
    return out ^ (out >> np.uint64(32))


def shared_prefixes(texts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of some strings in order, and where runs start that share their first `length` bytes.

    `texts` holds the strings end to end, `ends` where each ends. A suffix ends with its string.
    """
    stops = ends + np.arange(len(ends))  # a mark behind each string, unlike all letters and other marks
    letter = np.zeros(len(texts) + len(ends), np.uint16)
    letter[np.delete(np.arange(len(letter)), stops)] = texts.astype(np.uint16) + 1
    marked = np.zeros(len(letter), bool)
    padded = np.concatenate([letter, np.zeros(7, np.uint16)])
    key = np.zeros(len(letter), np.int64)
    for k in range(7):
        key = key << 9 | padded[k : k + len(key)]
        marked |= padded[k : k + len(key)] == 0
    step = 7
    while True:  # order by 7, 14, 28 ... letters
        order = np.argsort(key)
        sorted_key = key[order]
        new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        if step == 7:
            new |= marked[order]
        if step >= length or new.all():
            break
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(new)
        key = rank << 32
        key[:-step] |= rank[step:]
        step *= 2

    before = letter[order - 1]  # the transform
    extended = np.argsort(before, kind="stable")  # place k's suffix is that at extended[k], one letter longer
    border = np.ones(len(order) + 1, bool)
    border[1:-1] = before[extended[1:]] != before[extended[:-1]]
    border[: len(ends) + 1] = True
    open_ = np.flatnonzero(~border)
    low, high = extended[open_ - 1], extended[open_]
    for _ in range(length - 1):
        passed = np.cumsum(border, dtype=np.int32)
        same = passed[high] == passed[low]
        if same.all():
            break
        border[open_[~same]] = True
        open_, low, high = open_[same], low[same], high[same]
    return order - np.searchsorted(stops, order), (letter[order] == 0) | border[:-1]


def _dealt(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, with the compressed bytes of its entries of each column."""
    order = np.argsort(bucket, kind="stable")
    distinct, starts = np.unique(bucket[order], return_index=True)
    parts = {n: np.split(c[order], starts[1:]) for n, c in columns.items()}
    return pa.record_batch({"bucket": distinct.astype(np.int32),
                            **{n: pa.array([zstandard.compress(x.tobytes(), 1) for x in p] if len(distinct) else [], pa.binary()) for n, p in parts.items()}})


def _gathered(batches: Iterator[pa.RecordBatch], **kinds: type) -> list[np.ndarray]:
    """The entries of each column of all rows that a task has."""
    parts = {n: [] for n in kinds}
    for batch in batches:
        for n in kinds:
            parts[n] += map(zstandard.decompress, batch.column(n).to_pylist())
    return [np.frombuffer(b"".join(parts[n]), kind) for n, kind in kinds.items()]


def _anchored(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            anchor, doc, _, _ = anchors(*utf8(part.column("text")), length)
            ids = np.asarray(part.column("id"))[doc]
            yield _dealt((mix(anchor) >> np.uint64(32)) % np.uint64(buckets), {"anchor": _short(anchor), "doc": ids})


def _short(anchor: np.ndarray) -> np.ndarray:
    """Half of the anchors' hashes, enough within one bucket or document: chance matches only add candidates."""
    return anchor.astype(np.uint32)


def _lists(doc: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per document, with lists of its entries."""
    order = np.argsort(doc, kind="stable")
    distinct, starts = np.unique(doc[order], return_index=True)
    ends = pa.array(np.append(starts, len(doc)).astype(np.int32))
    return pa.record_batch({"id": distinct, **{n: pa.ListArray.from_arrays(ends, pa.array(c[order]))
                                               for n, c in columns.items()}})


def _to_documents(doc: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Entries on their way to their documents: one row per share of the documents, however many those are."""
    order = np.argsort(doc, kind="stable")  # equal ids side by side compress well
    doc = doc[order]
    return _dealt((mix(doc.astype(np.uint64)) >> np.uint64(32)) % np.uint64(buckets),
                  {"doc": doc, **{n: c[order] for n, c in columns.items()}})


def _by_document(batches: Iterator[pa.RecordBatch], **kinds: type) -> Iterator[pa.RecordBatch]:
    """One row per document, with lists of the entries that tasks sent it."""
    doc, *columns = _gathered(batches, doc=np.int64, **kinds)
    if len(doc):
        yield _lists(doc, **dict(zip(kinds, columns, strict=True)))


def _recurring(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors that several documents have, for each of these."""
    anchor, doc = _gathered(batches, anchor=np.uint32, doc=np.int64)
    order = np.argsort(anchor, kind="stable")
    anchor, doc = anchor[order], doc[order]
    if len(anchor):
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        keep = np.repeat(several, np.diff(np.append(starts, len(doc))))
        yield _to_documents(doc[keep], buckets, anchors=anchor[keep].view(np.int32))


def _around(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Texts around recurring anchors, dealt by anchor; in a slice, only the first document's of equal ones.

    The others' are already known to repeat: they go out as strings' starts, under bucket -1.
    """
    for batch in batches:
        for part in slices(batch.filter(batch.column("anchors").is_valid()), "text", _SLICE):
            data, bounds = utf8(part.column("text"))
            anchor, doc, first, last = anchors(data, bounds, length)
            known = part.column("anchors")
            many = np.diff(np.asarray(known.offsets))
            wanted = np.sort(mix(np.asarray(known.flatten()).view(np.uint32).astype(np.uint64)) + np.repeat(np.arange(len(many)), many).astype(np.uint64))
            own = mix(_short(anchor).astype(np.uint64)) + doc.astype(np.uint64)
            keep = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
            anchor, doc, first, last = anchor[keep], doc[keep], first[keep], last[keep]
            ids, marks = np.asarray(part.column("id"))[doc], np.asarray(part.column("mark"))[doc]
            text = hashes(data, first, last + length) ^ mix(anchor)
            order = np.lexsort((ids, text))
            leader = np.concatenate([[True], text[order[1:]] != text[order[:-1]]])
            source = ids[order][np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))] if len(order) else ids
            settled = np.zeros(len(order), bool)
            settled[order] = source < ids[order] if len(order) else False
            begin = first - bounds[doc]
            wide = np.where(settled, 0, last - first + length)
            total = np.cumsum(wide)
            at = np.repeat(first - total + wide, wide) + np.arange(total[-1] if len(total) else 0)
            bucket = np.where(settled, -1, (anchor % np.uint64(buckets)).astype(np.int64))
            out = _dealt(bucket, {"anchor": anchor, "doc": ids, "mark": marks, "first": begin.astype(np.uint32),
                                  "count": (last - first + 1).astype(np.uint16)})
            around = _dealt(np.repeat(bucket, wide), {"text": data[at]})
            texts = dict(zip(around.column("bucket").to_pylist(), around.column("text").to_pylist(), strict=True))
            yield out.append_column("text", pa.array([texts.get(b, _EMPTY) for b in out.column("bucket").to_pylist()], pa.binary()))


def _sources(anchor: np.ndarray, doc: np.ndarray, count: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each string of the texts around anchors, the smallest document that it starts in."""
    wide = count + length - 1
    ends = np.cumsum(wide)
    which, distinct = pd.factorize(hashes(text, ends - wide, ends) ^ mix(anchor))
    first = np.zeros(len(distinct), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    least = np.full(len(distinct), _BIG)
    np.minimum.at(least, which, doc)
    starts = np.concatenate([[0], np.cumsum(count[first])])
    source = np.repeat(least, count[first])
    _, group, size = np.unique(anchor[first], return_inverse=True, return_counts=True)
    some = np.flatnonzero(size[group] > 1)  # others have no different text to share a string with
    if len(some):
        each = wide[first[some]]
        own = np.cumsum(each)
        at = np.repeat((ends - wide)[first[some]] - own + each, each) + np.arange(own[-1])
        suffix, border = shared_prefixes(text[at], own, length)
        owner = np.minimum(np.searchsorted(own, suffix, "right"), len(some) - 1)
        place = suffix - (own - each)[owner]
        whole = place <= each[owner] - length
        value = np.where(whole, least[some][owner], _BIG)
        runs = np.flatnonzero(border)
        found = np.repeat(np.minimum.reduceat(value, runs), np.diff(np.append(runs, len(value))))
        source[(starts[some][owner] + place)[whole]] = found[whole]
    back = np.repeat(starts[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return source[back]


def _repeated(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of starts of strings that a document with a smaller id has too."""
    held = []
    for batch in batches:
        settled = np.asarray(batch.column("bucket")) < 0
        held.append(batch.filter(pa.array(~settled)))
        if settled.any():
            yield _runs(*_gathered(iter([batch.filter(pa.array(settled))]), doc=np.int64, mark=np.int64, first=np.uint32, count=np.uint16),
                        buckets)
    anchor, doc, mark, first, count, text = _gathered(
        iter(held), anchor=np.uint64, doc=np.int64, mark=np.int64, first=np.uint32, count=np.uint16, text=np.uint8)
    if len(anchor):
        count = count.astype(np.int64)
        wide = count + length - 1
        begin = np.cumsum(wide) - wide
        found = []
        for own in _parts(anchor, wide):
            at = np.repeat(begin[own] - np.cumsum(wide[own]) + wide[own], wide[own]) + np.arange(wide[own].sum())
            found.append(_repeats(anchor[own], doc[own], mark[own], first[own], count[own], text[at], length))
        yield _runs(*map(np.concatenate, zip(*found, strict=True)), buckets)


def _parts(anchor: np.ndarray, wide: np.ndarray) -> list[np.ndarray]:
    """Positions of entries in parts of about _PART bytes of text; those of one anchor stay together."""
    order = np.argsort(anchor, kind="stable")
    anchor, wide = anchor[order], wide[order]
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    before = np.maximum.accumulate(np.where(new, np.cumsum(wide) - wide, 0))
    return np.split(order, np.flatnonzero(np.diff(before // _PART)) + 1)


def _repeats(anchor: np.ndarray, doc: np.ndarray, mark: np.ndarray, first: np.ndarray, count: np.ndarray,
             text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts of repeated strings: document, mark, first start and their number."""
    gone = _sources(anchor, doc, count, text, length) < np.repeat(doc, count)
    owner = np.repeat(np.arange(len(count)), count)
    edge = np.concatenate([[True], owner[1:] != owner[:-1]]) | np.concatenate([[True], gone[1:] != gone[:-1]])
    starts = np.flatnonzero(edge)
    size = np.diff(np.append(starts, len(gone)))
    starts, size = starts[gone[starts]], size[gone[starts]]
    at, before = owner[starts], np.cumsum(count) - count
    return doc[at], mark[at], first[at] + starts - before[at], size


def _runs(doc: np.ndarray, mark: np.ndarray, first: np.ndarray, count: np.ndarray, buckets: int) -> pa.RecordBatch:
    return _to_documents(doc, buckets, marks=mark, firsts=first.astype(np.int64), counts=count.astype(np.int64))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, mark, found in zip(*(batch.column(n) for n in ("text", "mark", "found")), strict=True):
            data = text.as_buffer() if text.is_valid else b""
            gone = np.zeros(len(data) + 1, np.int32)
            if found.is_valid:
                marks, first, count = (np.asarray(found[n].values) for n in ("marks", "firsts", "counts"))
                own = marks == mark.as_py()
                first, count = first[own], count[own]
                np.add.at(gone, first, 1)
                np.add.at(gone, first + count + length - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else bytes(data)
            rows.append((len(gone), int(gone.sum()), int(np.count_nonzero(np.diff(np.concatenate([[0], gone]).astype(np.int8)) == 1)), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.record_batch([batch.column("row"), batch.column("text"), *map(pa.array, columns, [pa.int64()] * 3 + [pa.large_binary()])],
                              ["row", "text", "n_bytes", "n_removed", "n_spans", "kept"])


def _digested(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches, length):
        digests = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("kept")]
        yield batch.drop_columns(["text", "kept"]).append_column("kept_sha256", pa.array(digests, pa.string()))


def remove_repeats(docs: DataFrame, length: int = 50, digest: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with what is left of each text without repeated passages.

    Texts count as UTF-8 bytes. A byte goes when a string of `length` (at least 32) bytes covers it
    that also starts in a document with a smaller id; strings are judged on the texts as given. Adds
    n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes, which may cut a
    character), or with `digest` kept_sha256 in its place; columns of those names are replaced.

    Null texts count as empty. Rows with equal ids do not cut each other. Rows without an id keep
    their text and cut no other.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256" if digest else "kept"]
    columns = [c for c in docs.columns if c.lower() not in added]
    own = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.encode(F.col(f"`{text_column}`"), "UTF-8").alias("text"),
                      F.struct(F.lit(None).cast("int").alias(" "), *[F.col(f"`{c}`") for c in columns if c != text_column]).alias("row"))
    texts = own.filter(f"id is not null and octet_length(text) >= {length}").select("id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-total // SHARE) or 1

    dealt = texts.mapInArrow(partial(_anchored, length=length, buckets=buckets),
                                                  "bucket int, anchor binary, doc binary")
    known = (dealt.repartition(buckets, "bucket")
             .mapInArrow(partial(_recurring, buckets=buckets), "bucket int, doc binary, anchors binary")
             .repartition(buckets, "bucket").mapInArrow(partial(_by_document, anchors=np.int32), "id long, anchors array<int>"))
    # Both joins of the texts take the same columns and keep all rows, so that Spark moves the texts once for the two.
    around = own.join(known, "id", "left").select("id", "text", "row", F.xxhash64("text").alias("mark"), "anchors").mapInArrow(
        partial(_around, length=length, buckets=buckets),
        "bucket int, anchor binary, doc binary, mark binary, first binary, count binary, text binary")
    spread = F.when(F.col("bucket") < 0, -1 - F.pmod(F.xxhash64("doc"), F.lit(buckets))).otherwise(F.col("bucket"))
    found = (around.repartition(buckets, spread).mapInArrow(
        partial(_repeated, length=length, buckets=buckets), "bucket int, doc binary, marks binary, firsts binary, counts binary")
        .repartition(buckets, "bucket").mapInArrow(
            partial(_by_document, marks=np.int64, firsts=np.int64, counts=np.int64),
            "id long, marks array<long>, firsts array<long>, counts array<long>")
        .select("id", F.struct("marks", "firsts", "counts").alias("found")))

    whole = own.join(found, "id", "left").select("id", "row", "text", F.xxhash64("text").alias("mark"), "found")
    schema = own.select("row", "text").schema if not digest else own.select("row").schema
    schema = schema.add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())
    schema = schema.add(added[-1], StringType() if digest else BinaryType())
    return whole.mapInArrow(partial(_digested if digest else _cut, length=length), schema).select(
        *[F.col("text").cast("string").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in columns if c != text_column or not digest], *added)
