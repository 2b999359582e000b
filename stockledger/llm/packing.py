"""Packing of tokenised documents into windows of equal length by multiway differencing.

Long documents fill whole windows; what is left of each document becomes items for windows that
several documents share. The Karmarkar-Karp method starts with one partial partition per
item and keeps merging the two partitions with the largest imbalance, the fullest window of one with
the emptiest of the other, so imbalances cancel. If a window still exceeds its capacity, the
partition is made anew with one window more.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.pretokens import Remembered, pretokens, special_tokens
from stockledger.llm.textarrays import slices
from stockledger.llm.tokencounts import Merges

#: Windows that one differencing balances; a task holds the items of so many.
WINDOWS = 48
#: The longest item, as a share of a window: shorter ones balance better, longer ones keep more context.
SHARE = 2

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Positions of `sizes` in `windows` lists with sums as equal as multiway differencing makes them."""
    heap = []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, k, sums, [[] for _ in range(windows - 1)] + [[k]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, members = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        sums = sums + others[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        members = [members[i] + more[-1 - i] for i in order.tolist()]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), k, sums, members))
    return heap[0][3] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of `sizes` (each at most `capacity`) in the fewest windows that differencing fits them into."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = differencing(sizes, windows)
        if all(sum(sizes[k] for k in window) <= capacity for window in packed):
            return packed
        windows += 1


@lru_cache(2)
def _encoder(path: str) -> tuple[Remembered, tuple[str, ...]]:
    """For each pre-token, its ids as little-endian 32-bit numbers."""
    merges, specials = Merges(path), special_tokens(path)

    def encode(words: list[str]) -> list[bytes]:
        ids, count = merges.encode(words)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(count)).tolist()
        return [struct.pack("<I", specials[w]) if w in specials else data[a:b]
                for w, a, b in zip(words, [0, *ends], ends, strict=False)]

    return Remembered(encode), tuple(specials)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, window: int, end: int) -> Iterator[pa.RecordBatch]:
    encode, specials = _encoder(path)
    sequence = TaskContext.get().partitionId() << 33
    items: list[tuple] = []  # doc_id, start, length, checksum, tokens of the document
    held, out = 0, []

    def shared() -> None:
        nonlocal sequence, held
        for members in pack([item[2] for item in items], window):
            offset = 0
            for k in members:
                out.append((*items[k], sequence, offset))
                offset += items[k][2]
            sequence += 1
        items.clear()
        held = 0

    def table() -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
        out.clear()
        return pa.record_batch(columns, [c.split()[0] for c in _PIECES.split(", ")])

    for batch in batches:
        for part in slices(batch, "text"):
            found = pretokens(part.column("text"), specials)
            coded = np.array([*encode(found.distinct), b""], object)
            for doc, a, b in zip(part.column("doc_id").to_pylist(), found.before[:-1], found.before[1:], strict=True):
                ids = b"".join([*coded[found.which[a:b]].tolist(), struct.pack("<I", end)])
                total, start = len(ids) // 4, 0
                while start < total:
                    rest = total - start
                    size = window if rest >= window else -(-rest // -(-rest * SHARE // window))
                    piece = (doc, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), total)
                    start += size
                    if size == window:
                        out.append((*piece, sequence, 0))
                        sequence += 1
                        continue
                    items.append(piece)
                    held += size
                    if held > (WINDOWS - 1) * window:
                        shared()
            if out:
                yield table()
    shared()
    if out:
        yield table()


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, end: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most `window` tokens with little padding.

    A document is its text's tokens under the BPE vocabulary file at `vocabulary` (the same path
    on all executors) and then the id `end`; a null or empty text is that id alone. One row per
    piece: doc_id, start (the document's tokens before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset there. Every token lies in
    one piece, and pieces follow each other without a gap in their sequence.

    Each task packs its own partition, so nothing is shuffled and only its last sequences are
    less full. Rows that share an id are packed each for itself; other columns are ignored.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(partial(_pieces, path=vocabulary, window=window, end=end), _PIECES)
