"""Words and shingles of whole Arrow text columns, as numpy arrays.

A column's texts lie end to end in one UTF-8 buffer, so a handful of numpy passes finds and
hashes the words of thousands of documents at once. Batches are cut into slices of bounded text
first, which bounds the memory of a task by SLICE_BYTES, or by its longest single text.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one numpy pass handles.
SLICE_BYTES = 2 << 20

#: ASCII capitals in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words that white space alone separates.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes between words of ASCII letters, digits and any non-ASCII characters (after LOWER).
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> _SHIFT)
    x *= _B
    x ^= x >> _SHIFT
    x *= _B
    x ^= x >> _SHIFT
    return x


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most `limit` bytes; a longer text comes alone."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def give_back() -> None:
    """Return freed memory to the system at the end of a task, as its Python worker lives on for other stages.

    Arrow and the C library, which numpy's arrays come from, both keep what was freed for later use.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each starts (one more entry: the end). Null: empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words precede each document (one more: all).

    `separators` flags the bytes that part words; a document's end parts them too.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lanes = np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    length = ends - starts
    out = mix((lanes[starts] & _LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _A)
    for lane in range(8, 128, 8):
        longer = np.flatnonzero(length > lane)
        if not len(longer):
            return out
        part = lanes[starts[longer] + lane] & _LOW_BYTES[np.minimum(length[longer] - lane, 8)]
        out[longer] = mix(out[longer] * _A + part)
    for i in np.flatnonzero(length > 128):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the first `size` (at most 8) bytes of each span; shorter spans: of all."""
    lanes = np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    return mix((lanes[starts] & _LOW_BYTES[np.minimum(ends - starts, size)]) ^ np.uint64(size << 56))


def shingles(word: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and how many precede each document (one more: all).

    A document of fewer words has its whole sequence as one shingle, one without words none.
    """
    count = np.diff(before)
    has = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(has)])
    at = np.arange(first[-1]) + np.repeat(before[:-1] - first[:-1], has)
    long = np.repeat(np.minimum(count, width), has)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        if len(whole := np.flatnonzero(long > k)) == len(at):
            out = mix(out * _A + word[at + k])
        else:
            out[whole] = mix(out[whole] * _A + word[at[whole] + k])
    return out, first


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set of word shingles: distinct hashes in rising order.

    ASCII capitals count as small letters; words are what ASCII white space separates.
    """
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, bounds, WHITE_SPACE)
    found, first = shingles(hashes(data, starts, ends), before, width)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        one = np.sort(found[a:b])
        out.append(one[np.concatenate([[True], one[1:] != one[:-1]])] if b - a > 1 else one)
    return out
