"""Token counts of whole texts by rank-synchronous merging of arrays.

All distinct pre-tokens of a slice of texts lie end to end in one array of symbols. In each
round every pre-token applies its own lowest-ranked pair, all of them at once, until no pair is
in the vocabulary's merge list; the symbols that are left are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.pretokens import Remembered, pretokens, special_tokens
from stockledger.llm.textarrays import slices, utf8

_NONE = np.int64(2**62)


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in own else next(other)) for b in range(256)]


class Merges:
    """The merge list of a BPE vocabulary file with word ends, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_letters()])
        self.final = np.array([ids[c + end] for c in byte_letters()])
        pairs = np.array([(ids[a] << 32 | ids[b], rank << 32 | ids[a + b]) for rank, (a, b) in enumerate(model["merges"])])
        self.pairs, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (high half) and merged symbol (low half) of pairs; _NONE where there is no merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words end to end, and how many each has. Empty words have none."""
        data, bounds = utf8(pa.array(words, pa.string()))
        symbol, owner = self.inner[data], np.repeat(np.arange(len(words)), np.diff(bounds))
        last = bounds[1:][np.diff(bounds) > 0] - 1
        symbol[last] = self.final[data[last]]
        out, count = [], np.zeros(len(words), np.int64)
        pair = np.full(len(symbol), _NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pair[inside] = self.find(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            size = np.diff(np.append(starts, len(symbol)))
            least = np.minimum.reduceat(pair, starts)
            done = least == _NONE
            if done.any():
                ready = np.repeat(done, size)
                count[owner[starts[done]]] = size[done]
                out.append((owner[ready], symbol[ready]))
                symbol, owner, pair = symbol[~ready], owner[~ready], pair[~ready]
                least, size = least[~done], size[~done]
                if not len(symbol):
                    break
            at = np.flatnonzero(pair == np.repeat(least, size))
            if len(at) > 1 and (at[1:] == at[:-1] + 1).any():  # of overlapping pairs every other one merges
                run = np.maximum.accumulate(np.where(np.concatenate([[True], at[1:] != at[:-1] + 1]), np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbol[at] = pair[at] & 0xFFFFFFFF
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            symbol, owner = symbol[stay], owner[stay]
            pair, at = pair[stay], place[at]
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            pair[near] = _NONE
            near = near[near + 1 < len(symbol)]
            near = near[owner[near] == owner[near + 1]]
            pair[near] = self.find(symbol[near], symbol[near + 1])
        if not out:
            return np.zeros(0, np.int64), count
        owner, symbol = (np.concatenate(x) for x in zip(*out, strict=True))
        return symbol[np.argsort(owner, kind="stable")], count


@lru_cache(2)
def _counter(path: str) -> tuple[Remembered, tuple[str, ...]]:
    merges, specials = Merges(path), tuple(special_tokens(path))
    return Remembered(lambda words: [
        1 if w in specials else n for w, n in zip(words, merges.encode(words)[1].tolist(), strict=True)]), specials


def _counts(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter, specials = _counter(path)
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text")
            found = pretokens(texts, specials)
            count = np.array(counter(found.distinct), np.int64)
            tokens = np.diff(np.concatenate([[0], np.cumsum(count[found.which])])[found.before])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": np.diff(utf8(texts)[1]),
                                   "n_tokens": tokens, "over_limit": tokens > limit})


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text under a BPE vocabulary file with word ends (`vocabulary`: its path).

    Returns (doc_id, n_bytes, n_tokens, over_limit), one row for each row of `docs`: the text's
    UTF-8 bytes, its tokens without added ones, and whether they exceed `limit`. A special
    string inside a text is one token. Null texts count as empty, with 0 tokens; ids may be null
    or repeat; other columns are ignored. The file must lie at the same path on all executors.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(partial(_counts, path=vocabulary, limit=limit),
                              "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
