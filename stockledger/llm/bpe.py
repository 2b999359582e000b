"""BPE encoding and decoding of whole texts with prefixes shared in a trie.

Byte-pair encoding has a useful property: the last token of a prefix's encoding, together with
the encoding of what precedes that token, is the prefix's whole encoding. And exactly one
vocabulary entry that ends a prefix can follow its predecessor's last token without a merge
across the two. So a depth-first walk over the trie of all distinct pre-tokens gives every
node its last token from its ancestors' ones, once for all pre-tokens below it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.pretokens import Remembered, pretokens, special_tokens
from stockledger.llm.textarrays import slices
from stockledger.llm.tokencounts import byte_letters

#: Pairs of tokens whose fit is remembered.
_PAIRS = 1 << 19


class TrieEncoder:
    """Encoder of pre-tokens for a BPE vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        self.letters = dict(enumerate(byte_letters()))
        self.fits: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Plain byte-pair encoding of a short text in byte letters, which may hold a word's end."""
        parts = list(text.removesuffix(self.end))
        if text.endswith(self.end):
            parts[-1] += self.end
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, before: str, token: str) -> bool:
        """Whether `token` can follow the token `before` (empty: can start a pre-token)."""
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) >= _PAIRS:
                self.fits.clear()
            known = self.fits[before, token] = self._merged(before + token) == [t for t in (before, token) if t]
        return known

    def _last(self, word: str, size: int, path: list[str], end: str = "") -> str:
        """The last token of the word's first `size` letters; path: those of the shorter prefixes."""
        for start in range(size - 1, max(-1, size - 1 - self.longest), -1):
            token = word[start:size] + end
            if token in self.ids and self._fit(path[start], token):
                return token
        raise ValueError(f"the vocabulary cannot encode {word!r}")

    def encode(self, words: list[str]) -> list[list[str]]:
        """The tokens of each word (not empty), in the order of `words`.

        Sorted words are the trie's leaves in depth-first order; `path` holds the last token at
        each node from the root down to the present word, and words keep what they share.
        """
        spelled = ["".join(map(self.letters.__getitem__, w.encode("utf-8", "surrogatepass"))) for w in words]
        out: list[list[str]] = [[]] * len(words)
        path, last = [""], ""
        for k in sorted(range(len(words)), key=spelled.__getitem__):
            word = spelled[k]
            shared, most = 0, min(len(path) - 1, len(word) - 1)
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del path[shared + 1 :]
            for size in range(shared + 1, len(word)):
                path.append(self._last(word, size, path))
            token = self._last(word, len(word), path, self.end)
            tokens, at = [token], len(word) - len(token) + len(self.end)
            while at > 0:
                tokens.append(path[at])
                at -= len(path[at])
            out[k], last = tokens[::-1], word
        return out


@lru_cache(2)
def _spelling(path: str) -> tuple[Remembered, tuple[str, ...]]:
    """For each pre-token: how many tokens it has, their ids as text and their decoded text."""
    encoder, specials = TrieEncoder(path), special_tokens(path)
    by_id = {i: token for token, i in [*encoder.ids.items(), *specials.items()]}

    def spell(words: list[str]) -> list[tuple[int, str, str]]:
        coded = ([encoder.ids[t] for t in tokens] for tokens in encoder.encode(words))
        return [(len(ids), " ".join(map(str, ids)), " ".join(by_id[i] for i in ids)) for ids in coded]

    remembered = Remembered(lambda words: [
        (1, str(specials[w]), w) if w in specials else s for w, s in zip(words, spell(words), strict=True)], 1 << 18)
    return remembered, tuple(specials)


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    spelling, specials = _spelling(path)
    for batch in batches:
        for part in slices(batch, "text"):
            found = pretokens(part.column("text"), specials)
            count, ids, decoded = np.array(spelling(found.distinct), object).reshape(-1, 3).T
            tokens = np.concatenate([[0], np.cumsum(count.astype(np.int64)[found.which])])[found.before]
            rows = []
            for a, b in zip(found.before[:-1], found.before[1:], strict=True):
                own = found.which[a:b]
                rows.append((" ".join(ids[own].tolist()), " ".join(decoded[own].tolist())))
            ids_text, text = zip(*rows, strict=True)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": np.diff(tokens),
                                   "ids": pa.array(ids_text, pa.large_string()), "decoded": pa.array(text, pa.large_string())})


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for coded in _coded(batches, path):
        columns = {n: [hashlib.sha256(x.as_buffer()).hexdigest() for x in coded.column(n)] for n in ("ids", "decoded")}
        yield pa.record_batch({"doc_id": coded.column("doc_id"), "n_tokens": coded.column("n_tokens"),
                               "ids_sha256": columns["ids"], "decoded_sha256": columns["decoded"]})


def _columns(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def bpe_encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text's token ids and the text they decode to: (doc_id, n_tokens, ids, decoded).

    `vocabulary` is the path of a BPE vocabulary file with word ends, the same on all executors.
    `ids` holds decimal ids between spaces. `decoded` joins the tokens, as the file writes them,
    by spaces. A special string inside a text is one token; none are added. Null and empty texts have
    no tokens and two empty strings; ids may be null or repeat; other columns are ignored.
    """
    return _columns(docs, id_column, text_column).mapInArrow(
        partial(_coded, path=vocabulary), "doc_id long, n_tokens long, ids string, decoded string")


def bpe_digests(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As bpe_encode, with SHA-256 digests (hex) in place of the two long strings."""
    return _columns(docs, id_column, text_column).mapInArrow(
        partial(_digests, path=vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
