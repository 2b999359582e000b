"""Splitting texts into a word-level BPE vocabulary's pre-tokens, as numpy arrays.

Follows the rules that the vocabulary file states: its special strings stand alone; the rest is
brought into Unicode's composed form and lower case; white space is dropped; and what is left
splits into English contractions, runs of letters, single digits and runs of other characters.
The distinct pre-tokens of a slice of texts come once, so encoders work on each only once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from stockledger.llm.textarrays import hashes

_SPACE, _LETTER, _DIGIT, _OTHER, _SPECIAL = range(5)
#: Unicode's white space.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Code points from here on are no characters; they stand for the special strings.
_BEYOND = 0x110000
#: Endings that stay with their apostrophe.
_CONTRACTIONS = {1: "stmd", 2: ("re", "ve", "ll")}


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Each code point's class and its small letter, as the tokenizer library's own Unicode tables have them."""
    kinds = np.full(_BEYOND + 256, _OTHER, np.uint8)
    kinds[_BEYOND:] = _SPECIAL
    points = np.array([*range(0xD800), *range(0xE000, _BEYOND)])
    characters = "".join(map(chr, points.tolist()))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(characters):
            kinds[points[start:end]] = kind
    kinds[_SPACES] = _SPACE
    lower = np.arange(_BEYOND + 256, dtype=np.uint32)
    small = Lowercase().normalize_str(characters.replace("İ", "i"))  # the only one with two small letters
    lower[points] = np.frombuffer(small.encode("utf-32-le"), np.uint32)
    lower[ord("İ")] = ord("İ")
    return kinds, lower


@dataclass
class Pretokens:
    """Distinct pre-tokens of some texts, and each text's sequence of them."""

    distinct: list[str]
    which: np.ndarray  # position in `distinct` of every pre-token, text by text
    before: np.ndarray  # how many pre-tokens precede each text (one more entry: all)


def special_tokens(path: str) -> dict[str, int]:
    """The vocabulary file's special strings and their ids."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def _composed(text: str, special: re.Pattern) -> str:
    """The text in composed form, where each stretch between special strings is composed on its own.

    The one capital whose small form is two characters is replaced by them.
    """
    return "".join(part if k % 2 else unicodedata.normalize("NFC", part).replace("İ", "i̇")
                   for k, part in enumerate(special.split(text)))


def pretokens(texts: pa.Array, specials: tuple[str, ...]) -> Pretokens:
    """Split texts (null: empty). Special strings come out as they are, as pre-tokens of their own."""
    kinds, lower = _tables()
    special = re.compile("(" + "|".join(map(re.escape, specials)) + ")")
    plain = [t or "" for t in texts.to_pylist()]
    joined = "".join(plain)
    if not joined.isascii() and (not unicodedata.is_normalized("NFC", joined) or "İ" in joined):
        plain = [_composed(t, special) for t in plain]
        joined = "".join(plain)
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))])
    points = lower[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if any(s in joined for s in specials):
        base = 0
        for text in plain:
            for m in special.finditer(text):
                points[base + m.start() : base + m.end()] = 32
                points[base + m.start()] = _BEYOND + specials.index(m[0])
            base += len(text)

    kind = kinds[points]
    cut = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[:-1] |= (kind == _DIGIT) | (kind == _SPECIAL)
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    real = kind[edges[:-1]] != _SPACE if len(kind) else np.zeros(0, bool)
    starts, ends = edges[:-1][real], edges[1:][real]
    starts, ends = _with_contractions(points, kind, starts, ends, cut, bounds)

    size = 2 if len(points) and points.max() < 1 << 16 else 4
    wide = np.ascontiguousarray(points.astype(f"<u{size}")).view(np.uint8)
    which, found = pd.factorize(hashes(wide, starts * size, ends * size))
    first = np.zeros(len(found), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    readable = np.where(points < _BEYOND, points, 32).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    distinct = [readable[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    for k in np.flatnonzero(points[starts[first]] >= _BEYOND) if len(first) else ():
        distinct[k] = specials[points[starts[first[k]]] - _BEYOND]
    return Pretokens(distinct, which, np.searchsorted(starts, bounds))


def _with_contractions(points, kind, starts, ends, cut, bounds):
    """Let a lone apostrophe take the ending after it: 's, 't, 'm, 'd, 're, 've or 'll."""
    lone = np.flatnonzero((ends - starts == 1) & (points[starts] == 39))
    lone = lone[lone + 1 < len(starts)]
    lone = lone[(starts[lone + 1] == ends[lone]) & (kind[starts[lone + 1]] == _LETTER)]
    lone = lone[~np.isin(ends[lone], bounds)]
    if not len(lone):
        return starts, ends
    starts, ends = starts.copy(), ends.copy()
    one = points[ends[lone]]
    two = points[np.minimum(ends[lone] + 1, len(points) - 1)]
    take = np.isin(one, [ord(c) for c in _CONTRACTIONS[1]]).astype(np.int64)
    has_two = ends[lone + 1] - starts[lone + 1] >= 2
    for a, b in _CONTRACTIONS[2]:
        take[(one == ord(a)) & (two == ord(b)) & has_two] = 2
    ends[lone] += take
    starts[lone + 1] += take
    keep = starts < ends
    return starts[keep], ends[keep]


class Remembered:
    """Results of an encoder of words, kept for a bounded number of words that recur."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = 1 << 19):
        self.encode, self.most, self.known = encode, most, {}

    def __call__(self, words: list[str]) -> list:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = words
        self.known.update(zip(new, self.encode(new), strict=True))
        return [self.known[w] for w in words]
