"""Secrets in texts: fixed patterns, and strings that compression cannot explain.

Rules find what looks like an assigned password, an access key or a hexadecimal key. Beyond them,
a secret is a string that nothing around it foretells: zstandard, primed with a dictionary of
identifiers, compresses the text around a candidate with and without it, and the difference is what
the candidate adds. Where a word of access control stands before it and it adds nearly all of its
own length, it is reported. Names, paths and placeholders repeat known parts and add less.
"""

from __future__ import annotations

import argparse
import builtins
import configparser
import hashlib
import http.client
import json
import logging
import os
import re
import socket
import string
import subprocess
import typing
import urllib.parse
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.textarrays import slices

#: Kind, pattern, the group whose length counts, and the least length.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
NOVEL = "novel"

#: Strings that may be secrets of other forms, and words that must stand shortly before them.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|credential|auth|bearer|private|signature|session|(api|access|account).?key", re.A | re.I)
_MIXED = re.compile(r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]")

#: Characters before a candidate that may hold the word, and those on both sides that explain it.
NEAR, AROUND = 48, 160
#: New compressed bytes per character from which a candidate counts.
NOVELTY = 0.8

_SCHEMA = "doc_id long, found array<struct<kind: string, first: long, last: long, novelty: double>>"
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("novelty", pa.float64())]))


def identifiers() -> list[str]:
    """Names that code in Python's standard library offers, as a sample of how people name things."""
    modules = [argparse, builtins, configparser, hashlib, http.client, json, logging, os, re, socket, string, subprocess, typing, urllib.parse]
    names = {name for module in modules for owner in (module, *filter(lambda o: isinstance(o, type), vars(module).values())) for name in dir(owner)}
    return sorted(name for name in names if len(name) > 3 and not name.startswith("_"))


@lru_cache(2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def novelty(text: str, first: int, last: int, dictionary: bytes) -> float:
    """Compressed bytes that text[first:last] adds to the text around it, per character."""
    compress = _compressor(dictionary).compress
    before, after = text[max(first - AROUND, 0) : first], text[last : last + AROUND]
    known = (after + "\n" + before).encode()
    return (len(compress(known + text[first:last].encode())) - len(compress(known))) / (last - first)


def find_secrets(text: str, dictionary: bytes) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and novelty of each secret, by start and then by the order of the rules."""
    spans = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(RULES)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = sorted((a, b) for a, _, b in spans)
    found = [(a, rank, b, novelty(text, a, b, dictionary)) for a, rank, b in spans]
    k = reach = 0
    for m in _CANDIDATE.finditer(text):
        a, b = m.span()
        while k < len(taken) and taken[k][0] < b:
            reach = max(reach, taken[k][1])
            k += 1
        if reach > a or not _MIXED.search(m[0]) or not _SENSITIVE.search(text, max(a - NEAR, 0), a):
            continue
        if (new := novelty(text, a, b, dictionary)) >= NOVELTY:
            found.append((a, len(RULES), b, new))
    kinds = [*(rule[0] for rule in RULES), NOVEL]
    return [(kinds[rank], a, b, new) for a, rank, b, new in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch], dictionary: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = [[dict(zip(("kind", "first", "last", "novelty"), s, strict=True)) for s in find_secrets(text or "", dictionary)]
                     for text in part.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "found": pa.array(found, _FOUND)})


def secret_scan(docs: DataFrame, names: Iterable[str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every whole text: (doc_id, found), one row for each row of `docs`.

    `found` lists kind (a rule's or "novel"), first and last (code points, end exclusive) and novelty,
    the compressed bytes per character that the string adds. Rules of different kinds may overlap;
    novel strings overlap no rule's. `names` are identifiers that explain a string (default:
    those of Python's standard library). Null and empty texts have no secrets; ids may be null or
    repeat; other columns are ignored.
    """
    samples = [f"{name} = {name}()\n".encode() for name in names or identifiers()]
    dictionary = zstandard.train_dictionary(16384, samples).as_bytes()
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(partial(_scan, dictionary=dictionary), _SCHEMA)
