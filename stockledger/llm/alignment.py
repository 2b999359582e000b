"""How two tokenizers cut the same texts: groups of tokens with common ends, and which ids meet.

Equal texts are brought together first, so each distinct text is tokenised and aligned once, and
its pairs of ids count as often as the text occurs. Pair counts of the whole corpus then return
to the texts. They travel per slice of texts, once for each distinct pair in it, and not per link.

Within a slice every distinct stretch of a text is encoded once. Stretches start at a space or a
line break after other characters, where both tokenizers always cut.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.stored import stored
from stockledger.llm.textarrays import slices, utf8
from stockledger.llm.tokencounts import byte_letters

#: Text bytes of a slice.
SLICE = 8 << 20
#: Stretches that are encoded in one go.
RUN = 4096

_STRETCH = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

_SLICES = ("slice long, pairs array<long>, weights array<long>, link array<int>, links array<int>, which array<int>, "
           "stretches array<int>, text_key array<binary>, n_a array<int>, n_b array<int>, n_groups array<int>, groups array<{}>")
_MEASURES = "text_key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass
class Alignment:
    """Aligned stretches: arrays with one entry per stretch, and `pair` with one per link, stretch by stretch."""

    bad: np.ndarray  # not given back byte for byte
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pair: np.ndarray  # ids as b << 32 | a
    groups: list[str]  # as text, each group with a semicolon behind it


class Aligner:
    """Encodes stretches of text with both vocabularies and aligns their tokens by bytes."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps all cores busy already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        code = {c: k for k, c in enumerate(byte_letters())}
        with open(byte_level, encoding="utf-8") as file:
            ids = json.load(file)["model"]["vocab"]
        self.bytes_a = [bytes(code[c] for c in token) for token in sorted(ids, key=ids.get)]
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.size_a, self.size_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.text_a, self.text_b = (np.array([[f"{k}{end}" for k in range(len(table))] for end in ends], object)
                                    for table, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))

    def encode(self, stretches: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Runs of the stretches: how many, and their tokens in a and in b.

        A stretch on which the tokens' bytes differ from its own comes alone, without tokens.
        """
        cuts = [0, *(k for k, s in enumerate(stretches[:-1], 1) if not k % RUN or s[-1].isspace()), len(stretches)]
        runs = ["".join(stretches[i:j]) for i, j in pairwise(cuts)]
        # The line break and the space that the second tokenizer puts before it stay tokens of their own.
        found = zip(pairwise(cuts), runs, self.a.encode_batch_fast(runs, add_special_tokens=False),
                    self.b.encode(["\n" + run for run in runs], num_threads=1), strict=True)
        for (i, j), run, a, b in found:
            a, b, data = a.ids, b[2:], run.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b)):
                yield j - i, a, b
            elif j - i == 1:
                yield 1, [], []
            else:
                half = (i + j) // 2
                yield from self.encode(stretches[i:half])
                yield from self.encode(stretches[half:j])

    def __call__(self, stretches: list[str]) -> Alignment:
        runs = list(self.encode(stretches))
        a, b = (np.fromiter(chain.from_iterable(r[k] for r in runs), np.int64) for k in (1, 2))
        size = np.diff(utf8(pa.array(stretches, pa.string()))[1])
        many = np.array([r[0] for r in runs])
        bad = np.repeat(np.array([not r[1] for r in runs]), many)
        size[bad] = 0
        ends, ends_a, ends_b = np.cumsum(size), np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        cuts = np.union1d(ends_a, ends_b)  # every span between two cuts is one link
        pair = b[np.searchsorted(ends_b, cuts)] << 32 | a[np.searchsorted(ends_a, cuts)]
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        text = np.concatenate([self.text_a[(common[group_a] == ends_a).astype(int), a],
                               self.text_b[(common[group_b] == ends_b).astype(int), b]])
        text = text[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (ends_a, ends_b, common, cuts))
        groups = ["".join(text[i:j]) for i, j in pairwise([0, *np.cumsum(n_a + n_b).tolist()])]
        return Alignment(bad, n_a, n_b, n_groups, n_links, pair, groups)


_aligner = lru_cache(1)(Aligner)


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], schema: pa.Schema, digest: bool) -> Iterator[pa.RecordBatch]:
    align, number = _aligner(*paths), TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            texts = [_STRETCH.findall(" " + t) for t in part.column("text").to_pylist()]
            count = np.fromiter(map(len, texts), np.int64, len(texts))
            which, distinct = pd.factorize(np.fromiter(chain.from_iterable(texts), object, count.sum()))
            del texts
            found = align(distinct.tolist())
            first = np.cumsum(count) - count
            whole = ~np.logical_or.reduceat(found.bad[which], first)
            n_a, n_b, n_groups = (np.where(whole, np.add.reduceat(n[which], first), 0) for n in (found.n_a, found.n_b, found.n_groups))
            groups = []
            for ok, start, n in zip(whole.tolist(), first.tolist(), count.tolist(), strict=True):
                text = "".join([found.groups[k] for k in which[start : start + n].tolist()])[:-1] if ok else ""
                groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and ok else text)
            pairs, link = np.unique(found.pair, return_inverse=True)
            copies = np.where(whole, part.column("copies").to_numpy(), 0)
            often = np.bincount(which, np.repeat(copies, count), len(distinct))
            weights = np.bincount(link, np.repeat(often, found.n_links), len(pairs)).astype(np.int64)
            row = [number, pairs, weights, link, found.n_links, which, count, part.column("text_key").to_pylist(),
                   n_a, n_b, n_groups, groups]
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema)
            number += 1


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pairs' counts over each text's links. `counts` holds twice a pair's count, plus 1 for the best of its b."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names if name != "slice"}
            which, count, links = (row[name].to_numpy() for name in ("which", "stretches", "links"))
            value = row["counts"].to_numpy()[row["link"].to_numpy()]
            ends = np.concatenate([[0], np.cumsum(links)])
            first = np.cumsum(count) - count
            whole = row["n_a"].to_numpy() > 0

            def total(x: np.ndarray) -> np.ndarray:
                of_stretch = np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
                return np.where(whole, np.add.reduceat(of_stretch[which], first), 0)

            yield pa.record_batch({
                "text_key": row["text_key"], **{name: row[name].cast(pa.int64()) for name in ("n_a", "n_b", "n_groups")},
                "n_links": total(np.ones(len(value), np.int64)), "n_best": total(value & 1), "count_sum": total(value >> 1),
                "groups": row["groups"]})


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (a) with those of a SentencePiece model (b).

    Both encode a space and then the text, without special tokens. Byte offsets where tokens of
    both end cut them into groups; an a and a b token are linked when they share bytes. One row for
    each row of `docs`: doc_id, n_a, n_b, n_groups, n_links; n_best, the links whose pair of ids is
    linked as often in the whole corpus as any pair with that b id; count_sum, the corpus-wide
    counts of all links' pairs; and groups, as `a1,a2|b1;a3|b2,b3`, or with `digest` their SHA-256.

    Null and empty texts, and those that either tokenizer does not give back byte for byte, have no
    tokens: zeros and empty groups. A text may have any length that a task can hold; ids may be null or repeat; other columns are ignored.
    Both files must lie at the same paths on all executors.
    """
    text = F.col(text_column)
    key = F.when(text != "", F.unhex(F.sha2(text.cast("binary"), 256)))
    distinct = (docs.select(text.alias("text")).filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
                .select("text", "copies", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key")))
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    columns = [c.split() for c in _SLICES.format("string").split(", ")]
    schema = pa.schema([(n, pa.list_(kinds[t[6:-1]]) if t.startswith("array") else kinds[t]) for n, t in columns])
    found = stored(distinct.mapInArrow(partial(_aligned, paths=(byte_level, pieces), schema=schema, digest=digest),
                                       _SLICES.format("string")), "aligned_texts")

    each = found.select("slice", F.posexplode(F.arrays_zip("pairs", "weights"))).select(
        "slice", "pos", F.col("col.pairs").alias("pair"), F.col("col.weights").alias("weight"))
    counts = each.groupBy("pair").agg(F.sum("weight").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", (F.col("count") * 2 + (F.col("count") == most).cast("int")).alias("value"))
    back = (each.select("slice", "pos", "pair").join(counts, "pair").groupBy("slice")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("counts"))
            .select("slice", F.col("counts.value").alias("counts")))
    measures = found.drop("pairs", "weights").join(back, "slice").mapInArrow(_measured, _MEASURES)
    zeros = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), key.alias("text_key"))
            .join(measures, "text_key", "left").select("doc_id", *zeros, F.coalesce("groups", F.lit("")).alias("groups")))
