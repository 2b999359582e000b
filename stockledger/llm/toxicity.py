"""Toxicity of texts from their nearest labelled examples.

A text is a TF-IDF vector over terms (words and their beginnings) that are more frequent in toxic
than in other labelled texts. Its nearest examples by cosine vote with weights that fall with
distance, and a monotone curve fitted on the examples' own votes turns the outcome into a
probability. The examples lie in an inverted index in blocks; each term keeps its largest weight
per block, so a search reads the most promising blocks first and stops, with exact results,
when no other block can hold a nearer example.

All words of the examples lie in a second index, which finds those that a text is a copy or near copy
of. They vote with more weight, provided that they agree with the text in the telling terms too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from stockledger.llm.textarrays import LOWER, NOT_ALPHANUMERIC, give_back, hashes, prefixes, slices, utf8, words

#: Labelled texts that the examples and terms come from, at most; chosen by a hash of their id.
EXAMPLES = 16384
#: Terms of the vectors, at most, and toxic examples that must have a term.
TERMS, TOLD_BY = 16384, 3
#: Examples that vote, and examples in a block of the index.
NEAREST, BLOCK = 15, 64
_FIRST = 4  # blocks that a search reads before it knows how near the others must come
#: The share of all their distinct words that copies and near copies have in common, at least.
COPY = 0.6
#: Words of more than one in so many examples are compared last; so many texts are compared together.
FREQUENT, TOGETHER = 64, 32
#: Pairs of texts and examples whose frequent words are compared in one go.
PAIRS = 1 << 14
#: Bytes of a word's beginnings that are terms too, so that inflected forms match.
_STEMS = (4, 5, 6)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of some texts, and the text of each."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, bounds, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    found = [hashes(data, starts, ends)] + [prefixes(data, starts, ends, size) for size in _STEMS]
    return np.concatenate(found), np.tile(text, len(found))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts have each term."""
    for batch in batches:
        for part in slices(batch, "text"):
            term, text = _terms(part.column("text"))
            order = np.lexsort((text, term))
            term, text = term[order], text[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            toxic = np.asarray(part.column("toxic"))[text[new]] == 1
            distinct, which = np.unique(term[new], return_inverse=True)
            count = np.bincount(which, toxic, len(distinct)).astype(np.int64)
            yield pa.record_batch({"term": distinct.view(np.int64), "toxic": count,
                                   "other": np.bincount(which, minlength=len(distinct)) - count})


def _counted(texts: pa.Array, terms: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term (its position in `terms`) and count, for each pair that occurs, in that order."""
    term, text = _terms(texts)
    some = np.flatnonzero(maybe[term & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(terms, term[some]), len(terms) - 1)
    real = terms[at] == term[some]
    pair, count = np.unique(text[some[real]] * len(terms) + at[real], return_counts=True)
    return pair // len(terms), pair % len(terms), count


def _mask(terms: np.ndarray) -> np.ndarray:
    """Which low 16 bits the terms' hashes have."""
    maybe = np.zeros(1 << 16, bool)
    maybe[terms & np.uint64(0xFFFF)] = True
    return maybe


def _document_frequencies(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, texts, maybe = np.zeros(len(terms), np.int64), 0, _mask(terms)
    for batch in batches:
        texts += batch.num_rows
        for part in slices(batch, "text"):
            total += np.bincount(_counted(part.column("text"), terms, maybe)[1], minlength=len(terms))
    yield pa.record_batch({"term": np.arange(-1, len(terms)), "n": np.concatenate([[texts], total])})


def _vectors(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    maybe = _mask(terms)
    for batch in batches:
        for part in slices(batch, "text"):
            text, term, count = _counted(part.column("text"), terms, maybe)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, count)]
            own = pa.array([w.tobytes() for w in _word_sets(part.column("text"))], pa.binary())
            yield pa.record_batch([part.column("doc_id"), part.column("toxic").cast(pa.int32()), *lists, own],
                                  ["doc_id", "toxic", "terms", "counts", "words"])


def _word_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words of each text, as 32-bit hashes in rising order."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, bounds, NOT_ALPHANUMERIC)
    word = np.unique(np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(before)) << np.uint64(32)
                     | hashes(data, starts, ends) >> np.uint64(32))
    return np.split(word.astype(np.uint32), np.searchsorted(word >> np.uint64(32), np.arange(1, len(texts))))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each `first` on, `size` of them, end to end."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Copies:
    """An index of sets of words that finds all whose Jaccard similarity with other sets is at least COPY.

    It takes a few texts of similar size together and first counts the words that they share with every set
    of fitting size, without the words of very many sets. Only where enough of those could make up for
    the rest are they compared too.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        sets = [sets[k] for k in self.order]
        self.size = np.array([len(s) for s in sets], np.float32)
        self.words, word, count = np.unique(np.concatenate([np.zeros(0, np.uint32), *sets]), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets), dtype=np.min_scalar_type(len(sets))), self.size.astype(np.int64))
        frequent = count * FREQUENT > len(sets)
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        often = frequent[word]
        self.among = np.zeros((len(sets), frequent.sum()), bool)  # which sets have which frequent words
        self.among[owner[often], self.column[word[often]]] = True
        self.frequent = self.among.sum(axis=1, dtype=np.float32)
        order = np.argsort(word[~often], kind="stable")
        self.owner = owner[~often][order]
        self.starts = np.searchsorted(word[~often][order], np.arange(len(self.words) + 1)).astype(np.int32)

    def __getstate__(self) -> dict:
        return {**vars(self), "among": (np.packbits(self.among), self.among.shape)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        bits, shape = state["among"]
        self.among = np.unpackbits(bits, count=shape[0] * shape[1]).reshape(shape).view(bool)

    def near(self, texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text's words, the most similar sets, one more than vote, and their similarity."""
        out = [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
        size = np.array([len(own) for own in texts], np.float32)
        order = np.argsort(size, kind="stable")
        order = order[size[order] > 0]
        for group in np.split(order, range(TOGETHER, len(order), TOGETHER)) if len(order) else ():
            low, high = np.searchsorted(self.size, [COPY * size[group[0]] - 0.01, size[group[-1]] / COPY + 0.01])
            listed, mine = self._listed([texts[k] for k in group], low, high)
            both = size[group][:, None] + self.size[low:high]
            most = listed + np.minimum(mine.sum(axis=1, dtype=np.float32)[:, None], self.frequent[low:high])
            text, found = np.nonzero(most >= COPY / (1 + COPY) * both - 1e-3)
            rest = [(mine[text[i : i + PAIRS]] & self.among[found[i : i + PAIRS] + low]).sum(axis=1) for i in range(0, len(text) + 1, PAIRS)]
            shared = listed[text, found].astype(float) + np.concatenate(rest)
            alike = shared / (both[text, found] - shared)
            text, found, alike = (x[alike >= COPY - 1e-9] for x in (text, self.order[found + low], alike))
            order = np.lexsort((found, -alike, text))  # of many copies only the first are kept
            order = order[np.arange(len(text)) - np.searchsorted(text, text) <= NEAREST]
            text, found, alike = text[order], found[order], alike[order]
            cuts = np.searchsorted(text, np.arange(1, len(group)))
            for k, *similar in zip(group, np.split(found, cuts), np.split(alike, cuts), strict=True):
                out[k] = tuple(similar)
        return out

    def _listed(self, texts: list[np.ndarray], low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """How many of the other words each text shares with the sets from `low` to `high`, and its frequent words."""
        own, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(own) for own in texts])
        at = np.minimum(np.searchsorted(self.words, own), max(len(self.words) - 1, 0))
        known = self.words[at] == own if len(self.words) else np.zeros(len(own), bool)
        word, text = at[known], text[known]
        column = self.column[word]
        mine = np.zeros((len(texts), self.among.shape[1]), bool)
        mine[text[column >= 0], column[column >= 0]] = True
        many = self.starts[word + 1] - self.starts[word]
        owner, text = self.owner[_ranges(self.starts[word], many)], np.repeat(text, many)
        inside = (owner >= low) & (owner < high)
        cells = np.bincount(text[inside] * (high - low) + owner[inside] - low, minlength=len(texts) * (high - low))
        return cells.reshape(len(texts), high - low).astype(np.float32), mine


class Example(NamedTuple):
    """A labelled text: positions and counts of its terms, and hashes of its words."""

    doc_id: int
    toxic: int
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray


class Examples:
    """Labelled vectors in a block-max inverted index, with the curve that calibrates their votes."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, rows: list[Example]):
        self.terms, self.idf = terms, idf
        bare = [r.toxic for r in rows if not len(r.terms)]
        every = [r.toxic for r in rows]
        self.without = (sum(bare) + 0.5 * np.mean(every or [0])) / (len(bare) + 0.5)  # of texts without any term
        vectors = [(r.doc_id, r.toxic, r.terms, self.weights(r.terms, r.counts), r.words) for r in rows]
        vectors.sort(key=lambda v: (v[2][np.argmax(v[3])] if len(v[2]) else len(terms), v[0]))  # alike examples share blocks
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.toxic = np.array([v[1] for v in vectors], float)
        self.vectors = [(v[2].astype(np.int32), v[3]) for v in vectors]
        self.copies = Copies([v[4] for v in vectors])
        blocks = -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        term, weight = (np.concatenate([v[k] for v in vectors]) if vectors else np.zeros(0, int) for k in (2, 3))
        order = np.lexsort((example, term))
        self.term, self.example, self.weight = term[order].astype(np.int32), example[order].astype(np.int32), weight[order]
        self.blocks = blocks
        self._place()
        self.curve = None
        near = self.copies.near([v[4] for v in vectors])
        votes = [(*self.vote(v[2], v[3], alike, k), v[1]) for k, (v, alike) in enumerate(zip(vectors, near, strict=True))]
        self.curve = _rising(sorted((share, toxic) for share, voters, toxic in votes if len(voters)))

    def _place(self) -> None:
        """Where the entries of each term and block start, and their largest weight."""
        cells = len(self.terms) * self.blocks
        cell = self.term.astype(np.int64) * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(cells + 1)).astype(np.int32)
        self.largest = np.zeros(cells)
        np.maximum.at(self.largest, cell, self.weight)
        self.largest = self.largest.reshape(len(self.terms), self.blocks)

    def __getstate__(self) -> dict:
        """Only filled cells of the index are sent to tasks, which place them again."""
        return {k: v for k, v in vars(self).items() if k not in ("starts", "largest")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._place()

    def weights(self, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The TF-IDF vector's weights, with length 1."""
        weight = (1 + np.log(count)) * self.idf[term]
        return weight / np.sqrt((weight**2).sum()) if len(weight) else weight

    def _cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of some blocks that share a term, and their cosines."""
        cell = (term[:, None] * self.blocks + blocks).ravel()
        first, size = self.starts[cell], self.starts[cell + 1] - self.starts[cell]
        entry = _ranges(first, size)
        total = np.bincount(self.example[entry], self.weight[entry] * np.repeat(np.repeat(weight, len(blocks)), size))
        some = np.flatnonzero(total)
        return some, total[some]

    def nearest(self, term: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The NEAREST examples by cosine and their cosines, without the example `but`.

        Reads the _FIRST most promising blocks, and then those whose bound reaches the last cosine found.
        """
        bound = weight @ self.largest[term]
        order = np.argsort(-bound, kind="stable")
        best, cosines = self._cosines(term, weight, order[:_FIRST])
        reach = np.sort(cosines[best != but])[-NEAREST] if len(best) > NEAREST else 0
        rest = order[_FIRST:]
        rest = rest[(bound[rest] >= reach) & (bound[rest] > 0)]
        if len(rest):
            more = self._cosines(term, weight, rest)
            best, cosines = np.append(best, more[0]), np.append(cosines, more[1])
        best, cosines = best[best != but], cosines[best != but]
        order = np.lexsort((best, -cosines))[:NEAREST]
        return best[order], cosines[order]

    def copied(self, term: np.ndarray, weight: np.ndarray, near: tuple, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The NEAREST examples that the text is a copy or near copy of, and their cosines.

        Examples that differ in the telling terms are none: what was added to a text may be what makes it toxic.
        """
        found, alike = near
        found = found[np.lexsort((found, -alike))]
        found = found[found != but][:NEAREST]
        if not len(found):
            return found, np.zeros(0)
        mine = np.zeros(len(self.terms))
        mine[term] = weight
        cosines = np.array([mine[t] @ w if len(t) else float(not len(term)) for t, w in (self.vectors[k] for k in found)])
        return found[cosines >= COPY], cosines[cosines >= COPY]

    def vote(self, term: np.ndarray, weight: np.ndarray, near: tuple, but: int = -1) -> tuple[float, np.ndarray]:
        """The toxic examples' share of the distance-weighted votes, and who voted.

        `near` holds the examples with similar words and their similarity. A copy's vote counts as much as NEAREST others.
        """
        best, cosines = self.nearest(term, weight, but) if len(term) else (np.zeros(0, np.int64), np.zeros(0))
        copies, near = self.copied(term, weight, near, but)
        other = ~np.isin(best, copies)
        best, cosines = np.append(copies, best[other]), np.append(near, cosines[other])
        force = np.where(np.arange(len(best)) < len(copies), NEAREST, 1) / (1.05 - np.minimum(cosines, 1))
        share = (force @ self.toxic[best] + self.without) / (force.sum() + 1)
        return float(share), self.ids[best]

    def score(self, term: np.ndarray, count: np.ndarray, near: tuple) -> tuple[float, np.ndarray]:
        """Probability that a text with these terms and similar examples is toxic, and the examples that say so."""
        share, voters = self.vote(term, self.weights(term, count), near)
        if not len(voters):
            return float(self.without), voters
        return float(0.98 * np.interp(share, *self.curve) + 0.02 * share), voters


def _rising(points: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    """The rising curve nearest to the points (place, 0 or 1), as corners: pooled neighbours' means."""
    pools: list[list[float]] = []
    for place, value in points:
        pools.append([place, value, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [p[0] / p[2] for p in pools] or [0.0], [p[1] / p[2] for p in pools] or [0.0]


def fit_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Learn from `docs` (doc_id, text) with `labels` (doc_id, toxic), of which at most EXAMPLES are used.

    Terms and examples come from that sample; the frequencies behind the IDF from all of `docs`.
    """
    labels = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    chosen = docs.join(F.broadcast(labels), "doc_id").select("doc_id", "text", "toxic")
    total = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, other = total[0], total[1] - total[0]
    counts = chosen.mapInArrow(_term_counts, "term long, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = (F.col("toxic") / (toxic + 1)) / ((F.col("other") + 0.5) / (other + 1))
    found = (counts.filter(F.col("toxic") >= TOLD_BY).filter(ratio >= 4)
             .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term").limit(TERMS).select("term").collect())
    terms = np.sort(np.array([r.term for r in found], np.int64).view(np.uint64))
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    seen = dict(docs.select("text").mapInArrow(partial(_document_frequencies, terms=terms), "term long, n long")
                .groupBy("term").agg(F.sum("n")).collect())
    idf = 1 + np.log((seen.get(-1, 0) + 1) / (np.array([seen.get(k, 0) for k in range(len(terms))]) + 1))
    rows = chosen.mapInArrow(partial(_vectors, terms=terms),
                             "doc_id long, toxic int, terms array<int>, counts array<int>, words binary").toArrow()
    lists = [[x.values.to_numpy().astype(int) for x in rows.column(name)] for name in ("terms", "counts")]
    words_of = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("words")]
    examples = map(Example, rows.column("doc_id").to_pylist(), rows.column("toxic").to_pylist(), *lists, words_of)
    return Examples(terms, idf, sorted(examples, key=lambda r: (r.doc_id, r.terms.tolist())))


def _scores(batches: Iterator[pa.RecordBatch], examples, threshold: float) -> Iterator[pa.RecordBatch]:
    known = examples.value
    maybe = _mask(known.terms)
    for batch in batches:
        for part in slices(batch, "text"):
            text, term, count = _counted(part.column("text"), known.terms, maybe)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            near = known.copies.near(_word_sets(part.column("text")))
            found = [known.score(term[a:b], count[a:b], alike) for a, b, alike in zip(ends[:-1], ends[1:], near, strict=True)]
            score = np.array([f[0] for f in found])
            yield pa.record_batch({"row": part.column("row"), "text": part.column("text"), "score": score,
                                   "predicted": (score >= threshold).astype(np.int32),
                                   "evidence": pa.array([f[1] for f in found], pa.list_(pa.int64()))})
    give_back()


def toxicity(docs: DataFrame, examples: Examples, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with score, predicted and evidence.

    score is the probability (0 to 1) that the whole text is toxic, predicted is 1 from
    `threshold` on, else 0, and evidence holds the ids of the labelled examples that voted. Only the text
    counts. Null and empty texts, and texts without any telling term that copy no example, get the share of
    toxic texts among examples of that kind. Columns of those three names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("score", "predicted", "evidence")]
    shared = docs.sparkSession.sparkContext.broadcast(examples)
    # The text travels once, beside the other columns.
    others = [F.col(f"`{c}`") for c in columns if c != text_column]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(f"`{text_column}`").alias("text"))
    schema = StructType([*packed.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType()),
                         StructField("evidence", ArrayType(LongType()))])
    scored = packed.mapInArrow(partial(_scores, examples=shared, threshold=threshold), schema)
    return scored.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in columns],
                         "score", "predicted", "evidence")
