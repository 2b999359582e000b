"""Near-duplicate embeddings through product quantisation, without losing a pair.

Coarse centroids part the unit vectors into inverted lists; a list keeps its vectors' residuals as
short codes, one per subspace, with the distance between each vector and what its code stands for.
A vector is compared with a list through tables of its distances to the codes. Two triangle
inequalities make this exact: a vector probes every list that can hold a neighbour within reach, and
a coded vector is a candidate unless its distance, less its coding error, is out of reach.
Candidates' cosines are then computed from the original vectors.

Equal vectors meet once, with their number. Lists of a label are joined into blocks of even size, and
large ones split. A vector travels once to each block that holds a list it probes, not once to
each list, and a block's visitors are split as well, so no task grows with the largest list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.components import components
from stockledger.llm.stored import stored
from stockledger.llm.vectors import matrix, usable_vectors

#: Vectors that centroids and codes are fitted on, at most; chosen by a hash of their bytes.
SAMPLE = 16384
#: Vectors of the largest label in a list on average, and lists at most.
LIST, LISTS = 500, 1024
#: Parts of a vector with a code each, and codes of a part.
PARTS, CODES = 8, 128
#: Vectors of a block on average, and visitors, that one task compares.
BLOCK = 16384
#: Vectors that are placed, or compared with a list, at once; and pairs whose cosines are computed at once.
STEP, PAIRS = 256, 1 << 17


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of a and b."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centroids (at most `count`) of distinct points, the same for the same points."""
    points = np.unique(points, axis=0)
    found = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds if len(points) > count else 0):
        near = _squares(points, found).argmin(1)
        size = np.bincount(near, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, near, points)
        found = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], found)
    return found


class Quantiser:
    """Coarse centroids and residual codes for unit vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int):
        sample = _unit(sample)
        self.centres = centroids(sample, lists)
        rest = sample - self.centres[_squares(sample, self.centres).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        self.codes = [centroids(rest[:, part], CODES) for part in self.parts]

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector, and its squared distances to all centres."""
        squares = _squares(unit, self.centres)
        home = squares.argmin(1)
        rest = unit - self.centres[home]
        code = np.stack([_squares(rest[:, p], c).argmin(1) for p, c in zip(self.parts, self.codes, strict=True)], 1)
        for k, (part, codes) in enumerate(zip(self.parts, self.codes, strict=True)):
            rest[:, part] -= codes[code[:, k]]
        return home, code.astype(np.uint8), np.sqrt((rest**2).sum(1)), squares

    def probes(self, squares: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within `reach`: none lies further behind a border to another centre."""
        near = np.argsort(squares, 1)[:, :6]
        out = np.ones(squares.shape, bool)
        apart = np.sqrt(_squares(self.centres, self.centres))
        for k in range(near.shape[1]):
            other = near[:, k]
            behind = squares - squares[np.arange(len(other)), other][:, None]
            out &= behind <= 2 * reach * apart[other] + 1e-9
        return out

    def distances(self, unit: np.ndarray, home: int, code: np.ndarray) -> np.ndarray:
        """Distances between vectors and coded vectors of the list `home`, from tables."""
        rest = unit - self.centres[home]
        total = np.zeros((len(unit), len(code)))
        for k, (part, codes) in enumerate(zip(self.parts, self.codes, strict=True)):
            total += _squares(rest[:, part], codes)[:, code[:, k]]
        return np.sqrt(total)


def _reach(cosine: float) -> float:
    """The distance between unit vectors with this cosine."""
    return float(np.sqrt(max(0, 2 - 2 * cosine))) + 1e-6


def _placed(batches: Iterator[pa.RecordBatch], quantisers, cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector with its list, its code there, the code's error, and the lists it probes."""
    for batch in batches:
        size = np.asarray(batch.column("size"))
        for length in np.unique(size):
            part, quantiser = batch.filter(pa.array(size == length)), quantisers.value[int(length)]
            for start in range(0, part.num_rows, STEP):
                some = part.slice(start, STEP)
                home, code, error, squares = quantiser.encode(_unit(matrix(some.column("vector"))))
                visitor, place = np.nonzero(quantiser.probes(squares, _reach(cosine)))
                ends = np.searchsorted(visitor, np.arange(some.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({
                    **{n: some.column(n) for n in ("label", "size", "id", "copies", "vector")},
                    "list": home.astype(np.int32), "code": pa.array([c.tobytes() for c in code], pa.binary()), "error": error,
                    "probes": pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))})


def _join(least: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest position that each one is linked with, after the links between x and y are added."""
    while True:
        a, b = least[x], least[y]
        apart = a != b
        if not apart.any():
            return least
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]


def _linked(group: pa.Table, quantisers, cosine: float) -> pa.Table:
    """Links of some visitors into a block of lists.

    One row for each vector that has any: how many vectors link with it as a visitor, and the
    smallest vector that these links lead to. Links are added up as they are found, so that
    a large group of near copies takes no more memory than others.
    """
    kept = np.asarray(group.column("stored"))
    group = group.combine_chunks()
    own, visitors = group.filter(pa.array(kept)).sort_by("list"), group.filter(pa.array(~kept))
    id_own, id_visitor = np.asarray(own.column("id")), np.asarray(visitors.column("id"))
    ids = np.unique(np.concatenate([id_own, id_visitor]))
    links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if own.num_rows and visitors.num_rows:
        quantiser, reach = quantisers.value[own.column("size")[0].as_py()], _reach(cosine)
        here, there = _unit(matrix(own.column("vector"))), _unit(matrix(visitors.column("vector")))
        code = np.frombuffer(b"".join(own.column("code").to_pylist()), np.uint8).reshape(len(here), -1)
        error, copies = np.asarray(own.column("error")), np.asarray(own.column("copies"))
        at_own, at_visitor = np.searchsorted(ids, id_own), np.searchsorted(ids, id_visitor)
        homes, starts = np.unique(np.asarray(own.column("list")), return_index=True)
        ends = np.append(starts[1:], len(here))
        for start in range(0, len(there), STEP):
            probing = quantiser.probes(_squares(there[start : start + STEP], quantiser.centres), reach)
            for home, first, last in zip(homes, starts, ends, strict=True):
                some = start + np.flatnonzero(probing[:, home])
                far = quantiser.distances(there[some], home, code[first:last])
                v, s = np.nonzero(far <= error[first:last] + reach)
                v, s = some[v], first + s
                for k in range(0, len(v), PAIRS):
                    a, b = v[k : k + PAIRS], s[k : k + PAIRS]
                    real = (np.einsum("ij,ij->i", there[a], here[b]) >= cosine) & (id_visitor[a] != id_own[b])
                    a, b = a[real], b[real]
                    np.add.at(links, at_visitor[a], copies[b])
                    least = _join(least, at_visitor[a], at_own[b])
    some = (links > 0) | (least != np.arange(len(ids)))
    return pa.table({"id": pa.array(ids[some], pa.int64()), "links": pa.array(links[some], pa.int64()),
                     "root": pa.array(ids[least[some]], pa.int64())})


def near_duplicates(df: DataFrame, cosine: float = 0.98, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links between vectors of equal label and length with at least this cosine (above 0).

    Returns (vec_id, n_links, component_id, kept), one row for each row of `df`: how many other
    rows' vectors link with it directly, the smallest vec_id that links lead to, its own included,
    and whether that is its own. A vector that is null, empty, zero or holds a null, NaN or
    infinity, or whose label or id is null, links with nothing. Rows that share an id count
    each for itself and lie in one component. Other columns are ignored.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("v"))
    proper = stored(usable_vectors(rows.filter("id is not null and label is not null"), "v", id="id", label="label")
                    .withColumn("size", F.expr("cast(octet_length(vector) / 8 as int)")), "vectors")
    distinct = stored(proper.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                      "distinct-vectors")
    quantisers = {}
    for size, total in distinct.groupBy("size", "label").count().groupBy("size").agg(F.max("count")).collect():
        sample = distinct.filter(F.col("size") == size).select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
        quantisers[size] = Quantiser(matrix(sample.column("vector").combine_chunks()), min(LISTS, -(-total // LIST)))
    shared = spark.sparkContext.broadcast(quantisers)

    placed = stored(distinct.mapInArrow(partial(_placed, quantisers=shared, cosine=cosine), (
        f"label {df.schema[label_column].dataType.simpleString()}, size int, id long, copies long, vector binary, list int, "
        "code binary, error double, probes array<int>")), "coded-vectors")
    # A label's vectors in the order of their lists, cut every BLOCK vectors: small tables of where lists and blocks lie.
    key = ["label", "size"]
    before = F.sum("count").over(Window.partitionBy(*key).orderBy("list")) - F.col("count")
    parts = F.ceil(F.sum("count").over(Window.partitionBy(*key)) / BLOCK).cast("int")
    lists = stored(placed.groupBy(*key, "list").agg(F.count("*").alias("count"))
                   .select(*key, "list", "count", before.alias("before"), parts.alias("parts")), "lists")
    block = lambda place: F.floor(place / BLOCK).cast("int")
    blocks = stored(lists.withColumn("block", F.explode(F.sequence(block(F.col("before")), block(F.col("before") + F.col("count") - 1))))
                    .groupBy(*key, "block", "parts").agg(F.min("list").alias("first"), F.max("list").alias("last")), "blocks")

    columns = [*key, "id", "copies", "vector", "list", "code", "error"]
    own = placed.join(lists, [*key, "list"]).select(
        *columns, F.lit(True).alias("stored"), block(F.col("before") + F.pmod(F.xxhash64("id"), "count")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    probed = F.exists("probes", lambda p: p.between(F.col("first"), F.col("last")))
    visitors = placed.join(blocks, key).where(probed).select(
        *key, "id", "copies", "vector", *[F.lit(None).cast(placed.schema[c].dataType).alias(c) for c in ("list", "code", "error")],
        F.lit(False).alias("stored"), "block", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))

    def linked(group: pa.Table) -> pa.Table:
        return _linked(group, shared, cosine)

    found = stored(own.unionByName(visitors).groupBy(*key, "block", "part").applyInArrow(
        linked, "id long, links long, root long"), "vector-links")

    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "size", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    out = proper.join(known, ["label", "size", "vector"]).select("id", "n_links", "component_id")
    alone = rows.join(proper.select("id").distinct(), "id", "left_anti").select("id", F.lit(0).cast("long"), "id")
    return out.union(alone).toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
