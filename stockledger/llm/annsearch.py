"""Approximate nearest neighbours by Euclidean distance over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph of its distinct
vectors. Points join in growing batches: a greedy search of the graph so far proposes neighbours,
and pruning keeps the nearest one and drops all that are much nearer to it than to the new
point, again and again, so that edges stay few and lead in all directions. Where pruning cuts a group
of points off, one of them becomes a further entry, so that searches reach every point. A query walks every
shard's graph with a beam of candidates; the shards' nearest are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.stored import stored
from stockledger.llm.vectors import matrix, usable_vectors

#: Vectors in a shard on average, queries that travel to one together, and queries that search it at once.
SHARD, QUERIES, STEP = 8192, 8192, 1024
#: Edges of a point, candidates in a beam, and how much nearer a dropped neighbour is to a kept one.
DEGREE, BEAM, RELAXED = 32, 96, 1.2


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` points nearest to each query that a greedy walk finds, and their squared distances.

    The walk starts from the nearest of the `entries`. `edges` holds each point's neighbours (-1: none).
    Places that stay empty are -1 at infinity.
    """
    n, norms = len(queries), (points**2).sum(1)
    found, far = np.full((n, beam), -1), np.full((n, beam), np.inf)
    start = np.maximum(norms[entries] + (queries**2).sum(1)[:, None] - 2 * queries @ points[entries].T, 0)
    first = np.argsort(start, 1, kind="stable")[:, :beam]
    found[:, : first.shape[1]], far[:, : first.shape[1]] = entries[first], np.take_along_axis(start, first, 1)
    done = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for "none"
    seen[:, [*entries, -1]] = True
    live = np.arange(n)
    while len(live):
        open_far = np.where(done[live], np.inf, far[live])
        take = np.argpartition(open_far, 3, 1)[:, :4]
        real = np.isfinite(np.take_along_axis(open_far, take, 1))
        keep = real.any(1)
        live, take, real = live[keep], take[keep], real[keep]
        if not len(live):
            break
        done[live[:, None], take] |= real
        step = edges[np.where(real, found[live[:, None], take], 0)]
        step = np.where(real[:, :, None], step, -1).reshape(len(live), -1)
        step.sort(1)
        step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
        step = np.where(seen[live[:, None], step], -1, step)
        seen[live[:, None], step] = True
        own = queries[live]
        new = norms[step] + (own**2).sum(1)[:, None] - 2 * np.einsum("ijk,ik->ij", points[step], own)
        new = np.where(step < 0, np.inf, np.maximum(new, 0))
        ids, distance = np.concatenate([found[live], step], 1), np.concatenate([far[live], new], 1)
        over = np.concatenate([done[live], np.zeros(step.shape, bool)], 1)
        order = np.argsort(distance, 1, kind="stable")[:, :beam]
        found[live], far[live], done[live] = (np.take_along_axis(x, order, 1) for x in (ids, distance, over))
    return found, far


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, far: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to `degree` diverse neighbours for each point of `own`, out of `near` at squared distances `far`."""
    if len(own) > 512:  # bounds the table of distances between candidates
        halves = (slice(None, len(own) // 2), slice(len(own) // 2, None))
        return np.concatenate([prune(points, own[h], near[h], far[h], degree) for h in halves])
    order = np.argsort(far, 1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    alive = np.isfinite(far) & (near != own[:, None]) & (near >= 0)
    chosen, row = np.full((len(own), degree), -1), np.arange(len(own))
    candidates = points[near]
    norms = (candidates**2).sum(2)
    between = norms[:, :, None] + norms[:, None] - 2 * candidates @ candidates.transpose(0, 2, 1)
    for k in range(degree):
        first = alive.argmax(1)
        some = alive[row, first]
        if not some.any():
            break
        chosen[some, k] = near[row, first][some]
        alive &= ~(some[:, None] & (RELAXED**2 * between[row, first] <= far))
        alive[row, first] = False
    return chosen


def all_entries(edges: np.ndarray, entries: np.ndarray, present: np.ndarray) -> np.ndarray:
    """`entries` and as many more points as it takes to reach every one of the `present` points from them."""
    missed = np.zeros(len(edges) + 1, bool)  # the last place stands for "none"
    missed[present] = True
    found, step = [*entries], np.asarray(entries)
    while True:
        while len(step):
            missed[step] = False
            step = np.unique(edges[step])
            step = step[missed[step]]
        rest = np.flatnonzero(missed)
        if not len(rest):
            return np.array(found)
        led_to = np.zeros(len(missed), bool)
        led_to[edges[rest]] = True
        heads = rest[~led_to[rest]]  # no other missed point leads to these
        step = heads if len(heads) else rest[:1]
        found += step.tolist()


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each of the distinct `points` (-1: none) and the points where searches start."""
    edges = np.full((len(points), DEGREE), -1)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(0).permutation(len(points))
    order = np.concatenate([[entry], order[order != entry]])
    start, entries = 1, order[:1]
    while start < len(order):
        batch = order[start : start + max(1, min(start, 512))]
        near, far = beam_search(points, edges, entries, points[batch])
        edges[batch] = prune(points, batch, near, far)
        start += len(batch)
        a, b = np.repeat(batch, DEGREE), edges[batch].ravel()
        a, b = a[b >= 0], b[b >= 0]
        turned = np.unique(b)  # they get edges back, and are pruned again
        old = edges[turned]
        x, y = np.concatenate([b, np.repeat(turned, DEGREE)]), np.concatenate([a, old.ravel()])
        x, y = x[y >= 0], y[y >= 0]
        distance = ((points[x] - points[y]) ** 2).sum(1)
        by = np.lexsort((distance, x))
        x, y, distance = x[by], y[by], distance[by]
        place = np.arange(len(x)) - np.searchsorted(x, x)
        few = place < 2 * DEGREE
        slot = np.searchsorted(turned, x[few])
        near, far = np.full((len(turned), 2 * DEGREE), -1), np.full((len(turned), 2 * DEGREE), np.inf)
        near[slot, place[few]], far[slot, place[few]] = y[few], distance[few]
        edges[turned] = prune(points, turned, near, far)
        entries = all_entries(edges, order[:1], order[:start])
    return edges, entries


def _graph(group: pa.Table) -> pa.Table:
    """A shard's graph as one row: distinct vectors, edges, entries, and the ids in the vectors' order."""
    group = group.combine_chunks()
    vectors, ids = matrix(group.column("vector").chunk(0)), np.asarray(group.column("id"))
    order = np.lexsort((ids, *vectors.T[::-1]))
    vectors, ids = vectors[order], ids[order]
    new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)])
    edges, entries = build_graph(vectors[new])
    return pa.table({"shard": group.column("shard")[:1], "size": group.column("size")[:1],
                     "points": pa.array([vectors[new].tobytes()], pa.binary()), "edges": pa.array([edges.astype("<i4").tobytes()], pa.binary()),
                     "entries": pa.array([entries.tolist()], pa.list_(pa.int32())), "ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()),
                     "starts": pa.array([np.flatnonzero(new).astype("<i4").tobytes()], pa.binary())})


def _search(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """Each query's nearest rows of a shard, other than its own."""
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1).to_pylist()[0]
            points = np.frombuffer(r["points"]).reshape(-1, r["size"])
            edges = np.frombuffer(r["edges"], "<i4").reshape(-1, DEGREE).astype(np.int64)
            entries, ids, starts = np.array(r["entries"]), np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["starts"], "<i4")
            count = np.minimum(np.diff(np.append(starts, len(ids))), nearest + 1)
            for start in range(0, len(r["query_ids"]), STEP):
                own = np.array(r["query_ids"][start : start + STEP])
                queries = np.frombuffer(b"".join(r["vectors"][start : start + STEP])).reshape(-1, r["size"])
                found, _ = beam_search(points, edges, entries, queries)
                query, place = np.nonzero(found >= 0)
                point = found[query, place]
                distance = np.sqrt(((points[point] - queries[query]) ** 2).sum(1))
                copies = count[point]
                at = np.repeat(starts[point] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                query, distance, vec = np.repeat(query, copies), np.repeat(distance, copies), ids[at]
                other = vec != own[query]
                query, distance, vec = query[other], distance[other], vec[other]
                order = np.lexsort((vec, distance, query))
                query, distance, vec = query[order], distance[order], vec[order]
                few = np.arange(len(query)) - np.searchsorted(query, query) < nearest
                yield pa.record_batch({"query_id": own[query[few]], "vec_id": vec[few], "score": distance[few]})


def nearest_neighbours(df: DataFrame, is_query: Column, nearest: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `nearest` rows found for each row where `is_query` holds, by Euclidean distance in doubles.

    Returns (query_id, rank from 1, vec_id, score: the distance), nearest first and ties by the
    smaller id. A query meets all rows but those with its own id. Rows without an id, and vectors that are
    null, empty, zero or hold a null, NaN or infinity, take no part; vectors meet those of their own
    length only. If fewer rows are there, all of them are returned. Other columns are ignored.
    """
    columns = {"id": F.col(id_column).cast("long"), "query": F.coalesce(is_query, F.lit(False))}
    rows = usable_vectors(df.filter(F.col(id_column).isNotNull()), vector_column, **columns)
    rows = stored(rows.withColumn("size", F.expr("cast(octet_length(vector) / 8 as int)")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, groups = -(-total // SHARD) or 1, -(-asked // QUERIES) or 1

    shard = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int").alias("shard")

    def graph(group: pa.Table) -> pa.Table:
        return _graph(group)

    graphs = stored(rows.select("id", "vector", "size", shard).groupBy("shard", "size").applyInArrow(
        graph, "shard int, size int, points binary, edges binary, entries array<int>, ids binary, starts binary"), "shard-graphs")
    group = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(groups))
    queries = (rows.filter("query").groupBy("size", group.alias("group"))
               .agg(F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("vectors"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    # The queries grow by the number of shards after they are measured, so the planner would broadcast them at any size.
    # Both sides meet where the shard is: no graph is copied for a further group of queries, and tasks grow with the shards.
    place = ["shard", "size"]
    found = (queries.repartition(shards, *place).join(graphs.repartition(shards, *place).hint("merge"), place)
             .mapInArrow(partial(_search, nearest=nearest), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= nearest)
