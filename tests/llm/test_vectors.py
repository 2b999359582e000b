"""Vector operators against brute force, on random vectors."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockledger.llm import neardup
from stockledger.llm.annsearch import nearest_neighbours
from stockledger.llm.neardup import near_duplicates


def _vectors():
    draw = np.random.default_rng(3)
    points = draw.normal(size=(300, 8))
    points[100:140] = points[:40] + draw.normal(size=(40, 8)) * 0.05
    points[140:150] = points[0]
    return points.astype(np.float32).astype(float)


def _frame(spark):
    rows = [(k, v.tolist(), k % 2 if k < 140 else 0) for k, v in enumerate(_vectors())]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, rows[0][1], None)]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")


def test_near_duplicates_lose_no_link(spark):
    points = _vectors()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.array([k % 2 if k < 140 else 0 for k in range(300)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_duplicates(_frame(spark)).collect()}
    assert [found[k].n_links for k in range(300)] == linked.sum(1).tolist()
    assert all(found[k].component_id == k and found[k].kept and not found[k].n_links for k in (900, 901, 902, 903))


def test_near_duplicates_over_many_blocks_are_those_of_one(spark, monkeypatch):
    whole = sorted(near_duplicates(_frame(spark)).collect())
    monkeypatch.setattr(neardup, "BLOCK", 40)
    monkeypatch.setattr(neardup, "LIST", 10)
    assert sorted(near_duplicates(_frame(spark)).collect()) == whole


def test_a_vector_is_placed_once_however_many_lists_it_probes():
    points = np.random.default_rng(4).normal(size=(2000, 16))
    batch = pa.record_batch({"label": [0] * 2000, "size": [16] * 2000, "id": range(2000), "copies": [1] * 2000,
                             "vector": pa.array([p.tobytes() for p in points], pa.binary())})
    placed = pa.Table.from_batches(neardup._placed([batch], SimpleNamespace(value={16: neardup.Quantiser(points, 100)}), 0.98))
    assert placed.column("id").to_pylist() == list(range(2000))
    assert len(placed.column("probes").combine_chunks().flatten()) > 2 * 2000


def test_search_finds_nine_of_ten_neighbours(spark):
    points = _vectors()
    rows = nearest_neighbours(_frame(spark).filter("vec_id != 903"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 300, 20):
        distance = np.linalg.norm(points - points[query], axis=1)
        distance[query] = np.inf
        want = set(np.lexsort((np.arange(300), distance))[:10].tolist())
        hits += len(want & {r.vec_id for r in rows if r.query_id == query})
    assert len(rows) == 150 and hits >= 135


def test_search_sends_no_queries_through_the_driver(spark):
    found = nearest_neighbours(_frame(spark), F.col("vec_id") % 20 == 0)
    assert found.count() > 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_reaches_groups_far_apart(spark):
    """Two groups without any vector between them: each query finds the ones of its own group."""
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.normal(size=(500, 32)), draw.normal(size=(500, 32)) + 50])
    rows = [(k, v.tolist(), "clash", "clash") for k, v in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, shard string")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 1000, 50):
        distance = np.linalg.norm(points - points[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 10 * 20


def test_search_of_small_tables_returns_every_candidate(spark):
    draw = np.random.default_rng(2)
    for _ in range(3):
        points = draw.normal(size=(8, 4)) * (1, 1, 1, 30)
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, embedding array<double>")
        found = sorted(nearest_neighbours(table, F.col("vec_id") == 0).collect(), key=lambda r: r["rank"])
        distance = np.linalg.norm(points - points[0], axis=1)
        assert [r.vec_id for r in found] == sorted(range(1, 8), key=lambda k: distance[k])
    assert nearest_neighbours(table.filter("vec_id < 0"), F.lit(True)).count() == 0
    assert near_duplicates(table.withColumn("label", F.lit(1)).filter("vec_id < 0")).count() == 0


def test_search_breaks_ties_by_the_smaller_id(spark):
    rows = [(k, [float(k % 2), 1.0]) for k in range(30)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 4).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [0, 2, 6, 8, 10, 12, 14, 16, 18, 20]
