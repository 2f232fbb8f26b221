"""Nearest vectors against brute force: exact scores and order, and the share that is found."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewrank.llm import neighbours


def brute_force(rows, queries, k=5):
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = vectors @ vectors[np.searchsorted(ids, q)]
        order = np.lexsort((ids, -score.round(12)))
        out[q] = [(int(ids[i]), float(score[i])) for i in order if ids[i] != q][:k]
    return out


def recall(found, truth):
    hits = sum(len({v for v, _ in truth[q]} & {r.vec_id for r in found if r.query_id == q}) for q in truth)
    return hits / sum(map(len, truth.values()))


def test_odd_vectors_and_copies(spark):
    draw = np.random.default_rng(3)
    rows = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(400)}
    rows |= {i: rows[7] for i in range(400, 700)}  # many copies of one vector
    odd = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8), (1100, [float("inf")] + [1.0] * 7), (1150, [1.0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    truth = brute_force(rows, [i for i in rows if i % 50 == 0])
    for q, near in truth.items():
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [v for _, v, _ in mine] == [v for v, _ in near]
        assert np.allclose([s for *_, s in mine], [s for _, s in near])
    assert {r.query_id for r in found} == set(truth)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows)] == [(1, 2), (2, 1)]
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_recall_on_the_embeddings_table(spark, tables_root):
    table = spark.read.parquet(os.path.join(tables_root, "sf0.1", "embeddings.parquet"))
    rows = {r.vec_id: r.embedding for r in table.collect()}
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    share = recall(found, brute_force(rows, [i for i in rows if i % 50 == 0]))
    assert share >= 0.95, share


def unit_vectors(draw, rows, spread=None):
    """Random directions, or groups of fifty around common centres."""
    vectors = draw.normal(size=(rows, 64))
    if spread is not None:
        vectors = np.repeat(vectors[: rows // 50], 50, axis=0) + spread * vectors
    vectors = vectors[draw.permutation(rows)].astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("spread, most", [(None, 1.0), (0.3, 0.01)])
def test_leaves_follow_the_data_and_recall_holds_in_larger_forests(spread, most):
    vectors = unit_vectors(np.random.default_rng(8), 50_000, spread)  # without groups: the hardest case
    depth, hits = 10, 0
    forest = neighbours.Forest(vectors[:30_000], depth)
    enough = neighbours.leaves_to_see(forest, vectors[:30_000])
    assert enough <= most * neighbours.TREES * 2**depth
    leaves = forest.leaves(vectors)
    for q in range(0, 50_000, 1000):
        near = np.argsort(-(vectors @ vectors[q]))[1:6]
        hits += np.isin(leaves[near], forest.search(vectors[q], enough)).any(axis=1).sum()
    assert hits / 250 >= 0.9, (hits / 250, enough)


def test_search_reaches_leaves_by_the_widest_margin_crossed():
    vectors = unit_vectors(np.random.default_rng(4), 500)
    forest = neighbours.Forest(vectors, 4)
    for query in vectors[:20]:
        crossed = forest.crossings(query)
        order = forest.search(query, len(crossed))
        assert sorted(order) == list(range(len(crossed)))
        assert (np.diff(crossed[order]) >= 0).all()
