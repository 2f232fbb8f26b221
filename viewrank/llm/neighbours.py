"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

A tree halves the vectors again and again: at each node by the plane between two
vectors drawn at random, moved so that half of them lie on either side.  A query walks all trees at once
with one priority queue.  It always follows the most promising open branch of any tree,
that is the one whose planes it crosses by the least, until it has seen enough leaves.
The vectors in these leaves are then ranked by their exact cosine.  How many leaves are enough
is measured on the fitting sample, whose true neighbours are known: vectors in tight groups
need few, vectors whose nearest are hardly nearer than others need a large share.  Neighbours
in the whole table are nearer than those in a sample of it, so they take no more.

The planes are fitted on a bounded sample of ``SAMPLE`` vectors and broadcast; every vector is
indexed.  Equal vectors are one entry with their smallest ids, so a vector that makes up a
third of the table fills no leaf.  Leaves and queries meet in groups of leaves of bounded
size; a query comes to a group once, with its leaves there, and gets only its best few back.

Defined results: vectors that are null, zero or hold null or non-finite components take no
part, nor do those whose length differs from the most frequent one; ties go to the
smaller id; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.storage import map_batches, stored

TREES, LEAF, SAMPLE = 12, 64, 30_000
PROBES, RECALL = 400, 0.97  # sampled queries, and the share of their neighbours that has to be found
GROUP_ROWS = 40_000  # leaf entries that are searched together


class Forest:
    """Complete binary trees of planes; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.depth, dims = depth, sample.shape[1]
        self.planes = np.zeros((trees, 2**depth - 1, dims), np.float32)
        self.offsets = np.zeros((trees, 2**depth - 1), np.float32)
        for tree in range(trees):
            inside = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = inside.pop(node)
                if len(rows) > 1:
                    a, b = sample[draw.choice(rows, 2, replace=False)]
                    plane = a - b if (a != b).any() else draw.normal(size=dims)
                else:
                    plane = draw.normal(size=dims)
                self.planes[tree, node] = plane / np.linalg.norm(plane)
                side = sample[rows] @ self.planes[tree, node]
                self.offsets[tree, node] = np.median(side) if len(rows) else 0
                right = side > self.offsets[tree, node]
                inside[2 * node + 1], inside[2 * node + 2] = rows[~right], rows[right]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, numbered through the forest."""
        out = np.empty((len(rows), len(self.planes)), np.int64)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets, strict=True)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", rows, planes[node]) > offsets[node])
            out[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return out

    def crossings(self, query: np.ndarray) -> np.ndarray:
        """For each leaf, the widest margin on the way to it: :meth:`search` reaches the leaves in this order."""
        margins = self.planes @ query - self.offsets
        crossed = np.zeros((len(self.planes), 1), np.float32)
        for level in range(self.depth):
            here = margins[:, 2**level - 1 : 2 ** (level + 1) - 1]
            # the left child is the far one where the margin is positive
            left, right = (np.where(far, np.maximum(crossed, np.abs(here)), crossed) for far in (here > 0, here <= 0))
            crossed = np.stack([left, right], axis=2).reshape(len(crossed), -1)
        return crossed.ravel()

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves that the shared queue reaches."""
        first_leaf, found = 2**self.depth - 1, []
        margins = self.planes @ query - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        while queue and len(found) < leaves:
            crossed, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(margins[tree, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(crossed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append(node - first_leaf + tree * 2**self.depth)
        return found


def leaves_to_see(forest: Forest, sample: np.ndarray, k: int = 5) -> int:
    """How many leaves a query has to see to find ``RECALL`` of its ``k`` nearest, measured on the sample."""
    k = min(k, len(sample) - 1)
    if k < 1:
        return len(forest.planes) * 2**forest.depth
    asked = np.arange(min(PROBES, len(sample)))
    score = sample[asked] @ sample.T
    score[asked, asked] = -np.inf
    near = np.argpartition(-score, k - 1, axis=1)[:, :k]
    needed = []
    for query, homes in zip(asked, forest.leaves(sample[near.ravel()]).reshape(*near.shape, -1), strict=True):
        crossed = forest.crossings(sample[query])
        needed += np.searchsorted(np.sort(crossed), crossed[homes].min(axis=1), side="right").tolist()
    return int(np.quantile(needed, RECALL, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col="vec_id", vector_col="embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query``, its ``k`` nearest others found."""
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks")).where(usable(F.col("v")))
    dims = given.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    given = given.where(F.size("v") == (dims[0] if dims else 0))
    # equal vectors become one entry that knows its k + 1 smallest ids
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    entries = given.select("id", "v", place.alias("place")).where(F.col("place") <= k + 1)
    entries = stored(entries.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("entry", F.col("ids")[0]))
    asking = stored(given.where("asks").join(entries.select("v", "entry"), "v").select(F.col("id").alias("query_id"), "entry"))

    n = entries.count()
    sample = entries.select("v").orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).toArrow()["v"] if n else None
    rows = _unit(_matrix(sample)) if n else np.zeros((0, 1))
    depth = max(0, int(np.ceil(np.log2(max(1, min(n / LEAF, len(rows) / 8))))))
    fitted = Forest(rows.astype(np.float32), depth)
    enough = leaves_to_see(fitted, rows.astype(np.float32), k)
    forest = vectors.sparkSession.sparkContext.broadcast(fitted)
    groups = max(1, n * TREES // GROUP_ROWS)

    def place_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = forest.value.leaves(_unit(_matrix(batch.column(1))).astype(np.float32)).ravel()
        again = np.repeat(np.arange(batch.num_rows), TREES)
        return pa.RecordBatch.from_arrays(
            [pa.array(leaves % groups), pa.array(leaves), batch.column(0).take(pa.array(again)), batch.column(1).take(pa.array(again))],
            names=["part", "leaf", "entry", "v"],
        )

    def walk(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, leaves, again = [], [], []
        for row, query in enumerate(_unit(_matrix(batch.column(1))).astype(np.float32)):
            found = np.array(forest.value.search(query, enough), np.int32)
            found = found[np.argsort(found % groups, kind="stable")]
            met, starts = np.unique(found % groups, return_index=True)
            parts += met.tolist()
            leaves += np.split(found, starts[1:])
            again += [row] * len(met)
        columns = [pa.array(parts, pa.int64()), pa.array(leaves, pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(
            [*columns, *(batch.column(i).take(pa.array(again, pa.int64())) for i in (0, 1))], names=["part", "leaves", "entry", "v"]
        )

    def rerank(queries: pa.Table, inside: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and inside.num_rows:
            # an entry lies in one leaf of each tree, and several of them can be in this group
            ids, first, place = np.unique(inside["entry"].to_numpy(), return_index=True, return_inverse=True)
            leaf, vectors = inside["leaf"].to_numpy(), _matrix(inside["v"].take(pa.array(first)))
            norms, names, wanted = np.linalg.norm(vectors, axis=1), queries["entry"].to_numpy(), _matrix(queries["v"])
            for q, leaves in enumerate(queries["leaves"]):
                open_leaves = np.zeros(TREES * 2**depth, bool)
                open_leaves[leaves.values.to_numpy()] = True
                seen = np.zeros(len(ids), bool)
                seen[place[open_leaves[leaf]]] = True
                at = np.flatnonzero(seen)
                score = np.einsum("ij,j->i", vectors[at], wanted[q]) / (norms[at] * np.linalg.norm(wanted[q]))
                best = np.lexsort((ids[at], -score))[: k + 1]
                out += zip([int(names[q])] * len(best), ids[at][best].tolist(), score[best].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "entry": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    entry = f"entry long, v {entries.schema['v'].dataType.simpleString()}"
    vectors_of = entries.select("entry", "v")
    queries = asking.select("entry").distinct().join(vectors_of, "entry")
    met = (
        map_batches(queries, walk, f"part long, leaves array<int>, {entry}")
        .groupBy("part")
        .cogroup(map_batches(vectors_of, place_entries, f"part long, leaf long, {entry}").groupBy("part"))
        .applyInArrow(rerank, "query long, entry long, score double")
    )
    pairs = met.groupBy("query", "entry").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    best = pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    named = best.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    few = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    named = named.withColumn("place", F.row_number().over(few)).where(F.col("place") <= k + 1)
    lists = named.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = asking.join(lists, asking["entry"] == lists["query"]).withColumn(
        "near", F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    )
    return others.select("query_id", F.posexplode("near").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("x.vec_id").alias("vec_id"), F.col("x.score").alias("score")
    )
