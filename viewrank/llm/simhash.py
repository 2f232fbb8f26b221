"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint takes the majority of each bit over the hashes of its word
shingles.  Fingerprints that differ in few bits are linked, and documents that are
linked directly or through others form a component.

Links are found by distances to fixed reference fingerprints, the pivots: two
fingerprints within ``d`` bits of each other lie within ``d`` of each other's distance
to every pivot.  This is used twice.

* The 64 bits are cut into ``d + 2`` blocks.  Two linked fingerprints agree on at
  least two blocks, so over these blocks their distances to all pivots are *equal*.
  There is one table per pair of blocks, and its rows meet by these distances.
* Of the rows that meet, pairs whose distances over all bits differ by more than
  ``d`` for any pivot are discarded, and the others are verified bit by bit.

Equal fingerprints are one row from the start, and a bucket returns a spanning tree of
its links instead of all pairs.  A bucket of very many different fingerprints is cut by
further blocks until its parts are small, which loses no link.

Defined results: a null text or one without words has fingerprint zero and is linked
like any other; a text of fewer words than a shingle is one shingle; a document
without an id gets a fingerprint but no component of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.components import connected_components
from viewrank.llm.storage import map_batches, numbered, stored

SHINGLE, MAX_BITS, HASH_SEED = 3, 3, 42
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") for i in range(12)]
PAIRWISE = 1024  # fingerprints that are compared with each other at once


def fingerprint(words: list[bytes], shingle: int = SHINGLE) -> int:
    """The bits set in more than half of the shingles' hashes."""
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col="doc_id", text_col="text", shingle: int = SHINGLE) -> DataFrame:
    """``id_col, fingerprint`` (a signed 64-bit integer) of every document."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = ((t.as_py() or "").encode().lower().split() for t in batch.column(1))
        prints = np.array([fingerprint(words, shingle) for words in texts], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), step, f"`{id_col}` {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def table_keys(bits: Column, max_bits: int = MAX_BITS) -> Column:
    """One key per pair of blocks: the distances to all pivots over these blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(i, j)) for i, j in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, pair in enumerate(combinations(blocks, 2)):
        mask = F.lit(_signed(sum(pair)))
        distances = [F.bit_count(bits.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(mask)) for p in PIVOTS]
        keys.append(F.xxhash64(F.lit(number), *distances))
    return F.array(*keys)


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j`` of all fingerprints within ``max_bits`` of each other."""
    table = np.bitwise_count(prints[:, None] ^ np.array(PIVOTS, np.uint64)).astype(np.int8)
    left, right = [], []
    for start in range(0, len(prints), 128):
        near = np.ones((min(128, len(prints) - start), len(prints)), bool)
        for column in table.T:
            near &= np.abs(column[start : start + 128, None] - column) <= max_bits
        i, j = np.nonzero(near)
        i += start
        true = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
        left.append(i[true])
        right.append(j[true])
    return np.concatenate(left), np.concatenate(right)


def spanning_links(prints: np.ndarray, max_bits: int, free: tuple[int, ...] = tuple(range(64))) -> list[tuple[int, int]]:
    """Pairs of places that connect exactly what chains of links connect."""
    if len(prints) > PAIRWISE:
        found = []
        for block in np.array_split(np.array(free), max_bits + 1):  # linked prints agree on one of these
            values = prints & np.uint64(sum(1 << int(b) for b in block))
            order = np.argsort(values, kind="stable")
            rest = tuple(b for b in free if b not in set(block.tolist()))
            for run in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
                if len(run) > 1:
                    found += [(run[i], run[j]) for i, j in spanning_links(prints[run], max_bits, rest)]
        return found
    i, j = close_pairs(prints, max_bits)
    label = np.arange(len(prints))
    while len(i) and (label[i] != label[j]).any():
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
    return [(n, int(root)) for n, root in enumerate(label) if root != n]


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u, v`` between the ``first`` ids of different fingerprints; rows are ``fingerprint, first``."""

    def links(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits, first = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in range(3))
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
        sizes = np.diff(starts, append=len(keys))
        found = []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            at = slice(start, start + size)
            found += [(first[at][i], first[at][j]) for i, j in spanning_links(bits[at].view(np.uint64), max_bits)]
        if found:
            u, v = np.array(found, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows whose key may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1].column(0)[-1].as_py() != keys[0]):
                yield from links([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield from links(held)

    rows = prints.select(F.explode(table_keys(F.col("fingerprint"), max_bits)).alias("key"), "fingerprint", "first")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "u long, v long")


def near_duplicates(
    docs: DataFrame, id_col="doc_id", text_col="text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col, fingerprint, component_id``: the smallest id that links lead to, itself included."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    groups = prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("first"))
    groups = stored(groups)
    components = connected_components(linked_prints(groups, max_bits))
    named = groups.join(components, groups["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def one_per_component(docs: DataFrame, id_col="doc_id", text_col="text", **options) -> DataFrame:
    """One row of ``docs`` for each component: that of the smallest id, or of none if no row has one.

    Ids can be null or repeat, so rows are told apart by a number that is stored with them.
    """
    rows = numbered(docs)
    named = rows.select("row", F.col("doc")[id_col].alias("id"))
    found = near_duplicates(rows.select("row", F.col("doc")[text_col].alias("text")), "row", "text", **options)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = found.join(named, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
