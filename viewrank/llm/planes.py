"""Token ids in compressed plane files, written and read by Spark.

A file holds shards of whole documents in ascending id order.  A shard's ids are cut
into blocks of 65,536.  Each block is transposed: all first bytes, then all second
bytes and so on (or all lowest bits, next bits, ...), which puts the nearly constant
high bytes together, and each plane is compressed with zstandard.  The shard's chunk
index says where each plane starts, so a reader can open any block alone.

The container is a Parquet folder without further compression.  Spark's own writer
commits it, so a lost executor or a repeated task never leaves a part of a file.

Defined results: a null text is read as empty and holds the end id only; repeated
document ids stand next to each other; an empty table gives an empty folder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.llm.vocabularies import SpacelessBpe

BLOCK = 1 << 16  # ids in a block
SHARD = 1 << 20  # ids after which a shard ends with its document
SCHEMA = (
    "part int, shard int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "bits boolean, chunks array<long>, data binary"
)


def split_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of a block of unsigned 32-bit ids."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def join_planes(planes: list[bytes], size: int, bits: bool = False) -> np.ndarray:
    """The block of ``size`` ids that :func:`split_planes` took apart."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if bits:
        rows = np.unpackbits(rows, axis=0, count=size)
        rows = np.packbits(rows, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


def pack(ids: np.ndarray, bits: bool = False) -> tuple[list[int], bytes]:
    """The chunk index and the compressed planes of a shard's ids."""
    press = zstandard.ZstdCompressor(level=3)
    chunks = [press.compress(p) for i in range(0, len(ids), BLOCK) for p in split_planes(ids[i : i + BLOCK], bits)]
    return np.cumsum([0, *map(len, chunks)]).tolist(), b"".join(chunks)


def unpack_block(chunks: list[int], data: bytes, n_ids: int, block: int, bits: bool = False) -> np.ndarray:
    """The ids of one block of a shard."""
    opener, n = zstandard.ZstdDecompressor(), 32 if bits else 4
    at = range(block * n, block * n + n)
    planes = [opener.decompress(data[chunks[i] : chunks[i + 1]]) for i in at]
    return join_planes(planes, min(BLOCK, n_ids - block * BLOCK), bits)


def write_ids(
    docs: DataFrame, coder: SpacelessBpe, end_id: int, folder: str, id_col="doc_id", text_col="text", bits: bool = False
) -> None:
    """Encode each whole text, end it with ``end_id`` and write all ids in order of ``id_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    end = np.array([end_id], np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int] = []
        rows: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal shard, before, keys, rows
            ids = np.frombuffer(b"".join(rows), np.int32)
            chunks, data = pack(ids, bits)
            lengths = [len(row) // 4 for row in rows]
            values = (part, shard, before, len(ids), keys, lengths, bits, chunks, data)
            shard, before, keys, rows = shard + 1, before + len(ids), [], []
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields, strict=True)], schema=fields)

        size = 0
        for batch in batches:
            keys_in = batch.column(0).to_pylist()
            for i in range(0, len(keys_in), 1000):
                texts = [t or "" for t in batch.column(1)[i : i + 1000].to_pylist()]
                for key, row in zip(keys_in[i : i + 1000], shared.value.encode_texts(texts), strict=True):
                    keys.append(key)
                    rows.append(row + end)
                    size += len(row) // 4 + 1
                    if size >= SHARD:
                        yield flush()
                        size = 0
        if keys:
            yield flush()

    longs = pa.list_(pa.int64())
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.bool_(), longs, pa.binary())
    fields = pa.schema([(c.split()[0], k) for c, k in zip(SCHEMA.split(", "), kinds, strict=True)])
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all before it.

    Each write task's ids follow those of the tasks before it.  The running sum over
    tasks needs one row per task.
    """
    shards = spark.read.schema(SCHEMA).parquet(folder)
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                n, bits = row["n_ids"], row["bits"]
                blocks = [unpack_block(row["chunks"], row["data"], n, b, bits) for b in range(-(-n // BLOCK))]
                ends = np.cumsum([0, *row["lengths"]])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(blocks).astype(np.int64)))
                starts = pa.array(row["part_base"] + row["before"] + ends[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), starts, ids], names=["doc_id", "start", "ids"])

    placed = shards.join(parts.withColumnRenamed("base", "part_base"), "part")
    return placed.mapInArrow(run, "doc_id long, start long, ids array<long>")


def id_checksums(read: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the CRC-32 is over little-endian 32-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in batch.column("ids")]
            sizes = batch.column("ids").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), sizes, pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
