"""Exchanging packed keys between chunks of documents and buckets of keys.

Corpus-wide counts over hundreds of millions of tokens are too many rows to shuffle one
by one.  Here a *chunk* of documents sends its distinct keys (64-bit hashes) as sorted
arrays, one row per bucket of the key space, and gets the answers back in the same
order.  Spark shuffles and groups the rows; numpy works inside a group.  Every chunk
sends a key once, so a frequent key costs a bucket no more than one entry per chunk, and
the number of buckets follows the number of keys, which bounds a bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BUCKET_KEYS = 400_000  # keys in a bucket, on average


def buckets_for(keys: int) -> int:
    """How many buckets hold ``keys`` keys."""
    return max(1, -(-int(keys) // BUCKET_KEYS))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted ``keys`` fall into, each with its stretch of keys."""
    if not len(keys):
        return
    number = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(number, prepend=np.uint64(buckets)))
    for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(number[start]), slice(int(start), int(end))


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The arrays in a column of binary values, end to end."""
    return np.frombuffer(b"".join(value.as_py() or b"" for value in column), kind)


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    """Rows of Python values as an Arrow table."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
