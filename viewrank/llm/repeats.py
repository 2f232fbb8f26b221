"""Exact removal of long strings that occur earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
of smaller id, or earlier in the same one.  Matches never cross documents.

**Suffix sort.**  Suffixes of a text are ordered by a merge sort that compares two of
them in a logarithmic number of steps: prefix polynomial hashes tell whether two
stretches are equal, and a binary search finds how far two suffixes agree.  Strings
that turn out equal are next to each other, and are verified byte by byte.

**Spreading it.**  All suffixes of a corpus can't meet in one place.  Each string of
``LENGTH`` bytes is filed under its *anchor*, the part of ``GRAM`` bytes with the smallest hash
in it, so equal strings are filed alike.  Neighbouring strings mostly share their
anchor and travel as one run.

1. Runs send the hash of their anchor and a digest of their text to buckets, equal ones once
   per chunk.  A run whose whole text was filed before is removed at once; one whose anchor stands in no
   other text is left alone.  This settles nearly everything.
2. The text of the other runs goes to buckets, which sort its suffixes and return
   the later copies.  An anchor found in more than ``CROWDED`` different texts is split: its strings
   are filed under their own hashes, each once per chunk.

Digests are two polynomial hashes modulo different primes with random bases, next to
the anchor's 64-bit hash.

Defined results: a null text is read as empty; texts shorter than ``LENGTH`` stay whole; of
repeated rows with one id the first stored counts as earlier; rows without an id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.exchange import buckets_for, by_bucket, joined, mixed, table
from viewrank.llm.katz import ddl
from viewrank.llm.storage import stored

LENGTH, GRAM = 100, 32
SEGMENT = 1 << 19  # string starts looked at together
CHUNK_BYTES = 2 << 20
CROWDED = 500  # different texts around one anchor that are compared in one place
FINER = 16  # buckets for comparing texts per bucket for filing runs, since each run holds many strings
UNIQUE, COPY, COMPARE, SPLIT = 0, 1, 2, 3

_draw = np.random.default_rng(100)
BASE = np.uint64(0x9E3779B97F4A7C15)
PRIMES = (2_147_483_647, 2_147_483_629)
PRIME_BASES = _draw.integers(1 << 20, 1 << 30, 2).tolist()


def _powers(base: int, size: int, prime: int | None = None) -> np.ndarray:
    if prime is None:
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
    out = np.ones(1, np.uint64)
    while len(out) < size:  # doubling keeps every product below 2**62
        out = np.r_[out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)]
    return out[:size]


class PrefixHashes:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self, text: np.ndarray):
        size = len(text) + 1
        self._up = _powers(int(BASE), size)
        self._down = _powers(pow(int(BASE), -1, 1 << 64), size)
        self._sums = np.r_[np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self._up[:-1])]

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._down[start]


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` agree on, up to ``most``, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(text: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of the suffixes at ``at`` within each group, by their first ``LENGTH`` bytes; ties keep their order.

    ``group`` is sorted.  All groups are merged side by side, in runs of 1, 2, 4 and so on:
    each suffix finds its place in the neighbouring run by binary search.
    """
    start = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - start
    order, width = np.arange(len(at)), 1
    while (busy := np.flatnonzero(size > width)).size:
        first, place = start[busy], busy - start[busy]
        pair = place - place % (2 * width)  # where the two runs to merge begin
        right = place - pair >= width
        low = first + np.where(right, pair, np.minimum(pair + width, size[busy]))
        high = first + np.where(right, pair + width, np.minimum(pair + 2 * width, size[busy]))
        other, mine = low.copy(), order[busy]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            a, b = at[order[middle]], at[mine[open_]]
            agree = common_extension(hashes, a, b)
            tie, end = agree == LENGTH, np.minimum(agree, LENGTH - 1)
            before = np.where(tie, right[open_], text[a + end] < text[b + end])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[first + pair + (place - pair - np.where(right, width, 0)) + (low - other)] = mine
        order, width = merged, 2 * width
    return order


def later_copies(text: np.ndarray, at: np.ndarray, group: np.ndarray, rank: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which of the strings at ``at`` equal another of their group that ranks before them."""
    order = np.lexsort((*rank[::-1], group))
    at, group = at[order], group[order]
    hashes = PrefixHashes(text)
    sorted_ = sort_suffixes(text, hashes, at, group)
    place, same = at[sorted_], np.zeros(len(at), bool)
    near = np.flatnonzero(group[1:] == group[:-1])
    near = near[hashes.of(place[near], LENGTH) == hashes.of(place[near + 1], LENGTH)]
    view = np.lib.stride_tricks.sliding_window_view(text, LENGTH) if len(text) >= LENGTH else text
    for i in range(0, len(near), 20_000):  # equal hashes are verified
        some = near[i : i + 20_000]
        same[some + 1] = (view[place[some]] == view[place[some + 1]]).all(axis=1)
    found = np.zeros(len(at), bool)
    found[order[sorted_]] = same
    return found


def runs_of(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, last start, anchor, anchor's hash, digest.

    ``ends`` gives for each document where it ends in ``text``; strings lie within one.
    """
    found = []
    size = SEGMENT + LENGTH + 1
    up, down = _powers(int(BASE), size), _powers(pow(int(BASE), -1, 1 << 64), size)
    prime_up = [_powers(b, size, p) for b, p in zip(PRIME_BASES, PRIMES, strict=True)]
    place_bits = np.uint64((1 << 20) - 1)
    for offset in range(0, len(text) - LENGTH + 1, SEGMENT):
        part = text[offset : offset + SEGMENT + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        n = len(part) - LENGTH + 1
        sums = np.r_[np.uint64(0), np.cumsum(part * up[: len(part)])]
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(part) - GRAM + 1])
        least, width = (grams & ~place_bits) | np.arange(len(grams), dtype=np.uint64), 1
        span = LENGTH - GRAM + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:n], least[span - width : span - width + n])
        anchor = (least & place_bits).astype(np.int64)
        starts = np.arange(offset, offset + n)
        inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")]
        change = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]
        first = np.flatnonzero(change)
        last = np.r_[first[1:], n] - 1
        first, last = first[inside[first]], last[inside[first]]
        digest = np.zeros(len(first), np.uint64)
        for powers, prime in zip(prime_up, PRIMES, strict=True):
            total = np.r_[np.uint64(0), np.cumsum(part * powers[: len(part)])]
            value = (total[last + LENGTH] - total[first]) % np.uint64(prime) * powers[size - 1 - first] % np.uint64(prime)
            digest = (digest << np.uint64(31)) | value
        here = anchor[first]
        # an anchor's hash is the smallest of many: hashed again, anchors spread evenly over buckets
        digest = mixed(digest * BASE + (here - first).astype(np.uint64) * np.uint64(512) + (last - first).astype(np.uint64))
        found.append((first + offset, last + offset, here + offset, mixed(grams[here]), digest))
    if not found:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


LONGS = pa.list_(pa.int64())
CHUNK = pa.schema([("chunk", pa.int64()), ("doc_ids", LONGS), ("lengths", LONGS), ("data", pa.binary())])
FILED = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("digests", pa.binary()), ("doc_ids", pa.binary()), ("starts", pa.binary())])
VERDICT = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("verdicts", pa.binary())])
PART = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
     ("kept", pa.binary()), ("offset", pa.int64()), ("open", pa.binary()), ("gone", pa.binary()),
     ("bucket", pa.int32()), ("keys", pa.binary()), ("turns", pa.binary()), ("sizes", pa.binary()), ("starts", pa.binary()),
     ("ranks", pa.binary()), ("text", pa.binary())]
)
LATER = pa.schema([("chunk", pa.int64()), ("starts", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def pack_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Chunks of whole documents with their texts end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, press = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=3)
        for batch in batches:
            keys, texts, size = [], [], 0
            for i in range(batch.num_rows):
                keys.append(batch.column(0)[i].as_py())
                texts.append((batch.column(1)[i].as_py() or "").encode())
                size += len(texts[-1])
                if size >= CHUNK_BYTES or i == batch.num_rows - 1:
                    yield table(CHUNK, [(number, keys, list(map(len, texts)), press.compress(b"".join(texts)))]).to_batches()[0]
                    number, keys, texts, size = number + 1, [], [], 0

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, ddl(CHUNK))


class Texts:
    """A chunk's text, where its documents lie, and its runs in the order of their anchors' hashes."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.doc_ids = np.array([(1 << 63) - 1 if i is None else i for i in row["doc_ids"]], np.int64)
        self.given = row["doc_ids"]
        self.text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)
        self.ends = np.cumsum(row["lengths"])
        self.lengths = np.array(row["lengths"])
        runs = runs_of(self.text, self.ends)
        doc = np.searchsorted(self.ends, runs[0], "right")
        order = np.lexsort((runs[0], self.doc_ids[doc], runs[4], runs[3]))
        self.first, self.last, self.anchor, self.keys, self.digests = (r[order] for r in runs)
        self.doc = doc[order]
        # the earliest run of each text speaks for the others, which are copies of it
        self.lead = np.r_[True, (self.keys[1:] != self.keys[:-1]) | (self.digests[1:] != self.digests[:-1])][: len(order)]


def file_runs(chunks: DataFrame, buckets: int) -> DataFrame:
    """A verdict on every run: unique, a copy, or to be compared with others around its anchor."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                t = Texts(batch.slice(i, 1).to_pylist()[0])
                columns = [c[t.lead] for c in (t.keys, t.digests, t.doc_ids[t.doc], t.first.astype(np.uint32))]
                rows = [(b, t.number, *(c[at].tobytes() for c in columns)) for b, at in by_bucket(columns[0], buckets)]
                yield from table(FILED, rows).to_batches()

    def judge(rows: pa.Table) -> pa.Table:
        sizes = np.array([len(k.as_py()) // 8 for k in rows["keys"]])
        keys, digests = joined(rows["keys"], np.uint64), joined(rows["digests"], np.uint64)
        chunk = np.repeat(rows["chunk"].to_numpy(), sizes)
        order = np.lexsort((joined(rows["starts"], np.uint32), chunk, joined(rows["doc_ids"], np.int64), digests, keys))
        keys, digests = keys[order], digests[order]
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        new_text = new_key | np.r_[True, digests[1:] != digests[:-1]]
        texts = np.add.reduceat(new_text.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
        verdict = np.empty(len(keys), np.uint8)
        verdict[order] = np.where(~new_text, COPY, np.where(texts == 1, UNIQUE, np.where(texts <= CROWDED, COMPARE, SPLIT)))
        ends = np.cumsum(sizes)
        found = [verdict[e - s : e].tobytes() for e, s in zip(ends, sizes, strict=True)]
        return table(VERDICT, list(zip(rows["bucket"].to_pylist(), rows["chunk"].to_pylist(), found, strict=True)))

    return chunks.mapInArrow(send, ddl(FILED)).groupBy("bucket").applyInArrow(judge, ddl(VERDICT))


def cut(text: np.ndarray, starts: np.ndarray, digest: bool) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and what is left (or its SHA-256) when the strings at ``starts`` go."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = text[~gone].tobytes()
    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
    return int(gone.sum()), spans, hashlib.sha256(kept).digest() if digest else kept


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each run of ``size``, end to end."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(int(size.sum()))


def settle(chunks: DataFrame, verdicts: DataFrame, buckets: int, digest: bool) -> DataFrame:
    """Finished documents, open ones with their text, and the texts that must be compared."""

    def part(rows: pa.Table, replies: pa.Table) -> pa.Table:
        t = Texts(rows.to_pylist()[0])
        verdict = np.full(len(t.first), COPY, np.uint8)
        if replies.num_rows:
            verdict[t.lead] = joined(replies.sort_by("bucket")["verdicts"], np.uint8)
        copies, crowded = verdict == COPY, np.flatnonzero(verdict == SPLIT)
        gone = [_spread(t.first[copies], t.last[copies] - t.first[copies] + 1)]
        # strings around a crowded anchor travel alone, each once
        alone = _spread(t.first[crowded], t.last[crowded] - t.first[crowded] + 1)
        if len(alone):
            own = mixed(PrefixHashes(t.text).of(alone, LENGTH))
            again = later_copies(t.text, alone, own, (t.doc_ids[np.searchsorted(t.ends, alone, "right")], alone))
            gone.append(alone[again])
            alone, own = alone[~again], own[~again]
        else:
            own = np.zeros(0, np.uint64)
        runs = np.flatnonzero(verdict == COMPARE)
        keys = np.r_[t.keys[runs], own]
        first, last = np.r_[t.first[runs], alone], np.r_[t.last[runs], alone]
        turns = np.r_[(t.anchor - t.first)[runs], np.zeros(len(alone), np.int64)]
        order = np.argsort(keys, kind="stable")
        keys, first, last, turns = keys[order], first[order], last[order], turns[order]
        doc = np.searchsorted(t.ends, first, "right")

        out, begins = [], t.ends - t.lengths
        gone = np.sort(np.concatenate(gone))
        open_ = np.zeros(len(t.ends), bool)
        open_[doc] = True
        bounds = np.searchsorted(gone, np.r_[begins, len(t.text)])
        for i, key in enumerate(t.given):
            text, starts = t.text[begins[i] : t.ends[i]], gone[bounds[i] : bounds[i + 1]] - begins[i]
            if open_[i]:
                out.append((t.number, key, len(text), None, None, None, int(begins[i]), text.tobytes(), starts.astype(np.uint32).tobytes(), *[None] * 7))
            else:
                out.append((t.number, key, len(text), *cut(text, starts, digest), *[None] * 10))
        for bucket, at in by_bucket(keys, buckets):
            size = last[at] - first[at] + LENGTH
            text = t.text[_spread(first[at], size)].tobytes()
            values = (keys[at], turns[at].astype(np.uint8), size.astype(np.uint16), first[at].astype(np.uint32), t.doc_ids[doc[at]])
            out.append((t.number, *[None] * 8, bucket, *(v.tobytes() for v in values), text))
        return table(PART, out)

    return chunks.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(part, ddl(PART))


def compare_texts(sent: DataFrame) -> DataFrame:
    """Per chunk, the starts of strings that equal an earlier one, from suffix sorts of each bucket."""

    def compare(rows: pa.Table) -> pa.Table:
        keys, size = joined(rows["keys"], np.uint64), joined(rows["sizes"], np.uint16).astype(np.int64)
        per_row = [len(k.as_py()) // 8 for k in rows["keys"]]
        count = size - LENGTH + 1
        text = joined(rows["text"], np.uint8)
        at = _spread(np.cumsum(size) - size, count)
        step = _spread(np.zeros(len(count), np.int64), count)
        turn = np.repeat(joined(rows["turns"], np.uint8).astype(np.int64), count) - step  # the anchor's place in the string
        group = mixed(np.repeat(keys, count) + turn.astype(np.uint64) * BASE)
        start = np.repeat(joined(rows["starts"], np.uint32).astype(np.int64), count) + step
        chunk = np.repeat(np.repeat(rows["chunk"].to_numpy(), per_row), count)
        found = later_copies(text, at, group, (np.repeat(joined(rows["ranks"], np.int64), count), chunk, start))
        chunk, start = chunk[found], start[found]
        return table(LATER, [(int(c), start[chunk == c].astype(np.uint32).tobytes()) for c in np.unique(chunk)])

    return sent.groupBy("bucket").applyInArrow(compare, ddl(LATER))


def finish(open_docs: DataFrame, later: DataFrame, digest: bool) -> DataFrame:
    """Cut the open documents, now that all their repeated strings are known."""

    def cut_all(rows: pa.Table, replies: pa.Table) -> pa.Table:
        starts = np.sort(joined(replies["starts"], np.uint32).astype(np.int64)) if replies.num_rows else np.zeros(0, np.int64)
        out = []
        for row in rows.to_pylist():
            text = np.frombuffer(row["open"], np.uint8)
            low, high = np.searchsorted(starts, [row["offset"], row["offset"] + len(text)])
            gone = np.r_[np.frombuffer(row["gone"], np.uint32).astype(np.int64), starts[low:high] - row["offset"]]
            out.append((row["doc_id"], len(text), *cut(text, gone, digest)))
        return table(RESULT, out)

    return open_docs.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(cut_all, ddl(RESULT))


def without_repeats(docs: DataFrame, id_col="doc_id", text_col="text", digest: bool = False) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept``: what is left of each document, as UTF-8 bytes.

    Cuts may split a character.  With ``digest`` the column is ``kept_sha256`` instead.
    """
    chunks = stored(pack_texts(docs, id_col, text_col), "none")
    n_bytes = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = buckets_for(2 * n_bytes // (LENGTH - GRAM))
    verdicts = stored(file_runs(chunks, buckets))
    parts = stored(settle(chunks, verdicts, buckets * FINER, digest))
    done = parts.where("bucket is null and open is null").select(*RESULT.names)
    open_docs = parts.where("open is not null").select("chunk", "doc_id", "offset", "open", "gone")
    sent = parts.where("bucket is not null").select("bucket", "chunk", "keys", "turns", "sizes", "starts", "ranks", "text")
    result = done.unionByName(finish(open_docs, stored(compare_texts(sent)), digest)).withColumnRenamed("doc_id", id_col)
    if digest:
        result = result.withColumn("kept_sha256", F.lower(F.hex("kept"))).drop("kept")
    return result
