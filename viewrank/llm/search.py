"""Ranked lexical search: the best documents for each query text, exactly.

A document's score for a query sums, over the query's terms, the weight of a rare term times how much
of the document it makes up; all of it is integer arithmetic, so results agree everywhere.

**Index.**  Documents are indexed in segments.  A segment holds, for each term that some query
uses, the documents with it in ascending order.  Once the corpus-wide counts are known, each
posting gets its impact, and each posting list a sparse table that answers range-maximum
queries: the largest impact, and whose, among the documents of any interval.

**Search.**  The sum of the terms' range maxima bounds the score of every document in an interval.  The
most promising intervals are taken first.  Each is split at its document of largest impact, which is
scored exactly, and the two remaining intervals get bounds of their own.  The search ends when
no bound reaches the lowest score that is still wanted.  A few intervals are taken at a time, so
that numpy works on them together.

Queries are handled in blocks of bounded size, whose terms are known to every task.  Each segment
returns its best documents, and Spark ranks those.

Defined results: a null or empty text has no terms and is neither found nor finds anything; repeated
rows are found each, and repeated queries answered each; documents without an id come last in ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.exchange import joined, table
from viewrank.llm.storage import stored

BLOCK_BYTES = 4 << 20  # of query texts handled together
SEGMENT_POSTINGS = 1_000_000
SEGMENT_DOCS = 1 << 20
AT_ONCE = 16  # intervals split together
SCALE = 1_000_000_000

_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(128 + 128)).lower()

SEGMENT = "n_docs long, n_terms long, doc_ids array<long>, sizes binary, found_in array<long>, places binary, times binary"
_LONGS = pa.list_(pa.int64())
_SEGMENT = pa.schema(
    [("n_docs", pa.int64()), ("n_terms", pa.int64()), ("doc_ids", _LONGS), ("sizes", pa.binary()), ("found_in", _LONGS),
     ("places", pa.binary()), ("times", pa.binary())]
)
_HITS = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters; only A-Z are lower-cased."""
    return text.translate(_TERMS).split()


def index_documents(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Segments of documents with the postings of ``terms`` (term to number)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def segment(rows: list[tuple], n_docs: int, n_terms: int) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0] is None, r[0]))
        place = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
        term = np.fromiter((t for r in rows for t in r[2]), np.int64, len(place))
        times = np.fromiter((n for r in rows for n in r[2].values()), np.int64, len(place))
        order = np.argsort(term, kind="stable")
        found_in = np.bincount(term, minlength=len(shared.value)).tolist()
        sizes = np.array([r[1] for r in rows], np.int64).tobytes()
        packed = (place[order].astype(np.int32).tobytes(), times[order].astype(np.int32).tobytes())
        return table(_SEGMENT, [(n_docs, n_terms, [r[0] for r in rows], sizes, found_in, *packed)]).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, rows, postings, n_docs, n_terms = shared.value, [], 0, 0, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms_of(text.as_py() or b"")
                n_docs, n_terms = n_docs + bool(words), n_terms + len(words)
                found = Counter(filter(None, map(numbers.get, words)))
                if found:
                    rows.append((key, len(words), found))
                    postings += len(found)
                if postings >= SEGMENT_POSTINGS or len(rows) >= SEGMENT_DOCS:
                    yield segment(rows, n_docs, n_terms)
                    rows, postings, n_docs, n_terms = [], 0, 0, 0
        if n_docs:
            yield segment(rows, n_docs, n_terms)

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return given.mapInArrow(run, SEGMENT)


class PostingLists:
    """All posting lists of a segment, end to end, with one sparse table for range maxima.

    An entry is a posting's impact and, below it, the complement of its document's place: the
    maximum of a range names the first document of largest impact.
    """

    PLACE_BITS = 21

    def __init__(self, found_in: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.ends = np.cumsum(found_in)
        self.starts = self.ends - found_in
        self.impacts = impacts
        self._last = (1 << self.PLACE_BITS) - 1
        self._keys = (np.repeat(np.arange(len(found_in)), found_in) << self.PLACE_BITS) | places
        levels = [(impacts << self.PLACE_BITS) | (self._last - places)]
        width = 1
        while 2 * width <= found_in.max(initial=0):
            below = levels[-1]
            levels.append(np.maximum(below[:-width], below[width:]))
            width *= 2
        size = len(places)
        self._levels = np.concatenate([np.pad(level, (0, size - len(level))) for level in levels]) if size else np.zeros(1, np.int64)
        self._size = size

    def range_maxima(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact of postings ``start`` to ``end`` and its document's place; zero for empty ranges."""
        length = end - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        base = level * self._size
        first, second = np.where(length > 0, base + start, 0), np.where(length > 0, base + end - (1 << level), 0)
        best = np.where(length > 0, np.maximum(self._levels[first], self._levels[second]), 0)
        return best >> self.PLACE_BITS, self._last - (best & self._last)

    def find(self, terms: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document (a row) stands or would stand in each term's list, and whether it does."""
        keys = (terms << self.PLACE_BITS) | places[:, None]
        at = np.searchsorted(self._keys, keys)
        return at, self._keys[np.minimum(at, self._size - 1)] == keys


def best_documents(lists: PostingLists, terms: np.ndarray, repeats: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``n`` highest-scoring documents, ties to the smaller place.

    ``terms`` are the query's distinct terms and ``repeats`` how often it holds each.
    """
    there = lists.ends[terms] > lists.starts[terms]
    terms, repeats = terms[there], repeats[there]
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms):
        return places, scores

    def bounded(start: np.ndarray, end: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals with their bound and the document to split them at."""
        impact, place = lists.range_maxima(start, end)
        impact *= repeats
        strongest = impact.argmax(axis=1)
        return start, end, low, impact.sum(axis=1), place[np.arange(len(place)), strongest]

    waiting = bounded(lists.starts[terms][None], lists.ends[terms][None], np.zeros(1, np.int64))
    while True:
        # equal scores go to the smaller place, so an equal bound matters only before the last document kept
        least, last = (scores[-1], places[-1]) if len(scores) == n else (0, -1)
        bound = waiting[3]
        hopeful = (bound > least) | ((bound == least) & (waiting[2] < last))
        waiting = tuple(column[hopeful] for column in waiting)
        if not len(waiting[0]):
            return places, scores
        chosen = np.zeros(len(waiting[0]), bool)
        chosen[np.argpartition(-waiting[3], AT_ONCE)[:AT_ONCE] if len(chosen) > AT_ONCE else slice(None)] = True
        start, end, low, _, split = (column[chosen] for column in waiting)
        at, holds = lists.find(terms, split)
        score = np.where(holds, lists.impacts[np.minimum(at, len(lists.impacts) - 1)] * repeats, 0).sum(axis=1)
        places, scores = np.r_[places, split], np.r_[scores, score]
        order = np.lexsort((places, -scores))[:n]
        places, scores = places[order], scores[order]
        parts = bounded(np.r_[start, at + holds], np.r_[at, end], np.r_[low, split + 1])
        waiting = tuple(np.concatenate([old[~chosen], new]) for old, new in zip(waiting, parts, strict=True))


def term_weights(found_in: list[int], n_docs: int) -> np.ndarray:
    """The weight of each term by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found_in], np.int64)


def search_segments(segments: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, n: int) -> DataFrame:
    """``query, doc_id, score``: each segment's ``n`` best documents for each query (by its number)."""
    shared = segments.sparkSession.sparkContext.broadcast(
        [(np.array(list(q), np.int64), np.array(list(q.values()), np.int64)) for q in queries]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                sizes, (places, times) = joined(row["sizes"], np.int64), (joined(row[c], np.int32).astype(np.int64) for c in ("places", "times"))
                found_in = row["found_in"][0].values.to_numpy()
                damping = 25 + (75 * sizes * n_docs) // n_terms
                impacts = np.repeat(weights, found_in) * ((SCALE * times) // (1000 * times + 8 * damping[places]))
                lists, ids, out = PostingLists(found_in, places, impacts), row["doc_ids"][0].as_py(), []
                for number, (terms, repeats) in enumerate(shared.value):
                    found = best_documents(lists, terms, repeats, n)
                    out += [(number, ids[place], score) for place, score in zip(*(c.tolist() for c in found), strict=True)]
                yield from table(_HITS, out).to_batches()

    return segments.select("sizes", "places", "times", "found_in", "doc_ids").mapInArrow(run, "query long, doc_id long, score long")


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Query rows in blocks of bounded size."""
    block, size = [], 0
    for key, text in queries.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        block.append((key, terms_of(bytes(text or b""))))
        size += len(text or b"")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def search(
    docs: DataFrame, queries: DataFrame, n: int = 10, id_col="doc_id", text_col="text", query_id="item_id", query_text="text"
) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``n`` highest-scoring documents for each query, ties to the smaller id."""
    spark, answers = docs.sparkSession, []
    for block in _blocks(queries, query_id, query_text):
        numbers: dict[bytes, int] = {}
        for _, words in block:
            for word in words:
                numbers.setdefault(word, len(numbers) + 1)  # number 0 stays free: it would read as "no term"
        counted = [Counter(map(numbers.get, words)) for _, words in block]
        segments = stored(index_documents(docs, numbers | {b"": 0}, id_col, text_col))
        n_docs, n_terms = (v or 0 for v in segments.agg(F.sum("n_docs"), F.sum("n_terms")).first())
        in_documents = segments.select(F.posexplode("found_in")).groupBy("pos").agg(F.sum("col").alias("n"))
        found_in = [0] * (len(numbers) + 1)
        for r in in_documents.where("n > 0").collect():  # one row per term of the block
            found_in[r.pos] = r.n
        hits = search_segments(segments, counted, term_weights(found_in, n_docs), n_docs, max(n_terms, 1), n)
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col(id_col).asc_nulls_last())
        ranked = hits.withColumnRenamed("doc_id", id_col).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        kind = queries.schema[query_id].dataType.simpleString()
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"query long, `{query_id}` {kind}")
        answers.append(ranked.join(names, "query").select(query_id, "rank", id_col, "score"))
    return reduce(DataFrame.unionByName, answers)
