"""Scoring text with a Katz backoff model of word sequences, learned from the same corpus.

The probability of a word after the ``order - 1`` words before it is defined recursively:

* the whole sequence was seen in training: its Good-Turing discounted share of all
  sequences that continue these words;
* it was not: the backoff weight of these words times the probability of the word
  after one word less.  The probability of a word alone is its discounted share of all
  tokens, or for a word never seen the share that the discounts left over.

A backoff weight is what the discounts freed after a context, divided by the shorter context's
probability of all words not seen after it, so that the probabilities after each context
add up to one.  Counts up to ``FREQUENT`` are discounted by Good-Turing estimates; larger ones by a
hundredth of a count, which leaves something for unseen words after every context.

How the work is spread.  Documents are packed into chunks with a vocabulary of their
own and written to shared storage.  Chunks send their distinct sequences of each length to
buckets (:mod:`viewrank.llm.exchange`), which return the training counts; the answers are
stored as tables partitioned like the chunks.  Each distinct sequence is assigned to
one chunk, which adds it to its context's sums; these sums meet in buckets again and
give the backoff weights.  Only the counts of counts (a few numbers) reach the driver.

Defined results: a null text is read as empty and holds the end token only; without any
training text every token has probability one; repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm import planes
from viewrank.llm.exchange import buckets_for, by_bucket, joined, mixed, table
from viewrank.llm.storage import stored

FREQUENT = 5  # larger counts are taken at (nearly) their face value
SLIGHT = 0.01  # what larger counts are discounted by
ADDED = 0.1  # added to each count in the baseline's estimate
CHUNK_TOKENS = 1_500_000
END, START = b"\n", b"\n\n"  # no word holds a line break

CHUNKS = (
    "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, n_words long, n_tokens long, "
    "words binary, index array<long>, tokens binary"
)
ANSWERS = pa.schema(
    [("level", pa.int32()), ("bucket", pa.int32()), ("chunk", pa.int64()), ("counts", pa.binary()), ("own", pa.binary()),
     ("of_counts", pa.list_(pa.int64()))]
)
SENT = pa.schema([("level", pa.int32()), ("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
SCORED = pa.schema(
    [("chunk", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
     ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
     ("level", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("sums", pa.binary()), ("asked", pa.binary()), ("asking", pa.binary())]
)


def ddl(schema: pa.Schema) -> str:
    """An Arrow schema of this module as Spark's text form."""
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean", pa.float64(): "double"}
    names[pa.list_(pa.int64())] = "array<long>"
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def pack_documents(docs: DataFrame, held_out: Column, id_col: str, text_col: str) -> DataFrame:
    """Chunks of whole documents: the hashes of their words, and each token's place among them."""

    def chunk(number: int, keys: list, held: list, texts: list[list[bytes]]) -> tuple:
        words = np.array(list(set().union(*texts)), object)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        order = np.argsort(hashes)
        place = dict(zip(words[order], range(len(words)), strict=True))
        tokens = np.fromiter((place[w] for text in texts for w in text), np.uint32)
        index, data = planes.pack(tokens)
        lengths = [len(text) for text in texts]
        return number, keys, held, lengths, len(words), len(tokens), hashes[order].tobytes(), index, data

    longs = pa.list_(pa.int64())
    kinds = (pa.int64(), longs, pa.list_(pa.bool_()), longs, pa.int64(), pa.int64(), pa.binary(), longs, pa.binary())
    schema = pa.schema([(c.split()[0], k) for c, k in zip(CHUNKS.split(", "), kinds, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, held, texts, size = [], [], [], 0
            for i in range(batch.num_rows):
                keys.append(batch.column(0)[i].as_py())
                held.append(batch.column(1)[i].as_py())
                texts.append([*(batch.column(2)[i].as_py() or "").encode().lower().split(), END])
                size += len(texts[-1])
                if size >= CHUNK_TOKENS or i == batch.num_rows - 1:
                    yield table(schema, [chunk(number, keys, held, texts)]).to_batches()[0]
                    number, keys, held, texts, size = number + 1, [], [], [], 0

    given = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, CHUNKS)


class Sequences:
    """A chunk's distinct word sequences of one length.

    ``at`` tells for each token which sequence ends there; ``context`` and ``rest`` tell for each
    sequence which shorter one it has without its last word, and without its first.
    """

    def __init__(self, keys: np.ndarray, at: np.ndarray, context: np.ndarray | None = None, rest: np.ndarray | None = None):
        self.keys, self.at, self.context, self.rest = keys, at, context, rest
        self.in_key_order = np.argsort(keys)
        # what a longer sequence can continue; the last one is a document's start
        self.contexts = np.append(keys, np.uint64(xxhash.xxh64_intdigest(START)))

    def longer(self, words: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> Sequences:
        """The sequences of one word more."""
        before = np.empty(len(tokens), np.uint64)
        before[1:] = self.at[:-1]
        before[starts] = len(self.keys)
        n = np.uint64(len(words))
        codes, at = np.unique(before * n + tokens, return_inverse=True)
        context, rest = (codes // n).astype(np.int64), np.empty(len(codes), np.int64)
        rest[at] = self.at
        keys = mixed(self.contexts[context] * np.uint64(0x9E3779B97F4A7C15) + words[(codes % n).astype(np.int64)])
        return Sequences(keys, at, context, rest)


class Chunk:
    """A chunk's documents and its distinct word sequences of each length up to ``order``."""

    def __init__(self, row: dict, order: int):
        self.number, self.doc_ids, self.lengths = row["chunk"], row["doc_ids"], np.array(row["lengths"])
        self.held_out = np.array(row["held_out"], bool)
        self.starts = np.cumsum(self.lengths) - self.lengths
        words, n = np.frombuffer(row["words"], np.uint64), row["n_tokens"]
        blocks = range(-(-n // planes.BLOCK))
        tokens = np.concatenate([planes.unpack_block(row["index"], row["tokens"], n, b) for b in blocks])
        self.levels = {1: Sequences(words, tokens)}
        for level in range(2, order + 1):
            self.levels[level] = self.levels[level - 1].longer(words, tokens, self.starts)

    def training_counts(self, level: int) -> np.ndarray:
        """How often the training documents hold each sequence of ``level`` words."""
        learn = np.repeat(~self.held_out, self.lengths)
        return np.bincount(self.levels[level].at[learn], minlength=len(self.levels[level].keys))


def count_in_buckets(chunks: DataFrame, buckets: dict[int, int]) -> DataFrame:
    """The training count of every sequence a chunk holds, by length (``level``) and in key order."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = Chunk(batch.slice(i, 1).to_pylist()[0], max(buckets))
                for level, sequences in chunk.levels.items():
                    order = sequences.in_key_order
                    keys, counts = sequences.keys[order], chunk.training_counts(level)[order]
                    rows = [
                        (level, bucket, chunk.number, keys[at].tobytes(), counts[at].astype(np.uint32).tobytes())
                        for bucket, at in by_bucket(keys, buckets[level])
                    ]
                    yield from table(SENT, rows).to_batches()

    def add_up(rows: pa.Table) -> pa.Table:
        keys, counts = joined(rows["keys"], np.uint64), joined(rows["counts"], np.uint32)
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        totals = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
        answer, own = np.empty(len(keys), np.uint32), np.zeros(len(keys), bool)
        answer[order] = totals[np.cumsum(new) - 1]
        own[order[new]] = True  # the first chunk that holds the key answers for it
        ends = np.cumsum([len(k.as_py()) // 8 for k in rows["keys"]])
        of_counts = np.bincount(np.minimum(totals, FREQUENT + 2), minlength=FREQUENT + 3)
        found = [*of_counts[1:].tolist(), int(totals.sum()), int(totals[totals > FREQUENT].sum())]
        head = list(zip(rows["level"].to_pylist(), rows["bucket"].to_pylist(), rows["chunk"].to_pylist(), strict=True))
        return table(
            ANSWERS,
            [
                (*head[i], answer[end - size : end].tobytes(), np.packbits(own[end - size : end]).tobytes(), found if not i else None)
                for i, end in enumerate(ends)
                for size in [len(rows["keys"][i].as_py()) // 8]
            ],
        )

    return chunks.mapInArrow(send, ddl(SENT)).groupBy("level", "bucket").applyInArrow(add_up, ddl(ANSWERS))


class Discounts:
    """What is left of a count after Good-Turing discounting, from the counts of counts."""

    def __init__(self, found: list[int]):
        seen = dict(enumerate(found[: FREQUENT + 1], 1))  # how many keys were seen 1, 2, ... times
        self.types, self.tokens = sum(found[: FREQUENT + 2]), found[FREQUENT + 2]
        top = (FREQUENT + 1) * seen[FREQUENT + 1] / seen[1] if seen[1] else 1.0
        share = []
        for r in range(1, FREQUENT + 1):
            estimate = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
            d = (estimate - top) / (1 - top) if top < 1 else 0.0
            # too few counts for an estimate within bounds: half a count is taken off
            share.append(d if 0 < d < 1 else (r - 0.5) / r)
        self._share = np.array([0.0, *share])

    def apply(self, counts: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return np.where(counts > FREQUENT, counts - SLIGHT, counts * self._share[np.minimum(counts, FREQUENT)])

    def left_over(self, found: list[int]) -> float:
        """The share of all tokens that discounting frees for words never seen."""
        if not self.tokens:
            return 1.0
        rare = sum(n * r * (1 - self._share[r]) for r, n in enumerate(found[:FREQUENT], 1))
        return (rare + SLIGHT * sum(found[FREQUENT : FREQUENT + 2])) / self.tokens


def score_chunks(chunks: DataFrame, answers: DataFrame, found: dict[int, list[int]], buckets: dict[int, int]) -> DataFrame:
    """Scores without backoff weights, one row per document, and what the weights need, one per bucket."""
    left = {level: Discounts(of_counts) for level, of_counts in found.items()}
    n_tokens, unseen = left[1].tokens, left[1].left_over(found[1])
    below = n_tokens + ADDED * (left[1].types + 1)

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(rows.to_pylist()[0], max(found))
        replies = replies.sort_by([("level", "ascending"), ("bucket", "ascending")])
        words = chunk.levels[1]
        word_count, _ = answered(replies, 1, words)
        base = np.log10((word_count + ADDED) / below)
        known = (word_count > 0).astype(np.int64)
        chance = np.where(word_count > 0, left[1].apply(word_count) / max(n_tokens, 1), unseen)
        # a document's start comes before as many tokens as there are training documents, or ends
        ends = word_count[words.keys == np.uint64(xxhash.xxh64_intdigest(END))]

        shorter, shorter_count, weighed = words, word_count, []
        for level in range(2, max(found) + 1):
            here = chunk.levels[level]
            count, own = answered(replies, level, here)
            followed, seen = np.append(shorter_count, ends)[here.context], count > 0
            after, lower = left[level].apply(count) / np.maximum(followed, 1), chance[here.rest]
            chance = np.where(seen, after, lower)
            # sums after each context, over the sequences this chunk answers for
            mine = own & seen
            sums = [np.bincount(here.context[mine], weights=w[mine], minlength=len(shorter.contexts)) for w in (after, lower)]
            asks = np.flatnonzero((~seen & (followed > 0))[here.at])
            doc = np.searchsorted(chunk.starts, asks, side="right") - 1
            parts = for_weights(shorter.contexts, np.stack(sums, axis=1), doc, here.context[here.at[asks]], buckets[level - 1])
            weighed += [(chunk.number, *[None] * 7, level, *part) for part in parts]
            shorter, shorter_count = here, count

        value = np.log10(chance)[shorter.at]
        per_doc = [np.add.reduceat(v, chunk.starts).tolist() for v in (known[words.at], base[words.at], value)]
        heads = zip(chunk.doc_ids, chunk.held_out.tolist(), chunk.lengths.tolist(), *per_doc, strict=True)
        return table(SCORED, [(chunk.number, i, *head, *[None] * 6) for i, head in enumerate(heads)] + weighed)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, ddl(SCORED))


def answered(replies: pa.Table, level: int, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """The training count of each of a chunk's sequences, and whether the chunk answers for it."""
    replies = replies.filter(pa.array(replies["level"].to_numpy() == level))
    count, own = np.empty(len(sequences.keys), np.int64), np.empty(len(sequences.keys), bool)
    count[sequences.in_key_order] = joined(replies["counts"], np.uint32)
    sizes = [len(c.as_py()) // 4 for c in replies["counts"]]
    flags = [np.unpackbits(np.frombuffer(o.as_py(), np.uint8), count=n) for o, n in zip(replies["own"], sizes, strict=True)]
    own[sequences.in_key_order] = np.concatenate(flags)
    return count, own


def for_weights(contexts: np.ndarray, sums: np.ndarray, doc: np.ndarray, asked: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Per bucket: the sums after its contexts, and which documents back off after which context."""
    keys = mixed(contexts)
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    by_key = np.argsort(rank[asked], kind="stable")
    asking, asked = doc[by_key].astype(np.uint32), rank[asked][by_key]
    keys, sums = keys[order], sums[order]
    used = sums.any(axis=1)
    for bucket, at in by_bucket(keys, buckets):
        give = np.flatnonzero(used[at]) + at.start
        take = slice(*np.searchsorted(asked, [at.start, at.stop]))
        if len(give) or take.start < take.stop:
            yield bucket, keys[give].tobytes(), sums[give].tobytes(), keys[asked[take]].tobytes(), asking[take].tobytes()


def weigh_backoffs(scored: DataFrame) -> DataFrame:
    """``chunk, place, weights``: the logarithms of the backoff weights each document needs, added up."""
    schema = pa.schema([("chunk", pa.int64()), ("place", pa.int64()), ("weights", pa.float64())])

    def weigh(rows: pa.Table) -> pa.Table:
        keys, back = np.unique(joined(rows["keys"], np.uint64), return_inverse=True)
        sums = joined(rows["sums"], np.float64).reshape(-1, 2)
        freed, unseen = (1 - np.bincount(back, weights=sums[:, i], minlength=len(keys)) for i in (0, 1))
        weight = np.log10(freed / unseen)
        out = []
        for row in rows.select(["chunk", "asked", "asking"]).to_pylist():
            doc = np.frombuffer(row["asking"], np.uint32)
            if len(doc):
                each = weight[np.searchsorted(keys, np.frombuffer(row["asked"], np.uint64))]
                total = np.bincount(doc, weights=each)
                out += [(row["chunk"], int(i), float(total[i])) for i in np.unique(doc)]
        return table(schema, out)

    rows = scored.where("bucket is not null").select("level", "bucket", "chunk", "keys", "sums", "asked", "asking")
    parts = rows.groupBy("level", "bucket").applyInArrow(weigh, ddl(schema))
    return parts.groupBy("chunk", "place").agg(F.sum("weights").alias("weights"))


def score_documents(docs: DataFrame, held_out: Column, id_col="doc_id", text_col="text", order: int = 2) -> DataFrame:
    """Score every document under the model of up to ``order`` words learned from those not ``held_out``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``; the
    baseline adds ``ADDED`` to each word's count, and both scores are base-10 logarithms.
    """
    chunks = stored(pack_documents(docs, held_out, id_col, text_col), "none")
    sizes = chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    buckets = {level: buckets_for(sizes[level > 1] or 0) for level in range(1, order + 1)}
    answers = stored(count_in_buckets(chunks, buckets))
    places = [F.sum(F.col("of_counts")[i]) for i in range(FREQUENT + 4)]
    found = {level: [0] * (FREQUENT + 4) for level in buckets}
    found |= {r[0]: list(r[1:]) for r in answers.where("of_counts is not null").groupBy("level").agg(*places).collect()}
    scored = stored(score_chunks(chunks, answers.drop("of_counts"), found, buckets))
    documents = scored.where("bucket is null").drop("level", "bucket", "keys", "sums", "asked", "asking")
    weights = weigh_backoffs(scored)
    return documents.join(weights, ["chunk", "place"], "left").select(
        F.col("doc_id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(found[1][FREQUENT + 2]).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("score") + F.coalesce("weights", F.lit(0.0))).alias("score"),
    )
