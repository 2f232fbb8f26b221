"""Mining phrases of two and three words that occur together more often than apart.

**Stripes.**  The words that follow a prefix are counted in one associative counter, the
prefix's stripe.  Each chunk of documents builds stripes of the pairs of words it holds, and
buckets merge the stripes of a prefix element by element.  A merged stripe gives all that is
asked of it: its entries are the extensions of the pair to three words, its total is
how often the pair occurs (a place in it counts pairs that end a piece of text), and its
largest entry tells whether a longer phrase covers the pair.

**Hot prefixes.**  A pair can be no more frequent than its words.  Words are counted first; where both
words of a pair make up a thousandth of all words or more (so at most 1000 words), its
stripe is dealt out over all buckets by the next word, and the partial totals are added up.

A phrase's score compares it with what it is made of: ``1000000 * a * a / (l * r)``, rounded down, for
its count ``a`` and the counts ``l`` and ``r`` of the two parts that a cut leaves; the cut with the lowest
score counts.  Arithmetic is exact (38-digit decimals).  Languages are counted apart.  Words travel as
64-bit hashes and are spelled out again at the end.

Defined results: a null text is read as empty; documents of no language share the language
``und``; repeated rows count each; an empty table gives no phrases.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.exchange import by_bucket, joined, mixed, table
from viewrank.llm.katz import ddl
from viewrank.llm.storage import stored
from viewrank.operators.ranking import top_n

LEAST = 10  # occurrences of a phrase
COVERED = 50  # per cent of a phrase's occurrences within one longer phrase that make it redundant
NO_LANGUAGE = "und"
HOT_SHARE = 1000  # a word is hot if it makes up a thousandth of all words
CHUNK_WORDS = 1_500_000
BUCKET_WORDS = 1_000_000
COUNTED_WORDS = 300_000  # distinct words a task counts before it passes them on
NO_WORD = 0  # stands for the end of a piece

_MARKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_MARKS + b"\t" + bytes(range(65, 91)), b"\n" * len(_MARKS) + b" " + bytes(range(97, 123)))

COUNTS = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
STRIPES = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("first", "second", "sizes", "next", "counts"))])
MERGED = pa.schema([("w1", pa.int64()), ("w2", pa.int64()), ("w3", pa.int64()), ("n", pa.int64())])


def pieces_of(text: bytes) -> list[list[bytes]]:
    """The words of each piece of a text, A-Z in lower case; marks and line ends separate pieces."""
    return [words for piece in text.translate(_PLAIN).split(b"\n") if (words := piece.split())]


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n``; the row without a word counts all words of its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            rows = [(lang, word.decode(), n) for lang, words in found.items() for word, n in words.items()]
            rows += [(lang, None, words.total()) for lang, words in found.items()]
            found.clear()
            yield from table(COUNTS, rows).to_batches()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found[lang].update(text.as_py().translate(_PLAIN).split())
                if sum(map(len, found.values())) > COUNTED_WORDS:
                    yield from flush()
        yield from flush()

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_id(lang: str, word: bytes) -> int:
    """The same number as ``xxhash64`` gives in Spark for language and word joined by a tab."""
    return xxhash.xxh64_intdigest(lang.encode() + b"\t" + word, 42)


class StripeBuilder:
    """The stripes of a chunk of documents; words are numbered as they come, which keeps them small."""

    def __init__(self):
        self._places: dict[str, dict[bytes, int]] = defaultdict(dict)
        self._ids, self._tokens = [NO_WORD], array("q")

    def __len__(self) -> int:
        return len(self._tokens)

    def add(self, lang: str, text: bytes) -> None:
        known = self._places[lang]
        for words in pieces_of(text):
            for word in set(words).difference(known):
                known[word] = len(self._ids)
                self._ids.append(word_id(lang, word))
            self._tokens.extend(map(known.__getitem__, words))
            self._tokens.append(0)

    def stripes(self, code_bits: int = 63) -> tuple[np.ndarray, ...]:
        """Each pair of words and each word after it, with its count.

        Columns: first word, second word, next word (``NO_WORD`` at the end of a piece), count; sorted by pair.
        """
        at = np.r_[np.array(self._tokens, np.int64), 0, 0]
        here = np.flatnonzero((at[:-2] > 0) & (at[1:-1] > 0))
        bits, names = len(self._ids).bit_length(), np.array(self._ids, np.uint64)
        mask = (1 << bits) - 1
        codes = pairs = (at[here] << bits) | at[here + 1]
        if 3 * bits > code_bits:  # one very long text can hold that many words: its pairs are numbered first
            pairs, codes = np.unique(pairs, return_inverse=True)
        codes, counts = np.unique((codes << bits) | at[here + 2], return_counts=True)
        pair = pairs[codes >> bits] if 3 * bits > code_bits else codes >> bits
        return names[pair >> bits], names[pair & mask], names[codes & mask], counts.astype(np.uint32)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _hot(first: np.ndarray, second: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return np.isin(first, hot) & np.isin(second, hot)


def send_stripes(texts: DataFrame, buckets: int, hot: np.ndarray) -> DataFrame:
    """The stripes of chunks of documents, one row per chunk and bucket."""

    def send(chunk: StripeBuilder) -> pa.Table:
        first, second, following, counts = chunk.stripes()
        keys = _pair_keys(first, second)
        new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        spread = _hot(first, second, hot)
        keys[spread] = mixed(keys[spread] + following[spread])
        new |= spread
        order = np.argsort(keys, kind="stable")
        keys, new = keys[order], new[order]
        first, second, following, counts = first[order], second[order], following[order], counts[order]
        rows = []
        for bucket, at in by_bucket(keys, buckets):
            starts = np.flatnonzero(new[at])
            sizes = np.diff(np.r_[starts, at.stop - at.start]).astype(np.uint32)
            columns = first[at][starts], second[at][starts], sizes, following[at], counts[at]
            rows.append((bucket, *(c.tobytes() for c in columns)))
        return table(STRIPES, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = StripeBuilder()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunk.add(lang, text.as_py())
                if len(chunk) >= CHUNK_WORDS:
                    yield from send(chunk).to_batches()
                    chunk = StripeBuilder()
        if len(chunk):
            yield from send(chunk).to_batches()

    return texts.mapInArrow(run, ddl(STRIPES))


def merge_stripes(sent: DataFrame, hot: np.ndarray, least: int) -> DataFrame:
    """``w1, w2, w3, n``: the frequent entries of all merged stripes, and their totals as rows without ``w3``.

    Totals of hot pairs come in parts, one per bucket.
    """

    def merge(rows: pa.Table) -> pa.Table:
        first, second, following = (joined(rows[c], np.uint64) for c in ("first", "second", "next"))
        sizes, counts = (joined(rows[c], np.uint32).astype(np.int64) for c in ("sizes", "counts"))
        order = np.lexsort((second, first))
        new = np.r_[True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]
        stripe = np.empty(len(order), np.int64)
        stripe[order] = np.cumsum(new) - 1
        first, second = first[order[new]], second[order[new]]
        entry = np.repeat(stripe, sizes)
        totals = np.bincount(entry, weights=counts, minlength=len(first)).astype(np.int64)
        shown = (totals >= least) | _hot(first, second, hot)
        # an entry can be no more frequent than its stripe
        use = (totals[entry] >= least) & (following != NO_WORD)
        entry, following, counts = entry[use], following[use], counts[use]
        order = np.lexsort((following, entry))
        entry, following = entry[order], following[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(entry) != 0) | (np.diff(following) != 0)][: len(entry)])
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
        often = sums >= least
        at, sums = starts[often], sums[often]
        w1, w2 = (np.r_[w[shown], w[entry[at]]].view(np.int64) for w in (first, second))
        w3 = pa.concat_arrays([pa.nulls(int(shown.sum()), pa.int64()), pa.array(following[at].view(np.int64))])
        return pa.Table.from_arrays([pa.array(w1), pa.array(w2), w3, pa.array(np.r_[totals[shown], sums])], schema=MERGED)

    return sent.groupBy("bucket").applyInArrow(merge, ddl(MERGED))


def _score(a: str, left: str, right: str):
    exact = [f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right)]
    return F.expr(f"({exact[0]} * {exact[0]} * 1000000BD) DIV ({exact[1]} * {exact[2]})")


def mine_phrases(
    docs: DataFrame, per_language: int = 2000, least: int = LEAST, covered: int = COVERED, text_col="text", lang_col="lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's highest-scoring phrases.

    ``a`` counts the phrase, ``l`` and ``r`` the parts its weakest cut leaves, ``n`` all words of the language.
    Ranks go by score, then count, then phrase.
    """
    texts = _texts(docs, text_col, lang_col)
    counted = stored(word_counts(texts).where(F.col("word").isNull() | (F.col("n") >= least)))
    languages = counted.where("word is null").select("lang", F.col("n").alias("n_words"))
    words = counted.where("word is not null").select(F.xxhash64(F.concat_ws("\t", "lang", "word")).alias("id"), "lang", "word", "n")
    total = languages.agg(F.sum("n_words")).first()[0] or 0
    often = words.where(F.col("n") * HOT_SHARE >= total).select("id").collect()  # at most HOT_SHARE words
    hot = np.array([r.id for r in often], np.int64).view(np.uint64)
    buckets = max(1, -(-total // BUCKET_WORDS))
    merged = stored(merge_stripes(send_stripes(texts, buckets, hot), hot, least))

    pairs = merged.where("w3 is null").groupBy("w1", "w2").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    triples = merged.where("w3 is not null").withColumnRenamed("n", "a")
    longest = (
        triples.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
        .unionByName(triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("longer")))
        .groupBy("w1", "w2").agg(F.max("longer").alias("longer"))
    )
    kept = pairs.join(longest, ["w1", "w2"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    def word(name: str) -> DataFrame:
        """The words table, to join on the column ``name``."""
        return words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_text"), F.col("n").alias(f"{name}_n"), F.col("lang").alias(f"{name}_lang"))

    two = (
        kept.join(word("w1"), "w1").join(word("w2"), "w2")
        .select(F.col("w1_lang").alias("lang"), F.concat_ws(" ", "w1_text", "w2_text").alias("phrase"), "a", F.col("w1_n").alias("l"), F.col("w2_n").alias("r"))
        .withColumn("score", _score("a", "l", "r"))
    )
    cuts = (
        triples.join(pairs.withColumnRenamed("a", "head"), ["w1", "w2"])
        .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail")), ["w2", "w3"])
        .join(word("w1"), "w1").join(word("w2"), "w2").join(word("w3"), "w3")
        .withColumns({"after_one": _score("a", "w1_n", "tail"), "after_two": _score("a", "head", "w3_n")})
    )
    early = F.col("after_one") <= F.col("after_two")
    three = cuts.select(
        F.col("w1_lang").alias("lang"),
        F.concat_ws(" ", "w1_text", "w2_text", "w3_text").alias("phrase"),
        "a",
        F.when(early, F.col("w1_n")).otherwise(F.col("head")).alias("l"),
        F.when(early, F.col("tail")).otherwise(F.col("w3_n")).alias("r"),
        F.least("after_one", "after_two").alias("score"),
    )
    scored = two.unionByName(three)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    best = top_n(scored, per_language, ["lang"], order, keep_rank=True)
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"]
    return best.join(languages, "lang").select(*columns)
