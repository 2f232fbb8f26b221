"""Quality rules from tokenizer fertility, on top of counts of words and repeats.

A public vocabulary splits ordinary text into long pieces.  Text it was never meant
for (binary leftovers, mojibake, random strings) falls apart into short pieces and
single bytes, and text that says one thing over and over uses few different
tokens.  Three measures show this: characters per token, the share of tokens that
are bytes of unknown characters, and the entropy of the tokens.

A vocabulary serves scripts and languages unequally, so there are two kinds of bands.
Each script has fixed, wide limits that no ordinary text of it comes near.  Each
language also has a band for characters per token, learned from all its documents: the
median, less six robust deviations.  Two things make up a deviation.  A mean over n tokens
scatters with 1 / sqrt(n), by a noise that shows in how the words of one document
differ.  Documents also differ by topic and style, however long they are.  So the band
narrows for longer texts, but never below the normal difference between documents.

Defined results: a null or empty text has no words and fails the base rules, as does
every text of fewer than 50 words.  Documents of no stated language share a band.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.storage import map_batches, stored
from viewrank.llm.vocabularies import PieceVocabulary

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows

# Script: least characters per token, most byte-fallback share, least bits of token entropy.
BANDS = {
    "LATIN": (1.2, 0.20, 2.5),
    "CYRILLIC": (1.0, 0.20, 2.5),
    "GREEK": (0.7, 0.30, 2.5),
    "CJK": (0.3, 0.80, 2.5),
    "HIRAGANA": (0.4, 0.70, 2.5),
    "KATAKANA": (0.4, 0.70, 2.5),
    "HANGUL": (0.3, 0.90, 2.5),
}
# Scripts the vocabulary mostly spells in bytes: a word of one four-byte character takes five tokens.
OTHER_BAND = (0.19, 1.0, 2.0)
NO_LETTERS_BAND = (0.8, 0.20, 2.0)

BAND_WIDTH = 6.0  # robust standard deviations
LEAST_NOISE = 0.5  # of characters per token, over one token; for languages of few documents
LEAST_BETWEEN = 0.02  # between documents, as a share of the median; for the same

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = "script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=100_000)
def _script_of(character: str) -> str | None:
    return unicodedata.name(character, "OTHER").partition(" ")[0] if character.isalpha() else None


def main_script(text: str) -> str | None:
    """The script of most letters, ties to the first name; null without letters."""
    found: Counter = Counter()
    for character, n in Counter(text).items():
        if script := _script_of(character):
            found[script] += n
    return min(found, key=lambda s: (-found[s], s)) if found else None


def within_band(script: str | None, chars_per_token: float, byte_share: float, entropy: float) -> bool:
    least_chars, most_bytes, least_entropy = BANDS.get(script, OTHER_BAND) if script else NO_LETTERS_BAND
    return chars_per_token >= least_chars and byte_share <= most_bytes and entropy >= least_entropy


def measure(ids: np.ndarray, word_chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, byte-fallback share and token entropy in bits; zeros without tokens."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    found = np.bincount(ids)
    share = found[found > 0] / len(ids)
    return word_chars / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum()) + 0.0


def sampling_noise(ids: np.ndarray, pieces: PieceVocabulary) -> float:
    """The standard deviation of characters per token over one token, from the differences between words."""
    if not len(ids):
        return 0.0
    chars = pieces.n_chars[ids]
    starts = np.flatnonzero(pieces.starts_word[ids])
    apart = np.add.reduceat(chars - chars.mean(), starts if len(starts) and not starts[0] else np.append(0, starts))
    return float(np.sqrt((apart**2).sum() / len(ids)))


def measure_documents(docs: DataFrame, vocabulary: PieceVocabulary, id_col, text_col, group_col) -> DataFrame:
    """One row per document: the counts, the measures, ``base_failed``, ``in_script_band`` and ``_noise``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = shared.value
        texts = [t.as_py() or "" for t in batch.column(2)]
        split = [t.encode().split() for t in texts]
        rows = []
        for text, words, ids in zip(texts, split, pieces.encode_words(split), strict=True):
            n, repeats = len(words), repeated_words(words)
            chars = len(text) - sum(map(text.count, WHITE))
            script = main_script(text)
            tokens = np.frombuffer(ids, np.int32)
            values = measure(tokens, chars, pieces.is_byte)
            failed = n < MIN_WORDS or repeats > MAX_REPEATED * n
            counts = (n, chars, sum(map(text.count, SYMBOLS)), repeated_lines(text.encode()), repeats)
            verdicts = failed, within_band(script, *values), sampling_noise(tokens, pieces)
            rows.append((*counts, script, len(tokens), *values, *verdicts))
        columns = zip(zip(*rows, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in columns)], names=names)

    result = f"{COUNTS}, {MEASURES}, base_failed boolean, in_script_band boolean, _noise double"
    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
    types = [arrow[column.split()[1]] for column in result.split(", ")]
    names = ["_id", "_group", *(column.split()[0] for column in result.split(", "))]
    given = docs.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_group"), text_col)
    id_kind, group_kind = (given.schema[c].dataType.simpleString() for c in ("_id", "_group"))
    return map_batches(given, step, f"_id {id_kind}, _group {group_kind}, {result}")


def judge_documents(
    docs: DataFrame, vocabulary: PieceVocabulary, id_col="doc_id", text_col="text", group_col="lang"
) -> DataFrame:
    """The measures of each document with ``fertility_score`` and the verdict ``kept``.

    The measures are written to shared storage once, since the bands need them first.
    """
    measured = stored(measure_documents(docs, vocabulary, id_col, text_col, group_col))
    sound = measured.where("not base_failed")
    middle = {"_centre": "chars_per_token", "_usual_noise": "_noise"}
    centre = sound.groupBy(F.col("_group").alias("_of")).agg(*(F.percentile_approx(c, 0.5, 1000).alias(n) for n, c in middle.items()))
    away = F.col("chars_per_token") - F.col("_centre")
    by_chance = F.pow(F.greatest("_usual_noise", F.lit(LEAST_NOISE)), 2) / F.greatest("n_tokens", F.lit(1))

    def beside(rows: DataFrame, bands: DataFrame) -> DataFrame:
        return rows.join(bands, rows["_group"].eqNullSafe(bands["_of"]), "left").drop("_of")

    # the squared median deviation is 1 / 1.4826 ** 2 of the variance, which is that between documents and that by chance
    between = F.percentile_approx(1.4826**2 * away * away - by_chance, 0.5, 1000)
    spread = (
        beside(sound, centre)
        .groupBy(F.col("_group").alias("_of"), "_centre", "_usual_noise")
        .agg(F.greatest(between, F.pow(LEAST_BETWEEN * F.col("_centre"), 2)).alias("_between"))
    )
    score = F.coalesce(away / F.sqrt(F.col("_between") + by_chance), F.lit(0.0))
    return (
        beside(measured, spread)
        .withColumn("fertility_score", score)
        .withColumn("kept", ~F.col("base_failed") & F.col("in_script_band") & (F.col("fertility_score") >= -BAND_WIDTH))
        .drop("_group", "_centre", "_noise", "_usual_noise", "_between")
        .withColumnRenamed("_id", id_col)
    )
