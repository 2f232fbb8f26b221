"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One linear classifier per bit looks at the
text's byte n-grams (of 1 to 3 bytes, lower-cased, hashed to a fixed number of features) and
gives a signed margin.  Decoding adds up, for every language, the logistic loss of the
margins against its codeword, each bit weighted by how reliable its classifier
was in training, and takes the language of least loss.  A few wrong bits therefore do
no harm.  A result whose runner-up is close is flagged as ambiguous.

The classifiers are fitted on a bounded sample: of each language the
``SAMPLE_PER_LANGUAGE`` documents with the smallest hashed ids, whole texts.  What reaches the driver
is one row of ``FEATURES`` numbers per sampled document.  Prediction reads texts only.

Defined results: ``und`` with score 0 for null texts, texts without a letter, and all
texts when nothing could be learned; with a single learned language, that one with score 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.storage import map_batches

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 300
SAMPLE_PARTS = 64  # that a language's documents are first sampled in
AMBIGUOUS = 0.8  # scores below are flagged
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_features(text: str) -> np.ndarray:
    """Square roots of the hashed 1- to 3-byte n-gram counts, of length one."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    two = data[:-1] * np.uint32(0x9E3779B1) + data[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + data[2:]
    found = np.zeros(FEATURES, np.int64)
    for n, codes in enumerate((data, two, three)):
        mixed = (codes + np.uint32(n)) * np.uint32(0xC2B2AE3D)
        found += np.bincount(mixed >> np.uint32(21), minlength=FEATURES)
    weights = np.sqrt(found, dtype=np.float32)
    return weights / np.linalg.norm(weights)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` rows of +1 and -1; every column splits the languages in another way."""
    if n < 2:
        return np.ones((n, 0), np.float32)
    if n <= 5:  # all ways to split them
        splits = [[1 if not i or k >> (i - 1) & 1 else -1 for i in range(n)] for k in range(2 ** (n - 1) - 1)]
        return np.array(splits, np.float32).T
    bits = 15 + 3 * int(np.ceil(np.log2(n)))
    draw, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = draw.choice(np.float32([1, -1]), (n, bits))
        distance = (bits - (code @ code.T - 2 * bits * np.eye(n)).max()) / 2
        if distance > apart and (np.abs(code.sum(axis=0)) < n).all():
            best, apart = code, distance
    return best


class OutputCodeClassifier:
    """Bit classifiers, their reliability and the languages' codewords."""

    def __init__(self, languages: Sequence[str], rows: np.ndarray, labels: np.ndarray, steps: int = 300):
        self.languages = list(languages)
        self.code = codewords(len(self.languages))
        bits = self.code.shape[1]
        self.weights, self.bias = np.zeros((FEATURES, bits), np.float32), np.zeros(bits, np.float32)
        self.trust = np.ones(bits, np.float32)
        if not bits:
            return
        target = self.code[labels]
        share = (1 / np.bincount(labels, minlength=len(self.languages))[labels])[:, None].astype(np.float32)
        share /= share.sum()  # languages count alike, however many documents they have
        for _ in range(steps):
            pull = target * share / (1 + np.exp(target * (rows @ self.weights + self.bias)))
            self.weights += 40 * (rows.T @ pull - 1e-5 * self.weights)
            self.bias += 4 * pull.sum(axis=0)
        right = ((rows @ self.weights + self.bias) * target > 0) * share
        self.trust = np.clip(2 * right.sum(axis=0) - 1, 0.05, 1).astype(np.float32)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the place of the nearest codeword's language and its share of the belief."""
        margins = rows @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margins * word) * self.trust).sum(axis=1) for word in self.code], axis=1)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), (1 / belief.sum(axis=1)).astype(np.float64)


def training_sample(labelled: DataFrame, id_col: str, text_col: str, label_col: str, per_language: int) -> DataFrame:
    """``_label, _text`` of each language's ``per_language`` documents with the smallest hashed ids.

    The choice is made on hashes, first within parts of a language and then among what
    these parts kept, so that no task gets more than a few hashes for each part and only
    chosen texts are sent.  Repeated rows take a place each and are returned once.
    """
    keys = F.xxhash64(id_col).alias("_order"), F.xxhash64(id_col, text_col).alias("_key")
    rows = labelled.select(F.col(label_col).alias("_label"), F.col(text_col).alias("_text"), *keys)
    rows = rows.where(F.col("_label").isNotNull() & F.col("_text").rlike(r"\p{L}"))
    chosen = rows.select("_label", "_order", "_key", (F.col("_key") % SAMPLE_PARTS).alias("_part"))
    for group in (["_label", "_part"], ["_label"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("_order", "_key"))
        chosen = chosen.withColumn("_place", place).where(F.col("_place") <= per_language).drop("_place")
    # two numbers per sampled document, of which the driver gets all features anyway
    few = F.broadcast(chosen.select("_label", "_key"))
    return rows.join(few, ["_label", "_key"], "left_semi").dropDuplicates(["_label", "_key"]).select("_label", "_text")


def fit(labelled: DataFrame, id_col: str, text_col: str, label_col: str, per_language: int = SAMPLE_PER_LANGUAGE):
    """A classifier learned from the bounded sample of ``labelled``."""
    sample = training_sample(labelled, id_col, text_col, label_col, per_language)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [ngram_features(t.as_py()).tobytes() for t in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "row"])

    found = sorted((r["label"], bytes(r["row"])) for r in map_batches(sample, step, "label string, row binary").collect())
    languages = sorted({label for label, _ in found})
    rows = np.frombuffer(b"".join(row for _, row in found), np.float32).reshape(-1, FEATURES)
    return OutputCodeClassifier(languages, rows, np.array([languages.index(label) for label, _ in found], np.int64))


def identify(docs: DataFrame, model: OutputCodeClassifier, id_col="doc_id", text_col="text") -> DataFrame:
    """``id_col, lang_pred, score, ambiguous`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, names, scores = shared.value, [], []
        for i in range(0, batch.num_rows, 1000):
            texts = [t.as_py() or "" for t in batch.column(1)[i : i + 1000]]
            known = np.array([bool(model.languages and LETTER.search(t)) for t in texts])
            name, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                best, score[known] = model.predict(np.stack([ngram_features(t) for t, k in zip(texts, known, strict=True) if k]))
                name[known] = np.array(model.languages, object)[best]
            names += name.tolist()
            scores += score.tolist()
        close = [score < AMBIGUOUS for score in scores]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())],
            names=[id_col, "lang_pred", "score", "ambiguous"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), step, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")


def fold(id_column: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: the CRC-32 of its id as text, modulo; 0 without an id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))
