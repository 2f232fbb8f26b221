"""The backoff model against a plain implementation, and its probabilities against one."""

from __future__ import annotations

import collections
import functools
import re
from math import log10

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import texts_by_id
from viewrank.llm import exchange, katz

START, END = object(), object()


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class PlainModel:
    """Probabilities by the recursive definition, from counters of tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {n: collections.Counter(s for x in texts for s in self.sequences(tokens(x), n)) for n in range(1, order + 1)}
        self.words = collections.Counter({s[0]: c for s, c in self.counts[1].items()})
        self.after, self.next, self.weights = collections.Counter(), collections.defaultdict(list), {}
        for n in range(2, order + 1):
            for s, c in self.counts[n].items():
                self.after[s[:-1]] += c
                self.next[s[:-1]].append(s[-1])
        self.n = self.counts[1].total()
        self.never_seen = 1 - sum(self.share(1, c) for c in self.words.values()) / self.n

    @staticmethod
    def sequences(words, n):
        padded = [*[START] * (n - 1), *words]
        return [tuple(padded[i : i + n]) for i in range(len(words))]

    @staticmethod
    def discounted(counts, n):
        if n > 5:
            return n - 0.01
        of = collections.Counter(counts.values())
        top = 6 * of[6] / of[1] if of[1] else 1
        d = ((n + 1) * of[n + 1] / (n * of[n]) - top) / (1 - top) if top < 1 else 0
        return n * d if 0 < d < 1 else n - 0.5

    @functools.cache
    def share(self, n, count):
        return self.discounted(self.counts[n], count)

    def chance(self, before, word):
        """The probability of ``word`` after the tuple of words ``before``."""
        count = self.counts[len(before) + 1][*before, word]
        if not before:
            return self.share(1, count) / self.n if count else self.never_seen
        if count:
            return self.share(len(before) + 1, count) / self.after[before]
        if before not in self.after:
            return self.chance(before[1:], word)
        if before not in self.weights:
            freed, unseen = (1 - sum(self.chance(b, x) for x in self.next[before]) for b in (before, before[1:]))
            self.weights[before] = freed / unseen
        return self.weights[before] * self.chance(before[1:], word)


@pytest.mark.parametrize("order, chunk_tokens, bucket_keys", [(2, 1_500_000, 400_000), (2, 400, 300), (3, 400, 300), (4, 2000, 1000)])
def test_scores_equal_the_plain_model(documents, monkeypatch, order, chunk_tokens, bucket_keys):
    small = documents.where("doc_id < 60 or doc_id between 300 and 310 or doc_id between 500 and 520")
    texts = texts_by_id(small)
    held = {r.doc_id for r in small.where(F.crc32(F.col("doc_id").cast("string")) % 4 == 0).collect()}
    model = PlainModel([t for i, t in texts.items() if i not in held], order)
    monkeypatch.setattr(katz, "CHUNK_TOKENS", chunk_tokens)
    monkeypatch.setattr(exchange, "BUCKET_KEYS", bucket_keys)
    rows = katz.score_documents(small, F.crc32(F.col("doc_id").cast("string")) % 4 == 0, order=order).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        t = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(t), model.n)
        assert r.n_known == sum(x in model.words for x in t)
        assert r.base_score == pytest.approx(sum(log10((model.words[x] + 0.1) / (model.n + 0.1 * (len(model.words) + 1))) for x in t))
        assert r.score == pytest.approx(sum(log10(model.chance(s[:-1], s[-1])) for s in model.sequences(t, order)))
    contexts = [c for c in model.next if len(c) == order - 1]
    for before in [(START,) * (order - 1), *contexts[:20], *contexts[-5:]]:  # an unseen word included, they add up to one
        assert sum(model.chance(before, w) for w in [*model.words, "never seen"]) == pytest.approx(1)


def test_nothing_to_score_or_learn_from(documents, no_documents):
    assert katz.score_documents(no_documents, F.lit(False)).count() == 0
    rows = katz.score_documents(documents.where("doc_id < 5"), F.lit(True)).collect()
    assert len(rows) == 5 and all(r.score == 0 and r.n_known == 0 and r.train_tokens == 0 for r in rows)
