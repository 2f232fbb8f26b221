"""Ranked search against a plain scorer that looks at every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from viewrank.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERMS.findall(text or "")]


def plain_search(docs, items, n=10):
    counted = [(key, Counter(terms(text)), len(terms(text))) for key, text in docs]
    n_docs, length = sum(size > 0 for _, _, size in counted), sum(size for _, _, size in counted)
    df = Counter(t for _, found, _ in counted for t in found)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in items:
        scores = []
        for key, found, size in counted:
            m = 25 + (75 * size * n_docs) // max(length, 1)
            score = sum(weight[t] * ((10**9 * found[t]) // (1000 * found[t] + 8 * m)) for t in terms(text) if t in found)
            scores.append((-score, key is None, key))
        best = [(item, rank, key, -s) for rank, (s, _, key) in enumerate(sorted(scores)[:n], 1) if s < 0]
        out += best
    return sorted(out, key=str)


def test_finds_what_a_plain_scorer_finds(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    some = [text for _, text in docs if text][:12]
    items = [(i, text[:200]) for i, text in enumerate(some)] + [(3, "same words again again É"), (50, None), (51, ""), (52, "unheard-of")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in search.search(documents, queries).collect()]
    assert sorted(found, key=str) == plain_search(docs, items)


def test_best_first_search_over_small_segments(monkeypatch):
    draw = np.random.default_rng(3)
    monkeypatch.setattr(search, "AT_ONCE", 2)
    for _ in range(60):
        n_docs, n_terms = int(draw.integers(1, 60)), 6
        impact = draw.integers(1, 5, (n_terms, n_docs)) * (draw.random((n_terms, n_docs)) < draw.random((n_terms, 1)))
        found_in = (impact > 0).sum(axis=1)
        lists = search.PostingLists(found_in, np.nonzero(impact)[1], impact[impact > 0])
        terms_, repeats = np.arange(n_terms), draw.integers(1, 4, n_terms)
        places, scores = search.best_documents(lists, terms_, repeats, 5)
        total = repeats @ impact
        expected = [i for i in np.lexsort((np.arange(n_docs), -total)) if total[i] > 0][:5]
        assert places.tolist() == expected
        assert scores.tolist() == total[expected].tolist()


def test_no_documents(spark, no_documents):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(no_documents, queries).collect() == []
    assert search.search(queries.withColumnRenamed("item_id", "doc_id"), queries.where("false")).collect() == []
