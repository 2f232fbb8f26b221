"""Removal of repeated strings against plain code that looks at every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import sentence, texts_by_id
from viewrank.llm import repeats
from viewrank.llm.exchange import by_bucket


def plain(texts):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(piece)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("crowded, chunk_bytes", [(500, 3 << 20), (2, 20_000)])
def test_removal_equals_plain_code(spark, documents, monkeypatch, crowded, chunk_bytes):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    texts = texts_by_id(documents)
    draw = random.Random(8)
    passages = [texts[600][i * 500 : i * 500 + n] for i, n in enumerate([99, 100, 101, 130, 250, 700])]
    for i in range(60):  # passages between other words, at other places
        words = texts[draw.randrange(200)].split()
        words.insert(draw.randint(0, len(words)), draw.choice(passages))
        texts[1000 - i] = " ".join(words) + draw.choice(["", "z" * draw.randint(90, 300), "ab" * 80])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    rows = repeats.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain(texts)


def test_suffixes_are_sorted_within_their_groups():
    draw = np.random.default_rng(2)
    text = draw.integers(97, 99, 1500).astype(np.uint8)
    text[700:1100] = text[100:500]
    at = draw.permutation(1400)[:900]
    group = np.sort(draw.integers(0, 5, 900))
    order = repeats.sort_suffixes(text, repeats.PrefixHashes(text), at, group)
    for g in range(5):
        inside = np.flatnonzero(group == g)
        expected = sorted(inside.tolist(), key=lambda i: (text[at[i] : at[i] + 100].tobytes(), i))
        assert order[inside].tolist() == expected


def test_runs_spread_evenly_over_buckets():
    draw = random.Random(3)
    text = np.frombuffer(sentence(draw, "aa", 60_000).encode(), np.uint8)
    keys = np.sort(repeats.runs_of(text, np.array([len(text)]))[3])
    sizes = [at.stop - at.start for _, at in by_bucket(keys, 38)]
    assert len(sizes) == 38 and max(sizes) <= 3 * len(keys) / 38


def test_nothing_to_cut(no_documents):
    assert repeats.without_repeats(no_documents).count() == 0


def test_chunks_of_short_texts_only(spark):
    rows = [(i, text) for i, text in enumerate(["", None, "a", "short text", "x" * 99, "x" * 99])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), digest=True).collect()
    assert len(found) == 6 and all(r.n_removed == 0 and r.n_bytes == len(rows[r.doc_id][1] or "") for r in found)
