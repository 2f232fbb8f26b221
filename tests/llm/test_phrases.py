"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from viewrank.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(docs, per_language, least):
    found, total = {}, Counter()
    for lang, text in docs:
        count = found.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang if lang is not None else "und"] += len(words)
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in frequent.items() if len(p) == 3):
                continue
            score, _, left, right = min(
                (10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                for k in range(1, len(phrase))
            )
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:per_language], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 700)
    monkeypatch.setattr(phrases, "HOT_SHARE", 20)  # the frequent words here make up a twentieth each
    draw = random.Random(4)
    vocabulary = ["the", "The", "of", "é", "ab", "x-y", "ZZ", "\U0001f600", "\x1c", "日本"] + [f"w{i}" for i in range(40)]
    weights = [20, 5, 15] + [3] * 7 + [1] * 40

    def text():
        words = draw.choices(vocabulary, weights, k=draw.randint(0, 60))
        return "".join(w + draw.choice([" "] * 6 + ["  ", "\t", ", ", ".", "\n", "\r\n", "!? "]) for w in words)

    docs = [(draw.choice(["aa", "aa", "bb", "und", None]), text()) for _ in range(400)]
    docs += [("aa", None), (None, None), ("bb", ""), ("cc", "alone here"), ("aa", "one two three " * 3000)] + docs[:50]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, w1 int").repartition(4)
    result = phrases.mine_phrases(table, 60, 5)
    assert sorted(tuple(r) for r in result.collect()) == plain_phrases(docs, 60, 5)


def test_stripes_with_few_and_many_distinct_words():
    chunk = phrases.StripeBuilder()
    chunk.add("aa", b"A b c a b. b, a b")
    ids = {phrases.word_id("aa", w.encode()): w for w in "abc"} | {phrases.NO_WORD: ""}
    for code_bits in (63, 3):
        columns = [c.tolist() for c in chunk.stripes(code_bits)]
        found = {tuple(ids[w] for w in row[:3]): row[3] for row in zip(*columns, strict=True)}
        assert found == {("a", "b", "c"): 1, ("b", "c", "a"): 1, ("c", "a", "b"): 1, ("a", "b", ""): 2}


def test_no_documents(spark, no_documents):
    assert phrases.mine_phrases(no_documents).collect() == []
