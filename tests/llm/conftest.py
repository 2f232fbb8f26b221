"""Small documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {
    "aa": ["ba", "lo", "ti", "re", "mu"],
    "bb": ["sch", "ung", "kei", "ter", "öb"],
    "cc": ["ció", "que", "ado", "ñar", "mos"],
}


def sentence(draw: random.Random, language: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Invented texts in three invented languages, and odd rows; an extra column has a helper's name."""
    draw = random.Random(5)
    rows = [(i, sentence(draw, lang, draw.randint(3, 120)), lang, f"s{i % 4}") for i in range(240) for lang in [draw.choice("abc") * 2]]
    rows += [(300 + i, rows[i][1], rows[i][2], "s0") for i in range(30)]  # exact copies
    rows += [(400 + i, rows[i][1] + " x", rows[i][2], None) for i in range(30)]  # near copies
    same = " ".join(["same words again"] * 40)
    odd = [None, "", " ", "\n\t", "12 34", "a", "a b", same, same, "\U0001f600 é́ \x1c\x85", "x" * 5000, "<|endoftext|> a", "ab\n\nab\n ab"]
    rows += [(500 + i, text, None, None) for i, text in enumerate(odd)]
    rows += [(600, sentence(draw, "aa", 30_000), "aa", "s1")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, _id int").repartition(5).cache()


@pytest.fixture()
def no_documents(documents):
    return documents.where("false")


def texts_by_id(documents) -> dict:
    return {r.doc_id: r.text or "" for r in documents.collect()}
