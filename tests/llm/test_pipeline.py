"""The stages in order: each takes what the one before it kept, and its decisions take effect."""

from __future__ import annotations

import collections
import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages(spark, documents):
    docs = documents.drop("_id").selectExpr("*", "length(text) as n_chars")
    # a made-up credential
    secret = docs.where("doc_id = 600").selectExpr(
        "700L as doc_id", "concat(substring(text, 60000), ' token = abcdefghijkl0123') as text", "lang", "source", "n_chars"
    )
    docs = docs.union(secret)
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        seen.append({r.doc_id for r in docs.collect()})
        if name != "token ids":
            assert docs.columns == columns, name
        if name == "secrets":
            text = docs.where("doc_id = 700").first()
            assert text.text.endswith("[secret]") and text.n_chars == len(text.text)
    assert all(later <= before for before, later in zip(seen, seen[1:], strict=False))
    assert not seen[0] & {500, 501, 507, 510} and {600, 700} <= seen[0]
    assert not seen[1] & set(range(300, 330)) and seen[2] == seen[1]
    assert max(collections.Counter(r.doc_id for r in docs.collect()).values()) <= 2 and docs.columns == ["doc_id", "ids"]


def test_rows_of_equal_or_no_id_are_judged_apart(spark, documents):
    [long_text] = [r.text for r in documents.where("doc_id = 600").collect()]
    rows = [(None, long_text), (None, "too short"), (1, long_text[:2000]), (1, None), (2, ""), (3, " \n"), (None, None)]
    docs = spark.createDataFrame([(i, text, "aa") for i, text in rows], "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.keep_sound_text(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, long_text), (1, long_text[:2000])} and len(kept) == 2


def test_whole_run(spark, tables_root):
    rows = corpus_pipeline.run(spark, os.path.join(tables_root, "sf0.001")).collect()
    assert rows and all(r.ids for r in rows)
