"""Packing keeps every id once, within all limits."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from viewrank.llm.packing import Limits, Packer, Piece, pack_documents
from viewrank.llm.vocabularies import SpacelessBpe


def padding(sizes, most):
    return sum(0 if size & (size - 1) == 0 else most - size for size in sizes)


@pytest.mark.parametrize("limits", [Limits(), Limits(100, 3, 60), Limits(64, 2, 64), Limits(10, 40, 1)])
@pytest.mark.parametrize("cut", [True, False])
def test_sequences_keep_all_limits(limits, cut):
    draw = random.Random(1)
    packer, sequences, sizes = Packer(limits, cut), [], {}
    for i in range(900):
        size = draw.randint(1, draw.choice([1, 20, 3 * limits.tokens]))
        sizes[i] = size
        packer.add(Piece(i, np.arange(size), 0, size, draw.choice([0, size // 2, size])))
        if len(packer) > 200:
            sequences += packer.sequences(100)
    sequences += packer.sequences()
    assert not len(packer)
    pieces = sorted((p.key, p.start, p.end) for s in sequences for p in s)
    for key, size in sizes.items():
        own = [p for p in pieces if p[0] == key]
        assert [p[1] for p in own] == [0, *(p[2] for p in own[:-1])] and own[-1][2] == size
    for sequence in sequences:
        tokens, segments, loss = np.sum([p.needs for p in sequence], axis=0)
        assert 0 < tokens <= limits.tokens and segments <= limits.segments and loss <= limits.loss_tokens
    if not cut:
        whole = {key for key, size in sizes.items() if size <= min(limits.tokens, limits.loss_tokens)}
        assert all(sum(p[0] == key for p in pieces) == 1 for key in whole)


def test_cutting_leaves_no_padding():
    packer = Packer(Limits(), True)
    for i in range(1, 400):
        packer.add(Piece(i, np.arange(i * 7), 0, i * 7, 0))
    sizes = [sum(p.end - p.start for p in s) for s in packer.sequences()]
    assert padding(sizes, 2048) == 0 and max(sizes) == 2048


def test_no_room():
    with pytest.raises(ValueError, match="room"):
        Packer(Limits(tokens=0), False)


@pytest.fixture(scope="module")
def coder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return SpacelessBpe.from_file(os.path.join(folder, "word_bpe_49k.json"))


def test_documents_can_be_put_together_again(documents, no_documents, coder):
    expected = {r.doc_id: np.frombuffer(coder.encode_texts([r.text or ""])[0], np.int32).tolist() + [1] for r in documents.collect()}
    rows = pack_documents(documents, coder, 1).collect()
    found, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.example_tokens == len(expected[r.doc_id])
        ids += np.frombuffer(r.ids, "<i4").tolist()
    assert found == expected
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert padding(ends.values(), 2048) == 0
    assert pack_documents(no_documents, coder, 1).collect() == []


def test_prompts_bear_no_loss(spark, coder):
    rows = [(1, "what is it", "a thing"), (2, None, "b"), (3, "c", None)]  # made-up turns
    turns = spark.createDataFrame(rows, "doc_id long, ask string, text string")
    packed = {r.doc_id: (r.example_tokens, r.loss_tokens) for r in pack_documents(turns, coder, 1, cut=False, prompt_col="ask").collect()}
    assert packed == {1: (6, 3), 2: (2, 2), 3: (2, 1)}
