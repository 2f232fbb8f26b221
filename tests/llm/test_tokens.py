"""Encoders, fertility counts and plane files against the public tokenizer libraries and plain code."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

from tests.llm.conftest import texts_by_id
from viewrank.llm import bpe, fertility, planes
from viewrank.llm.storage import shared_folder
from viewrank.llm.vocabularies import PieceVocabulary, SpacelessBpe

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def automaton():
    return bpe.MergeAutomaton.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path("byte_bpe_50k.json"))


def test_automaton_encodes_as_the_library_does(automaton, library):
    draw = random.Random(3)
    parts = ["a", "e", "th", " ", "  ", "in", "\n", "A", "é", "1", "99", ".", "'s", "—", "ing", "\t", "不", "́", "\x1f", "\xa0", "<|endoftext|>", "aaaa", "--"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + ["ab" * 3000, " " * 700, "z" * 2000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids, text
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_merges_apply_in_order_to_repeats():
    small = bpe.MergeAutomaton.compile({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, [["a", "a"], ["a", "b"], ["aa", "b"]], {})
    assert small.encode_word(b"aaab") == (2, 3)
    assert small.encode_word(b"aab") == (4,)
    assert small.encode_word(b"aaa") == (2, 0)


def test_documents_round_trip(documents, no_documents, automaton, library):
    texts = texts_by_id(documents)
    rows = bpe.decode_documents(bpe.encode_documents(documents, automaton), automaton).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == texts[row.doc_id]
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
    assert bpe.encode_documents(no_documents, automaton).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_plane_files_hold_every_id(spark, documents, bits):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    folder = shared_folder(spark)
    planes.write_ids(documents, SpacelessBpe.from_file(path("word_bpe_49k.json")), 1, folder, bits=bits)
    rows = {r.doc_id: r for r in planes.id_checksums(planes.read_ids(spark, folder)).collect()}
    start = 0
    for doc_id, text in sorted(texts_by_id(documents).items()):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert rows[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text[:50]
        start += len(ids)


def test_plane_files_of_nothing(spark, no_documents):
    folder = shared_folder(spark)
    planes.write_ids(no_documents, SpacelessBpe.from_file(path("word_bpe_49k.json")), 1, folder)
    assert planes.read_ids(spark, folder).count() == 0


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("size", [1, 7, 8, 65_536, 65_537, 150_001])
def test_a_block_opens_alone(bits, size):
    ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    chunks, data = planes.pack(ids, bits)
    last = (size - 1) // planes.BLOCK
    assert (planes.unpack_block(chunks, data, size, last, bits) == ids[last * planes.BLOCK :]).all()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_fertility_counts_and_verdicts(documents, no_documents):
    pieces = PieceVocabulary.from_file(path("piece_bpe_32k.model"))
    texts = texts_by_id(documents)
    rows = fertility.judge_documents(documents, pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.kept and row.base_failed)
    assert fertility.judge_documents(no_documents, pieces).count() == 0


def test_bytes_and_symbols_fall_outside_the_bands(spark, documents):
    draw = random.Random(1)
    private = " ".join("".join(chr(draw.randint(0xE000, 0xF000)) for _ in range(5)) for _ in range(80))
    cut_up = " ".join(w + "%$#" for w in texts_by_id(documents)[600].split()[:200])
    odd = spark.createDataFrame([(900, private, "aa"), (901, cut_up, "aa")], "doc_id long, text string, lang string")
    every = documents.select("doc_id", "text", "lang").union(odd)
    kept = {r.doc_id: r.kept for r in fertility.judge_documents(every, PieceVocabulary.from_file(path("piece_bpe_32k.model"))).collect()}
    assert not kept[900] and not kept[901] and kept[600]


def test_long_documents_may_differ_as_documents_do(spark):
    pieces, draw = PieceVocabulary.from_file(path("piece_bpe_32k.model")), random.Random(7)
    words = [w[1:] for w in map(pieces._pieces.id_to_piece, range(20_000)) if w[0] == "\u2581" and w[1:].isascii() and w[1:].isalpha()]
    short, long = [w for w in words if len(w) == 3], [w for w in words if len(w) == 8]
    rows = []
    for i in range(120):  # each document has its own share of long words
        share, n = min(0.9, max(0.1, draw.gauss(0.5, 0.1))), 20_000 if i % 10 == 0 else 300
        rows.append((i, " ".join(draw.choice(long if draw.random() < share else short) for _ in range(n)), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.kept for r in fertility.judge_documents(docs, pieces).collect())


def test_text_spelled_in_four_byte_characters_is_kept(spark):
    draw = random.Random(8)
    letters = [chr(c) for c in range(0x1E922, 0x1E944)]  # Adlam
    rows = [(i, " ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(200)), "ff") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.kept for r in fertility.judge_documents(docs, PieceVocabulary.from_file(path("piece_bpe_32k.model"))).collect())
