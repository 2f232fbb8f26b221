"""Byte-level BPE encoding and decoding with a compiled tokenization automaton.

A sequence of tokens is what BPE makes of its text exactly if no merge was missed
between two neighbours.  The automaton holds that as arcs: its states stand for
"what may follow the last token", and a token is an arc label.  It starts as one
state with an arc per byte.  Each merge ``(a, b) -> c`` then adds one gadget, in
the order of the merges: the arc ``b`` after ``a`` goes, and ``c`` may stand
wherever ``a`` could, with what could follow ``b`` after it.  Tokens that share
their successors share a state, and tokens that share their predecessors share
a column, so the table of arcs stays small (megabytes for 50,000 merges).

Encoding walks a pre-split word through the table, longest label first; a position
from which the word's end can't be reached is never entered twice.  Decoding
emits the labels of the ids.

Defined results: a null text is read as empty and gives no ids; special tokens
that stand in a text get their own id; unknown ids raise ``IndexError``.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.storage import map_batches

# The public byte-level split pattern; white space is Unicode's property of that name.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_WORDS, CACHED_LENGTH = 300_000, 64  # bound on a worker's memory of encoded words


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WhiteSpaceRun(Exception):
    """A space stands next to other white space, so words can't be told by spaces alone."""


class SpacedWords(dict):
    """Encoded ids of " word", filled as words come up.

    The split pattern gives a single space to the word after it, so a text whose
    spaces stand alone is the sum of its spaced words.
    """

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WhiteSpaceRun
        ids = self._encode(" " + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class MergeAutomaton:
    """The compiled automaton of one byte-level BPE vocabulary."""

    def __init__(self, labels: list[bytes], special: dict[str, int], state, column, arcs):
        self.labels, self.special = labels, special
        self.state, self.column, self.arcs = state, column, arcs
        self._open()

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("labels", "special", "state", "column", "arcs")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def _open(self) -> None:
        """Tables in the form the walk reads: where an arc's bit lies, and ids by label."""
        self._row = (self.state.astype(np.int64) * self.arcs.shape[1]).tolist()
        self._byte, self._bit = (self.column >> 3).tolist(), (128 >> (self.column & 7)).tolist()
        self._table = self.arcs.tobytes()
        specials = set(self.special.values())
        ids = self._ids = {label: i for i, label in enumerate(self.labels) if label and i not in specials}
        self._longest: dict[bytes, int] = {}
        for label in ids:
            if len(label) > self._longest.get(label[:4], 3):
                self._longest[label[:4]] = len(label)
        # for each label the next shorter one that it starts with
        self._shorter = [-1] * len(self.labels)
        for label, i in ids.items():
            for size in range(len(label) - 1, 0, -1):
                if label[:size] in ids:
                    self._shorter[i] = ids[label[:size]]
                    break
        self._split = regex.compile(SPLIT)
        names = sorted(self.special, key=len, reverse=True)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._spaced = SpacedWords(self._encode_part)

    @classmethod
    def compile(cls, vocabulary: dict[str, int], merges: list, special: dict[str, int]) -> MergeAutomaton:
        """Add one gadget per merge, in order, to the one-state automaton of bytes."""
        size = max([*vocabulary.values(), *special.values()], default=-1) + 1
        state, column = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        single = [i for token, i in vocabulary.items() if len(token) == 1]
        state[single] = column[single] = 0
        arcs = np.zeros((1024, 128), np.uint8)  # eight columns to a byte, the first in its highest bit
        arcs[0, 0] = 128
        users = [[len(single)], [len(single)]]  # tokens per state, and per column

        def own(kind: int, token: int) -> int:
            """The token's state or column, split off if other tokens share it."""
            nonlocal arcs
            of = (state, column)[kind]
            old = of[token]
            if users[kind][old] == 1:
                return old
            new = len(users[kind])
            if new == (arcs.shape[0], 8 * arcs.shape[1])[kind]:
                arcs = np.concatenate([arcs, np.zeros_like(arcs)], axis=kind)
            if kind:
                there = (arcs[:, old >> 3] & (128 >> (old & 7))) != 0
                arcs[there, new >> 3] |= 128 >> (new & 7)
            else:
                arcs[new] = arcs[old]
            users[kind][old] -= 1
            users[kind].append(1)
            of[token] = new
            return new

        for a, b, c in ids:
            first_way = state[c] < 0
            if first_way:
                state[c] = state[b]  # what may follow b may follow c
                users[0][state[b]] += 1
            row, col = own(0, a), own(1, b)
            arcs[row, col >> 3] &= 255 - (128 >> (col & 7))
            if first_way:
                column[c] = column[a]  # c may stand where a may
                users[1][column[a]] += 1

        packed = arcs[: len(users[0]), : (len(users[1]) + 7) >> 3].copy()
        to_byte = byte_of_character()
        labels = [b""] * size
        for token, i in vocabulary.items():
            labels[i] = bytes(to_byte[ch] for ch in token)
        for text, i in special.items():
            labels[i] = text.encode()
        return cls(labels, special, state, column, packed)

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        """Compile a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        return cls.compile(vocabulary, parts["model"]["merges"], special)

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The ids on the one path through the automaton whose labels spell ``word``."""
        end, at, last = len(word), 0, -1
        ids, labels, shorter = self._ids, self.labels, self._shorter
        table, row, byte, bit = self._table, self._row, self._byte, self._bit
        path: list[int] = []
        closed: set[int] = set()
        token = -1
        while at < end:
            if token == -1:  # arrived here: the longest label first
                size = self._longest.get(word[at : at + 4], 3)
                while (token := ids.get(word[at : at + size], -1)) == -1:
                    size -= 1
            while token != -1:
                if (last == -1 or table[row[last] + byte[token]] & bit[token]) and (
                    not closed or at + len(labels[token]) not in closed
                ):
                    break
                token = shorter[token]
            if token != -1:
                path.append(token)
                at += len(labels[token])
                last, token = token, -1
                continue
            while token == -1:  # no arc leads on: step back to the next shorter label
                closed.add(at)
                back = path.pop()
                at -= len(labels[back])
                last = path[-1] if path else -1
                token = shorter[back]
        return tuple(path)

    def _encode_part(self, text: str) -> bytes:
        return array("i", [i for word in self._split.findall(text) for i in self.encode_word(word.encode())]).tobytes()

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers, end to end."""
        if self._marks and any(mark in text for mark in self.special):
            parts = self._marks.split(text)
            return b"".join(
                array("i", [self.special[x]]).tobytes() if x in self.special else self.encode_bytes(x) for x in parts
            )
        first, *spaced = text.split(" ")
        try:
            if first[-1:].isspace():
                raise WhiteSpaceRun
            return self._encode_part(first) + b"".join(map(self._spaced.__getitem__, spaced))
        except WhiteSpaceRun:
            return self._encode_part(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return np.frombuffer(self.encode_bytes(text), np.int32).tolist()

    def decode(self, ids) -> str:
        """The text that the ids' labels spell."""
        return spell(self.labels, ids)


def spell(labels: list[bytes], ids) -> str:
    """The labels of ``ids`` as text; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, automaton: MergeAutomaton, id_col="doc_id", text_col="text") -> DataFrame:
    """``id_col, ids``: the ids of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = shared.value
        rows = [coder.encode_bytes(text.as_py() or "") for text in batch.column(1)]
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
        return pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), step, f"`{id_col}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, automaton: MergeAutomaton, id_col="doc_id") -> DataFrame:
    """``id_col, ids, decoded``: the text that each row's ids spell."""
    labels = encoded.sparkSession.sparkContext.broadcast(automaton.labels)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [spell(labels.value, row.values.to_numpy().tolist()) for row in batch.column(1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_batches(encoded.select(id_col, "ids"), step, f"`{id_col}` {kind}, ids array<int>, decoded string")


def encoding_digests(decoded: DataFrame, id_col="doc_id") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, to compare encoders by."""
    return decoded.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
