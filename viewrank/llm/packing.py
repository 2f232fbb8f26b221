"""Packing examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (examples share it behind a
block-diagonal mask) and of tokens that bear loss: in instruction data the prompt is
read but not learned.  That makes packing a vector bin packing problem.  One sequence is
filled at a time: of the waiting examples that fit in every respect, the one whose needs
have the largest dot product with what is left goes in next.  Needs are weighed by how
much of each kind of room pieces take on average, so the scarce kind is used well.

With ``cut`` an example may be cut to fill the last gap of a sequence.  What can't fill one, as
at the end, goes into sequences as long as powers of two, so that nothing is padded.  Without
it only examples too large for an empty sequence are cut.

Each task packs the rows it reads, choosing among ``WAITING`` pieces at a time: nothing is
shuffled, memory is bounded, and a repeated task packs the same rows the same way.

Defined results: a null text is read as empty and holds the end id only; repeated rows are
packed each; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.vocabularies import SpacelessBpe

WAITING = 512  # pieces to choose from
SLICE = 1000  # texts encoded together


@dataclass(frozen=True)
class Limits:
    """What one sequence has room for."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """The ids ``start`` to ``end`` of an example, whose tokens bear loss from ``learned_from`` on."""

    key: int | None
    ids: np.ndarray
    start: int
    end: int
    learned_from: int

    @property
    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.learned_from))

    def most(self, tokens: int, loss_tokens: int) -> int:
        """How many of its first tokens fit in that much room."""
        return min(tokens, self.end - self.start, max(0, self.learned_from - self.start) + loss_tokens)

    def split(self, size: int) -> tuple[Piece, Piece]:
        return replace(self, end=self.start + size), replace(self, start=self.start + size)


class Packer:
    """Fills one sequence at a time from the pieces that wait."""

    def __init__(self, limits: Limits, cut: bool):
        self._limits, self._cut = limits, cut
        if min(limits.tokens, limits.segments - cut, limits.loss_tokens) < 1:
            raise ValueError(f"a sequence needs room for a token, a segment and a loss-bearing token: {limits}")
        self._waiting: list[Piece] = []

    def add(self, piece: Piece) -> None:
        """Let an example wait, cut where it is too large for an empty sequence."""
        while (size := piece.most(self._limits.tokens, self._limits.loss_tokens)) < piece.end - piece.start:
            first, piece = piece.split(size)
            self._waiting.append(first)
        self._waiting.append(piece)

    def __len__(self) -> int:
        return len(self._waiting)

    def sequences(self, keep: int = 0) -> Iterator[list[Piece]]:
        """Full sequences, until at most ``keep`` pieces wait."""
        pieces, left = self._waiting, len(self._waiting)
        tokens, loss = (np.array([p.needs[i] for p in pieces], float) for i in (0, 2))
        weight = [1 / self._limits.tokens**2, 1 / self._limits.loss_tokens**2]
        weight = [w * need.mean() for w, need in zip(weight, (tokens, loss), strict=True)] if left else weight
        gone = np.inf  # what a piece needs that has its place
        while left > keep:
            if self._cut and not keep and tokens[tokens < gone].sum() < self._limits.tokens:
                yield from self._powers_of_two([p for p, t in zip(pieces, tokens, strict=True) if t < gone])
                left = 0
                break
            room, loss_room, chosen = self._limits.tokens, self._limits.loss_tokens, []
            # each piece needs one segment, which adds the same to every product; with ``cut`` one is left for the gap
            while left and room and len(chosen) < self._limits.segments - self._cut:
                fits = (tokens <= room) & (loss <= loss_room)
                best = int(np.where(fits, tokens * (weight[0] * room) + loss * (weight[1] * loss_room), -1.0).argmax())
                if not fits[best]:
                    break
                chosen.append(pieces[best])
                room, loss_room = room - int(tokens[best]), loss_room - int(loss[best])
                tokens[best], left = gone, left - 1
            if self._cut and left and room:
                longest = int(np.where(tokens < gone, tokens, -1.0).argmax())
                if size := pieces[longest].most(room, loss_room):
                    first, rest = pieces[longest].split(size)
                    chosen.append(first)
                    pieces[longest], (tokens[longest], _, loss[longest]) = rest, rest.needs
                    room -= size
                    if not tokens[longest]:
                        tokens[longest], left = gone, left - 1
            if self._cut and room:
                yield from self._powers_of_two(chosen)
            else:
                yield chosen
        self._waiting = [p for p, t in zip(pieces, tokens, strict=True) if t < gone] if left else []

    def _powers_of_two(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """Sequences as long as powers of two, the longest first, within the other limits."""
        pieces = pieces[::-1]
        while pieces:
            total = sum(p.end - p.start for p in pieces)
            size = room = 1 << (min(total, self._limits.tokens).bit_length() - 1)
            loss, chosen = self._limits.loss_tokens, []
            while room and len(chosen) < self._limits.segments:
                piece = pieces.pop()
                if not (fits := piece.most(room, loss)):
                    pieces.append(piece)
                    break
                if fits < piece.end - piece.start:
                    piece, rest = piece.split(fits)
                    pieces.append(rest)
                chosen.append(piece)
                room, loss = room - fits, loss - piece.needs[2]
            yield chosen


def pack_documents(
    docs: DataFrame,
    coder: SpacelessBpe,
    end_id: int,
    limits: Limits = Limits(),
    cut: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Encode each whole text, end it with ``end_id`` and pack all of them.

    Returns one row per piece: ``id_col``; ``start``, the example's ids before it; ``ids``, its own as
    little-endian 32-bit integers; ``example_tokens``; ``loss_tokens``; ``sequence_id``; and ``offset``,
    its place in that sequence.  The text of ``prompt_col`` comes first and bears no loss.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    end = np.array([end_id], "<i4").tobytes()
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = [id_col, "start", "ids", "example_tokens", "loss_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, packer = TaskContext.get().partitionId() << 36, Packer(limits, cut)

        def rows(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for sequence in packer.sequences(keep):
                offset = 0
                for p in sequence:
                    ids = p.ids[p.start : p.end].tobytes()
                    out.append((p.key, p.start, ids, len(p.ids), p.needs[2], number, offset))
                    offset += p.end - p.start
                number += 1
            if out:
                columns = zip(zip(*out, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=names)

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                keys, prompts, texts = (c.to_pylist() for c in batch.slice(start, SLICE).columns)
                encoded = shared.value.encode_texts([t or "" for t in (*prompts, *texts)])
                for key, prompt, text in zip(keys, encoded[: len(keys)], encoded[len(keys) :], strict=True):
                    ids = np.frombuffer(prompt + text + end, "<i4")
                    packer.add(Piece(key, ids, 0, len(ids), len(prompt) // 4))
                    if len(packer) >= 2 * WAITING:
                        yield from rows(WAITING)
        yield from rows(0)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    given = docs.select(F.col(id_col).cast("long").alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    kinds = ["long", "long", "binary", "long", "long", "long", "long"]
    return given.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
