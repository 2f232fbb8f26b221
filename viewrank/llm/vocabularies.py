"""Public tokenizer vocabularies as picklable word encoders.

Both vocabularies here tokenize each word by itself, so a text's ids are its words'
ids end to end.  A worker remembers the ids of the words it has met, which spares
most of the work: running text repeats its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Sequence

import numpy as np

CACHED_WORDS = 800_000  # bound on a worker's memory of encoded words
SLICE = 1000  # words handed to a tokenizer at once; larger slices leave gaps in a worker's memory
JOINED = 200  # words that a spaceless tokenizer gets as one text


class WordEncoder:
    """Ids of words, as bytes of 32-bit integers; subclasses load and call a tokenizer."""

    def __init__(self, model):
        self.model = model
        self._open()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__init__(model)

    def _open(self) -> None:
        self._known: dict = {}

    def _encode(self, words: list) -> Iterable[Sequence[int]]:
        raise NotImplementedError

    def encode_words(self, texts: list[list]) -> list[bytes]:
        """For each text, given as its words, the ids of all its words."""
        known = self._known
        rows = [list(map(known.get, words)) for words in texts]
        gaps = [[at for at, ids in enumerate(row) if ids is None] if None in row else () for row in rows]
        new = list({words[at] for words, places in zip(texts, gaps, strict=True) for at in places})
        for i in range(0, len(new), SLICE):
            self._learn(new[i : i + SLICE])
        for words, row, places in zip(texts, rows, gaps, strict=True):
            for at in places:
                row[at] = known[words[at]]
        if len(known) > CACHED_WORDS:  # forget the words met last, which are the rarer ones
            for _ in range(len(known) - CACHED_WORDS // 2):
                known.popitem()
        return [b"".join(row) for row in rows]

    def _learn(self, words: list) -> None:
        for word, ids in zip(words, self._encode(words), strict=True):
            self._known[word] = array("i", ids).tobytes()


# What a spaceless tokenizer never joins: runs of letters, single digits and runs of signs.  Only texts
# of these characters are cut here; apostrophes and "<" can start contractions and special tokens.
_PARTS = r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=>?@\[-`{-~]+"


class SpacelessBpe(WordEncoder):
    """A ``tokenizers`` JSON model that drops white space and never merges across it."""

    @classmethod
    def from_file(cls, path: str) -> SpacelessBpe:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def _open(self) -> None:
        super()._open()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(self.model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        [self._gap] = self._tokenizer.encode("\0", add_special_tokens=False).ids
        self._merge = self._tokenizer.model.tokenize
        self._parts = re.compile(_PARTS)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelled = {ord(c): spell(c)[0][0] for c in map(chr, range(ord("ß"), ord("ÿ") + 1))}  # as the merges write them

    def _learn(self, words):
        """Words of plain letters and signs are put together from their parts, of which there are far fewer."""
        known, plain, others = self._known, [], []
        for word in words:
            lower = word.lower()
            parts = self._parts.findall(lower)
            if "".join(parts) == lower:
                plain.append((word, parts))
            else:
                others.append(word)
        for part in {part for _, parts in plain for part in parts}.difference(known):
            if part.isalpha():  # letters need the merges alone
                known[part] = array("i", [token.id for token in self._merge(part.translate(self._spelled))]).tobytes()
            else:
                others.append(part)
        super()._learn(others)
        known.update((word, b"".join([known[part] for part in parts])) for word, parts in plain)

    def _encode(self, words):
        """Ids of each word; many words go as one text, with a null character between them to tell them apart."""
        for i in range(0, len(words), JOINED):
            part = words[i : i + JOINED]
            text = " \0 ".join(part)
            if text.count("\0") >= len(part):  # a word holds the character itself
                yield from (e.ids for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False))
                continue
            ids, start = [*self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._gap], 0
            for _ in part:
                end = ids.index(self._gap, start)
                yield ids[start:end]
                start = end + 1

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, as the library gives them."""
        return self.encode_words([t.split() if _no_separators(t) else [w for w in t.split(" ") if w] for t in texts])


def _no_separators(text: str) -> bool:
    """Whether white space is the same to ``str.split`` and to a tokenizer."""
    return not any(mark in text for mark in "\x1c\x1d\x1e\x1f")


class PieceVocabulary(WordEncoder):
    """A ``sentencepiece`` model with byte fallback; words are UTF-8 bytes."""

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    def _open(self) -> None:
        super()._open()
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_proto=self.model)
        size = self._pieces.get_piece_size()
        self.is_byte = np.array([self._pieces.is_byte(i) for i in range(size)], bool)
        names = [self._pieces.id_to_piece(i) for i in range(size)]
        self.starts_word = np.array([name.startswith("\u2581") for name in names], bool)
        # a character spelled in bytes counts at its first byte
        self.n_chars = np.array(
            [not 0x80 <= int(n[3:5], 16) < 0xC0 if b else len(n.lstrip("\u2581")) for n, b in zip(names, self.is_byte, strict=True)],
            np.int64,
        )

    def _encode(self, words):
        return self._pieces.encode([w.decode() for w in words], num_threads=1)
