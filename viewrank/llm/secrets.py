"""Finding secrets in text: known forms, and strings that look random.

Known forms are assignments to a secret's name, access keys and long hexadecimal
strings.  Beyond them, every long unbroken string is a candidate: a window slides
over it, the Shannon entropy of the window's characters is kept up to date by
adding the entering and removing the leaving character, and windows above the
threshold of their character class are marked.  Identifiers and placeholders on the
allow-list are cut out first, and what is left on either side is judged by itself.

A slash can be part of a base64 key or part a path.  Words at either end of a string with
slashes are path; the rest is one string if its letters and digits are mixed as in a
key, and otherwise each part of the path is judged by itself.

Positions are code points, ends exclusive.  A null text is read as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from viewrank.llm.storage import map_batches

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")  # a run this long starts where the run starts
LEAST_VALUE, LEAST_ACCESS_KEY = 12, 18
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Least bits of entropy in a window, by the classes of its characters (most possible: 4.32).
THRESHOLDS = {
    frozenset({"digit"}): 9.0,  # long numbers are no secrets
    frozenset({"lower"}): 9.0,  # nor are long words
    frozenset({"upper"}): 9.0,
    frozenset({"lower", "upper"}): 4.1,
    frozenset({"lower", "digit"}): 3.6,
    frozenset({"upper", "digit"}): 3.6,
    frozenset({"lower", "upper", "digit"}): 3.7,
}
ALLOWED = re.compile(
    r"(?<![0-9a-z])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z])"
    r"|(?-i:(?<![0-9A-Za-z+/])[0-9A-Za-z+/]*EXAMPLE(?:KEY)?(?![0-9A-Za-z+/]))"  # as sample keys end
    r"|(?<![0-9a-z+])[0-9a-z+]*(?:example|placeholder)[0-9a-z+]*|your[_-]",
    re.IGNORECASE,
)
PATH_WORD = re.compile(r"(?:[A-Za-z]?[a-z_-]{2,}|v[0-9]+|[0-9]{2,})?")
SWITCH = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")
_SHARE = [0.0] + [n * log2(n) / WINDOW for n in range(1, WINDOW + 1)]
_CLASS = {c: "digit" if c.isdigit() else "lower" if c.islower() else "upper" for c in map(chr, range(128)) if c.isalnum()}


def random_looking(value: str) -> tuple[int, int] | None:
    """From the first to past the last window whose entropy reaches its class's threshold."""
    counts: dict[str, int] = {}
    classes = {"digit": 0, "lower": 0, "upper": 0}
    order, first, last = 0.0, None, 0  # the sum of n log n over the window's characters, in windows
    for i, entering in enumerate(value):
        if i >= WINDOW:
            leaving = value[i - WINDOW]
            n = counts[leaving] = counts[leaving] - 1
            order += _SHARE[n] - _SHARE[n + 1]
            if kind := _CLASS.get(leaving):
                classes[kind] -= 1
        n = counts[entering] = counts.get(entering, 0) + 1
        order += _SHARE[n] - _SHARE[n - 1]
        if kind := _CLASS.get(entering):
            classes[kind] += 1
        if i >= WINDOW - 1:
            least = THRESHOLDS.get(frozenset(k for k, n in classes.items() if n), 9.0)
            if log2(WINDOW) - order >= least:
                first, last = i - WINDOW + 1 if first is None else first, i + 1
    return None if first is None else (first, last)


def made_of_words(value: str) -> bool:
    """Whether letters and digits seldom follow each other as they do in keys; capitals may start words."""
    return len(SWITCH.findall(value)) <= max(1, len(value) // 8)


def judged_parts(value: str, allowed: re.Pattern = ALLOWED) -> Iterator[tuple[int, int]]:
    """The stretches of a candidate that are judged by themselves."""
    start, end = 0, len(value)
    while (slash := value.find("/", start)) >= 0 and PATH_WORD.fullmatch(value, start, slash):
        start = slash + 1
    while (slash := value.rfind("/", start, end)) >= 0 and PATH_WORD.fullmatch(value, slash + 1, end):
        end = slash
    cuts = [start, *(start + edge for m in allowed.finditer(value[start:end]) for edge in m.span()), end]
    for i, j in zip(cuts[::2], cuts[1::2], strict=True):
        if (i, j) == (0, len(value)) and "/" not in value:
            yield i, j
        elif not made_of_words(value[i:j]):
            yield i, j
        else:
            yield from (m.span() for m in re.compile("[^/]+").finditer(value, i, j) if not made_of_words(m[0]))


def uncovered(start: int, end: int, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a stretch outside all known spans, which come by their starts."""
    for _, s, e in known:
        if s < end and start < e:
            if start < s:
                yield start, s
            start = e
    if start < end:
        yield start, end


def find_secrets(text: str, allowed: re.Pattern = ALLOWED) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind.

    Of random-looking strings, the parts where no known form lies are reported; a word
    that only leads up to a known form, such as the name of a hash, is not.
    """
    found = []
    small = text.lower()
    if any(name in small for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    known = sorted(found, key=lambda x: x[1])
    for m in CANDIDATE.finditer(text):
        if not random_looking(m[0]):
            continue
        for i, j in judged_parts(m[0], allowed):
            if span := random_looking(m[0][i:j]):
                start, end = m.start() + i + span[0], m.start() + i + span[1]
                rest = list(uncovered(start, end, known))
                found += [("entropy", s, e) for s, e in rest if rest == [(start, end)] or not made_of_words(text[s:e])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """``text`` with each stretch of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_documents(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """``id_col, found``: each document's secrets as an array of ``kind, start, end``."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py() or "")] for text in batch.column(1)
        ]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=[id_col, "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), step, f"`{id_col}` {kind}, found array<struct<kind:string,start:long,end:long>>"
    )


def redact_documents(docs: DataFrame, text_col="text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced; all else is unchanged, nulls stay null."""
    place = docs.columns.index(text_col)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.as_py() for t in batch.column(place)]
        clean = pa.array([t and redact(t, find_secrets(t)) for t in texts], pa.string())
        return batch.set_column(place, batch.schema.field(place).with_type(pa.string()), clean)

    return map_batches(docs, step, docs.schema)
