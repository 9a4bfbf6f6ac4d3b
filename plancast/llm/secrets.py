"""Credentials and random strings in texts.

Patterns find assignments to password-like names, cloud access keys and long
hexadecimal strings. A second test finds random strings that no pattern knows: a
vocabulary learnt from prose covers words with few tokens and random characters
with many, so a string with few characters per token is suspicious. Words, known
digests and identifiers (UUIDs) are left out of that test. Paths and hyphenated names
can hold a random string between words, so each stretch of a string is judged too, and
the whole string is reported if one is suspicious.

All positions are code points of the whole text, the end exclusive. A null text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.llm.packing import encoding

KINDS = ["assign", "access", "hex", "random"]
SPANS = "array<struct<kind: string, start: int, end: int>>"

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Access keys, hexadecimal strings and random strings all lie inside such runs.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests, and UUIDs.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
VALUE = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
# Shorter strings are judged by their stretches alone: in dates and numbers of that length signs outweigh the rest.
WHOLE = 20
STRETCH = 16
# What is left out as a whole string is also left out between the signs of a longer one.
CLEAN = re.compile(rf"(?<![A-Za-z0-9])(?:{KNOWN.pattern}|[A-Z]?[a-z]{{{STRETCH},}}|[A-Z]{{{STRETCH},}}|[0-9]{{{STRETCH},}})(?![A-Za-z0-9])")
SIGNS = b"+/_=-"


def has_random_stretch(value: str, pieces, characters_per_token: float) -> bool:
    """Whether some neighbouring tokens with ``STRETCH`` characters or more have few characters each.

    Tokens of signs alone belong to a stretch, up to a quarter of it, but are not judged, or names of many
    short words would look random.
    """
    at = 0
    for start, end in [*(m.span() for m in CLEAN.finditer(value)), (len(value), len(value))]:
        tokens = pieces(value[at:start]) if start - at >= STRETCH else []
        first = total = judged = n = 0
        for token in tokens:
            total += len(token)
            if token.strip(SIGNS):
                judged, n = judged + len(token), n + 1
            while total - len(tokens[first]) >= STRETCH:
                total -= len(tokens[first])
                if tokens[first].strip(SIGNS):
                    judged, n = judged - len(tokens[first]), n - 1
                first += 1
            if total >= STRETCH and STRETCH * 3 / 4 <= judged < characters_per_token * n:
                return True
        at = end
    return False


def find_in(text: str, pieces, characters_per_token: float) -> list[tuple[str, int, int]]:
    """Spans of one text by start, then in the order of ``KINDS``; ``pieces`` cuts a string into its tokens' bytes."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in RUN.finditer(text):
        start, end = run.span()
        found += [("access", *m.span()) for m in ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
        for m in VALUE.finditer(text, start, end):
            value = m[0]
            if WORD.fullmatch(value) or KNOWN.fullmatch(value):
                continue
            if (len(value) >= WHOLE and len(value) < characters_per_token * len(pieces(value))
                    or has_random_stretch(value, pieces, characters_per_token)):
                found.append(("random", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: Column, ranks: bytes, characters_per_token: float = 1.75) -> Column:
    """Spans of secrets in each text; ``ranks`` is a tiktoken rank file's content."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks)
        pieces = lambda value: vocabulary.decode_tokens_bytes(vocabulary.encode_ordinary(value))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), x, strict=True))
                             for x in find_in(t.as_py() or "", pieces, characters_per_token)] for t in texts], kind)

    return spans(text)


def redacted(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with each of the ascending spans replaced; spans that overlap share one mark."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += text[at:start], mark
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span of ``find_secrets`` replaced by ``mark``. Null stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([t if not t or not f else redacted(t, [(s["start"], s["end"]) for s in f], mark)
                            for t, f in zip(texts.to_pylist(), found.to_pylist(), strict=True)], pa.string())

    return clean(text, spans)


def without_secrets(text: Column, ranks: bytes, characters_per_token: float = 1.75, mark: str = "[secret]") -> Column:
    """``find_secrets`` and ``redact`` in one step, for texts whose spans aren't needed."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks)
        pieces = lambda value: vocabulary.decode_tokens_bytes(vocabulary.encode_ordinary(value))
        for texts in batches:
            yield pa.array([t and redacted(t, [s[1:] for s in find_in(t, pieces, characters_per_token)], mark)
                            for t in texts.to_pylist()], pa.string())

    return clean(text)
