"""Fingerprints of texts that can be subtracted from each other.

A text is the set of its passages: runs of a few words inside its lines and sentences. Each
passage's digest goes into one cell in each of three parts of a small table, an invertible
Bloom lookup sketch, where cells only count and add up. Subtracting the sketches of two versions
removes what they share. A cell with a single digest left gives it away; taking it out of
its other cells frees more, until the differing passages are all known. If cells stay
tangled, the two sketches are built again at four times the size.

Equal texts have equal fingerprints. All texts of a batch are built and peeled together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.llm.near_duplicates import mixed

PARTS = 3
CELLS = 8  # in each part of a fingerprint
GROW = 4
TEXTS_AT_ONCE = 256
PASSAGE = re.compile(rb"(?:[^\s.!?|]+[^\S\n]*){1,3}[.!?|\s]*|[.!?|\s]+")
COMPARED = "fingerprint: string, n_passages: int, likeness: double, n_removed: int, n_added: int, removed: array<long>, added: array<long>"


def passages(text: str | None) -> np.ndarray:
    """Digests of the distinct passages of a text."""
    found = set(PASSAGE.findall((text or "").encode()))
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))


class Sketches:
    """The sketches of many texts, one after another in the same arrays."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count = np.zeros(texts * PARTS * cells, np.int64)
        self.digest = np.zeros(texts * PARTS * cells, np.uint64)
        self.check = np.zeros(texts * PARTS * cells, np.uint64)

    def add(self, text: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> None:
        """Add each digest to its text's sketch, or take it out where ``sign`` is -1."""
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        times = sign.astype(np.uint64)  # arithmetic wraps around, so -1 subtracts
        for part in range(PARTS):
            place = mixed(digests + np.uint64(part + 1)) % np.uint64(self.cells)
            at = (text * PARTS + part) * self.cells + place.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.digest, at, digests * times)
            np.add.at(self.check, at, mixed(~digests) * times)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.digest -= other.digest
        self.check -= other.check

    def peel(self) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """(solved, removed, added) for each text: digests only in the first or only in the second version."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.digest[at] * sign.astype(np.uint64)
            pure = mixed(~digests) * sign.astype(np.uint64) == self.check[at]
            text, digests, sign = at[pure] // (PARTS * self.cells), digests[pure], sign[pure]
            if not len(text):
                break
            order = np.lexsort((digests, text))
            text, digests, sign = text[order], digests[order], sign[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
            text, digests, sign = text[new], digests[new], sign[new]
            self.add(text, digests, -sign)
            found.append((text, digests, sign))
        left = (self.count != 0) | (self.digest != 0)
        text, digests, sign = map(np.concatenate, zip(*found, strict=True))
        removed, added = (by_text(text[side], digests[side], self.texts) for side in (sign > 0, sign < 0))
        return ~left.reshape(self.texts, -1).any(axis=1), removed, added


def by_text(text: np.ndarray, digests: np.ndarray, texts: int) -> list[np.ndarray]:
    """The digests of each text, ascending."""
    return np.split(digests[np.lexsort((digests, text))], np.cumsum(np.bincount(text, minlength=texts))[:-1])


def build(sets: list[np.ndarray], cells: int) -> Sketches:
    out = Sketches(len(sets), cells)
    out.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), 1)
    return out


def written(sketches: Sketches) -> list[str]:
    """Each sketch as text: counts, sums of digests, sums of checks."""
    rows = [a.reshape(sketches.texts, -1) for a in (sketches.count.astype("<i4"), sketches.digest, sketches.check.astype("<u4"))]
    return [base64.b64encode(b"".join(a.tobytes() for a in row)).decode() for row in zip(*rows, strict=True)]


def differing(first: list[np.ndarray], second: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The digests that each pair of sets has only in the first and only in the second, found by peeling."""
    removed, added = [np.zeros(0, np.uint64)] * len(first), [np.zeros(0, np.uint64)] * len(first)
    todo, cells = np.arange(len(first)), CELLS
    while len(todo):
        both = build([first[i] for i in todo], cells)
        both.subtract(build([second[i] for i in todo], cells))
        solved, out, new = both.peel()
        for k in np.flatnonzero(solved):
            removed[todo[k]], added[todo[k]] = out[k], new[k]
        todo, cells = todo[~solved], cells * GROW
    return removed, added


def differences(first: list[np.ndarray], second: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many digests each pair of sets has on one side only."""
    removed, added = differing(first, second)
    return np.array([len(d) for d in removed], np.int64), np.array([len(d) for d in added], np.int64)


def compare(text: Column, *others: Column, digests: bool = False) -> Column:
    """array<struct>: the text's fingerprint first, then those of the ``others``, compared with it.

    ``likeness`` is the share of all passages of the two texts that both have, 1 for equal sets, also for
    two empty texts, and 0 if they share none. ``n_removed`` and ``n_added`` count the passages that only
    the text or only the other one has; with ``digests``, ``removed`` and ``added`` are their
    digests, as ``passages`` gives them but signed, else null. A null text counts as empty.
    """
    kind = pa.list_(pa.struct([("fingerprint", pa.string()), ("n_passages", pa.int32()), ("likeness", pa.float64()),
                               ("n_removed", pa.int32()), ("n_added", pa.int32()),
                               ("removed", pa.list_(pa.int64())), ("added", pa.list_(pa.int64()))]))

    @F.arrow_udf(f"array<struct<{COMPARED}>>")
    def fingerprints(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows: list[list[dict]] = []
            for start in range(0, len(columns[0]), TEXTS_AT_ONCE):
                sets = [[passages(t.as_py()) for t in c.slice(start, TEXTS_AT_ONCE)] for c in columns]
                out: list[list[dict]] = [[] for _ in sets[0]]
                for k, side in enumerate(sets):
                    removed, added = differing(sets[0], side) if k else ([np.zeros(0, np.uint64)] * len(side),) * 2
                    for row, mark, a, b, gone, new in zip(
                            out, written(build(side, CELLS)), sets[0], side, removed, added, strict=True):
                        every = len(a) + len(new)
                        row.append({"fingerprint": mark, "n_passages": len(b), "n_removed": len(gone), "n_added": len(new),
                                    "removed": gone.view(np.int64) if digests else None,
                                    "added": new.view(np.int64) if digests else None,
                                    "likeness": (len(a) - len(gone)) / every if every else 1.0})
                rows += out
            yield pa.array(rows, kind)

    return fingerprints(text, *others)
