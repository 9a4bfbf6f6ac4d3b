"""Longest-match piece counts of texts, without building the pieces.

A word is cut into pieces greedily: the longest piece of the vocabulary first, then
the longest that starts where it ended. The counter walks a trie of the pieces one
byte at a time. When no branch fits, a failure link leads to the node of the rest
that is still open, and a number stored with the link says how many pieces were
closed on the way. Every byte is read once, so the time is linear in the text.

Words are the runs between ASCII white space, each taken with the space before it,
as byte-level vocabularies write word starts. A null or empty text has no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.llm.bpe import Remembered, tokens

ROOT = 0


class PieceCounter:
    """The trie with its failure links; ``pieces`` must hold every single byte that can occur."""

    def __init__(self, pieces: list[bytes]):
        self.child: dict[int, int] = {}  # 256 * node + byte -> node
        ends = set()
        size = 1
        for piece in pieces:
            node = ROOT
            for byte in piece:
                step = self.child.get(256 * node + byte)
                if step is None:
                    step = self.child[256 * node + byte] = size
                    size += 1
                node = step
            ends.add(node)
        self.link = [-1] * size
        self.closed = [0] * size
        branches: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            branches.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in branches.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self.link[node], self.closed[node] = ROOT, 1
                else:
                    self.link[node], self.closed[node] = self._fall(self.link[parent], self.closed[parent], byte)
        self.known = Remembered(self.count)

    def _fall(self, node: int, closed: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` fits: the node after it and the pieces closed so far."""
        while node >= 0:
            step = self.child.get(256 * node + byte)
            if step is not None:
                return step, closed
            closed += self.closed[node]
            node = self.link[node]
        return -1, closed

    def count(self, word: bytes) -> int:
        """Pieces of a word with a space before it."""
        node, pieces = self.child[ord(" ")], 0
        child, link, closed = self.child, self.link, self.closed
        for byte in word:
            step = child.get(256 * node + byte)
            while step is None:
                pieces += closed[node]
                node = link[node]
                step = child.get(256 * node + byte)
            node = step
        while node != ROOT:
            pieces += closed[node]
            node = link[node]
        return pieces


@lru_cache(maxsize=2)
def piece_counter(vocabulary_text: str) -> PieceCounter:
    """One counter for each worker process."""
    return PieceCounter(list(tokens(vocabulary_text).by_bytes))


def count_pieces(text: Column, vocabulary_text: str) -> Column:
    """struct<n_words: long, n_pieces: long> of each text, with a tokenizer file's vocabulary."""

    @F.arrow_udf("struct<n_words: long, n_pieces: long>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = piece_counter(vocabulary_text).known
        for texts in batches:
            words = [(t.as_py() or "").encode().split() for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, words), pa.int64()),
                 pa.array((sum(map(known.__getitem__, w)) for w in words), pa.int64())],
                names=["n_words", "n_pieces"])

    return counts(text)
