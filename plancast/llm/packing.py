"""Token-id matrices for training: documents packed into rows of equal length.

Documents are encoded with a public vocabulary. One longer than a row is split into
pieces that fill whole rows and a rest; no token is lost. Pieces go into rows by
best-fit decreasing: from the longest on, each to the row with the least room that
still holds it. A segment tree over the amounts of room finds that row in a few steps.

Each task packs its documents in windows of ``window_tokens`` tokens, so memory is
bounded, nothing is shuffled, and a lost task can be repeated alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.bpe import SPLIT

RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}")
PACKED_SCHEMA = ("row_id string, n_tokens int, input_ids binary, position_ids binary, "
                 "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; ``path`` defaults to the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoder for each worker process."""
    by_bytes = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=by_bytes, special_tokens={})


def token_ids(text: str, words: tiktoken.Encoding) -> list[int]:
    """The ids of a text; white space too long for the encoder's splitting is cut out and encoded apart.

    The split pattern makes all of it one piece but for the last character, which may belong to what follows.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += words.encode_ordinary(text[at:run.start()]) + words._encode_single_piece(text[run.start():end])
        at = end
    return ids + words.encode_ordinary(text[at:])


class RoomIndex:
    """Rows by the room left in them; a segment tree tells which amounts of room occur."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of a row with the least room of ``need`` or more."""
        node = need + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return room, row


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers; the sizes in a row add up to ``length`` at most."""
    rows: list[list[int]] = []
    index = RoomIndex(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        room, row = index.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            index.add(room - size, row)
    return rows


def _packed(window: list[tuple[int | None, np.ndarray]], length: int, name: str, pad: int, kind: np.dtype) -> pa.RecordBatch:
    pieces = [(doc, at, ids[at:at + length]) for doc, ids in window for at in range(0, len(ids), length)]
    rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces], dtype=np.int64), length)
    out: list[list] = [[] for _ in range(7)]
    for k, row in enumerate(rows):
        parts = [pieces[i] for i in row]
        bounds = np.concatenate(([0], np.cumsum([len(p[2]) for p in parts])))
        ids, positions = np.full(length, pad, dtype=kind), np.zeros(length, dtype=kind)
        ids[:bounds[-1]] = np.concatenate([p[2] for p in parts])
        positions[:bounds[-1]] = np.concatenate([np.arange(len(p[2])) for p in parts])
        for column, value in zip(out, (f"{name}-{k}", int(bounds[-1]), ids.tobytes(), positions.tobytes(), bounds,
                                       [p[0] for p in parts], [p[1] for p in parts]), strict=True):
            column.append(value)
    kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = [c.split()[0] for c in PACKED_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], names=names)


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 2048, window_tokens: int = 4_000_000,
                   pad: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``length`` token ids with the segments that they hold.

    ``input_ids`` and ``position_ids`` are little-endian matrices' rows, two bytes an id where the
    vocabulary allows, else four; read them with ``numpy.frombuffer``. ``cu_seqlens`` bounds the
    segments, ``doc_ids`` names their documents and ``doc_offsets`` says at which token of the
    document each starts. Positions begin at 0 in every segment; what follows the last one is ``pad``.
    Null and empty texts have no tokens and no segment. Rows that share an id stay apart; a null id stays null.
    """
    if not 0 < length <= 65536:
        raise ValueError("length must be between 1 and 65536")
    kind = np.dtype("<u2") if len(ranks.splitlines()) <= 65536 else np.dtype("<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(ranks)
        window: list[tuple[int | None, np.ndarray]] = []
        held, part, number = 0, None, 0
        for batch in batches:
            for doc, text, where in zip(*(batch.column(i) for i in range(3)), strict=True):
                part = where.as_py() if part is None else part
                ids = np.array(token_ids(text.as_py() or "", words), dtype=kind)
                if len(ids):
                    window.append((doc.as_py(), ids))
                    held += len(ids)
                if held >= window_tokens:
                    yield _packed(window, length, f"{part}-{number}", pad, kind)
                    window, held, number = [], 0, number + 1
        if window:
            yield _packed(window, length, f"{part}-{number}", pad, kind)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.spark_partition_id().alias("part"))
    return rows.mapInArrow(pack, PACKED_SCHEMA)
