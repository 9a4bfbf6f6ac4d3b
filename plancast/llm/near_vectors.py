"""Groups of near-equal vectors, with an inverted multi-index.

Unit vectors are cut in two halves, and each half has a codebook of its own. The nearest
entries of both name a cell of the grid that the two codebooks span, so a few hundred
entries make many thousand cells.

A copy that lies in another cell has crossed the planes between the entries, so their
distance tells how unlikely the cell is. A multi-sequence traversal visits the cells of
the grid from the likeliest on, until those left hold fewer copies than ``recall`` allows.
The members of a visited cell are compared by their exact cosine, in blocks of bounded
size. Only counts and the smallest id that each vector reaches leave a block, so a large
group of near copies makes no table of pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.blocks import in_blocks, with_found
from plancast.llm.near_duplicates import components
from plancast.llm.neighbours import usable
from plancast.session import stored

# Vectors that the codebooks are fitted to, all others are only indexed; the entries of a codebook.
SAMPLE = 20_000
MOST_ENTRIES = 32
ROWS_PER_CELL = 8
BLOCK_ROWS = 1024


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each entry."""
    return np.maximum(0, (x * x).sum(axis=1)[:, None] - 2 * x @ entries.T + (entries * entries).sum(axis=1))


def codebook(x: np.ndarray, entries: int, rounds: int = 10) -> np.ndarray:
    """Cluster centres of the rows, by Lloyd's rounds from evenly spaced rows."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, min(entries, len(x))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = distances(x, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return np.unique(centres, axis=0)


def crossings(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each row, how far it lies from the plane behind which each entry is nearer than its own: 0 for its own."""
    to = distances(x, entries)
    own = to.argmin(axis=1)
    between = np.sqrt(distances(entries, entries))[own]
    past = np.maximum(0, to - to[np.arange(len(x)), own, None]) / np.maximum(2 * between, 1e-12)
    past[np.arange(len(x)), own] = 0
    return past


def multi_sequence(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) of the grid by ascending ``first[i] + second[j]``, up to ``reach``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = a[:np.searchsorted(first[a], reach, "right")], b[:np.searchsorted(second[b], reach, "right")]
    costs_a, costs_b, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    agenda = [(costs_a[0] + costs_b[0], 0, 0)] if a and b else []
    while agenda:
        cost, i, j = heapq.heappop(agenda)
        if cost > reach:
            return
        yield a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(agenda, (costs_a[i] + costs_b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(agenda, (costs_a[i + 1] + costs_b[0], i + 1, 0))


def reach_of(cosine: float, recall: float, length: int) -> float:
    """Squared distance from the planes within which ``recall`` of all copies at the threshold have crossed them.

    Their offset has the length of the chord and any direction; the part along two given normals shrinks
    with the number of dimensions. A recall of 1 gives the whole chord, beyond which no copy can lie.
    """
    part = 1 - (1 - recall) ** (2 / (length - 2)) if length > 2 else 1.0
    return (2 - 2 * cosine) * part + 1e-9


def _matrix(lists: pa.Array) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cells(vector: Column, codebooks: dict[int, tuple[np.ndarray, np.ndarray]], cosine: float, recall: float) -> Column:
    """array<int>: a vector's own cell, then the others that it visits.

    Of two cells that can hold copies of each other's members, one is visited from the other, not both ways.
    """

    def visited(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[list[int]]:
        half, width = x.shape[1] // 2, len(second)
        reach = reach_of(cosine, recall, x.shape[1])
        for a, b in zip(crossings(x[:, :half], first) ** 2, crossings(x[:, half:], second) ** 2, strict=True):
            own, *others = (i * width + j for i, j in multi_sequence(a, b, reach))
            yield [own, *(c for c in others if (own < c) == ((own + c) % 2 == 0))]

    @F.arrow_udf("array<int>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            out: list[list[int]] = [[0]] * len(vectors)
            sizes = np.array([len(v) for v in vectors])
            for size in set(sizes.tolist()) & set(codebooks):
                at = np.flatnonzero(sizes == size)
                for i, row in zip(at, visited(_matrix(vectors.take(pa.array(at))), *codebooks[size]), strict=True):
                    out[i] = row
            yield pa.array(out, pa.list_(pa.int32()))

    return found(vector)


def reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row of two lists reaches by the links between them."""
    none = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0, initial=none))
        new_left = np.minimum(left, np.where(linked, new_right, none).min(axis=1, initial=none))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def block_links(left: Column, right: Column, cosine: float) -> Column:
    """array<struct<id, n, root>>: number of linked copies and smallest id reached, for the linked vectors of two lists.

    ``right`` has members of a cell, ``left`` visitors and members. Members meet once in each role, so they
    count links only on the left.
    """
    kind = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())]))

    @F.arrow_udf("array<struct<id: long, n: long, root: long>>")
    def links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            out = []
            for a, b in zip(lefts, rights, strict=True):
                ids_a, ids_b, copies_a, copies_b = (
                    x.values.field(c).to_numpy(zero_copy_only=False) for c in ("id", "copies") for x in (a, b))
                visits = a.values.field("visits").to_numpy(zero_copy_only=False)
                linked = _matrix(a.values.field("vector")) @ _matrix(b.values.field("vector")).T >= cosine
                linked &= ids_a[:, None] != ids_b
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                linked = linked[np.ix_(rows, columns)]
                roots_a, roots_b = reached(linked, ids_a[rows], ids_b[columns])
                n_a, n_b = linked @ copies_b[columns], (copies_a * visits)[rows] @ linked
                out.append([{"id": i, "n": n, "root": r} for i, n, r in zip(
                    np.concatenate((ids_a[rows], ids_b[columns])), np.concatenate((n_a, n_b)),
                    np.concatenate((roots_a, roots_b)), strict=True)])
            yield pa.array(out, kind)

    return links(left, right)


def fitted(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Codebooks for each length of vector, from about ``SAMPLE`` rows picked by their ids."""
    rows = vectors.count()
    parts = 1 << 20
    some = vectors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < parts * min(1.0, SAMPLE / max(1, rows)))
    by_length: dict[int, list] = {}
    for row in some.select("vector").limit(2 * SAMPLE).toArrow().column(0):
        by_length.setdefault(len(row), []).append(row)
    entries = int(min(MOST_ENTRIES, max(1, (rows / ROWS_PER_CELL) ** 0.5)))
    found = {}
    for length, sample in by_length.items():
        x = _matrix(pa.array([v.as_py() for v in sample]))
        found[length] = codebook(x[:, :length // 2], entries), codebook(x[:, length // 2:], entries)
    return found


def near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.9999, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of ``cosine`` or more, in double precision;
    ``component_id`` is the smallest id that links reach, ``kept`` marks the row that has it. A link at the
    threshold is missed in about ``1 - recall`` of all cases, nearer ones are missed less; with 1 none is.
    Vectors that are null, zero or hold a null or non-finite component link with nothing, nor do rows without
    an id, which are kept. Vectors of different lengths are never linked. A repeated row counts once as a link.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    fit = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    equal = stored(rows.where(fit).distinct().groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    placed = stored(equal.withColumn("cells", cells(F.col("vector"), fitted(equal), cosine, recall))
                    .withColumn("length", F.size("vector")))
    key = ["length", "cell"]
    all_cells = placed.select("id", "copies", "vector", "length", F.posexplode("cells").alias("turn", "cell"))
    visitors = all_cells.withColumn("visits", (F.col("turn") > 0).cast("long")).drop("turn")
    members = all_cells.where("turn = 0").drop("turn")
    found = stored(in_blocks(visitors, key, BLOCK_ROWS, "left").drop("block")
                   .join(in_blocks(members, key, BLOCK_ROWS, "right").drop("block"), key)
                   .select(F.explode(block_links(F.col("left"), F.col("right"), cosine)).alias("link")).select("link.*"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = stored(equal.join(counts, "id", "left").join(groups, "id", "left")
                   .select("vector", "copies", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "id").alias("component_id")))
    linked = with_found(rows.withColumn("vector", F.when(fit, F.col("vector"))), known, "vector")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
