"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by pseudo-random rotations, each three rounds of sign flips and a fast
Hadamard transform, and assigned to the nearest of the signed axes. Near vectors often
share an axis. Each of a few tables uses a rotation of its own; a query looks at the
``probes`` axes nearest to it in every table, and all candidates found are ranked by their
exact cosine.

Tables of one row per axis are the only ones sent to every task; queries, which are repeated
for each axis that they look at, never are.

Candidates and queries meet in blocks of bounded size, one matrix product each, so no
table of pairs is built. Of equal vectors the smallest ids are enough to answer every
query, so large groups of copies don't fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plancast.session import stored

ROUNDS = 3
BLOCK_ROWS = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(n, size // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each unit vector the numbers of its nearest signed axes, nearest first."""
    n, size = vectors.shape
    x = np.zeros((n, 1 << max(0, size - 1).bit_length()))
    x[:, :size] = vectors
    signs = np.random.default_rng([table, x.shape[1]])
    for _ in range(ROUNDS):
        x = hadamard(x * signs.choice([-1.0, 1.0], x.shape[1]))
    both = np.concatenate([x, -x], axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def axes(vector: Column, tables: int, probes: int) -> Column:
    """array<struct<table, axis, turn>>: ``probes`` axes in each table, ``turn`` counting from 0."""
    kind = pa.list_(pa.struct([("table", pa.int32()), ("axis", pa.int32()), ("turn", pa.int32())]))

    @F.arrow_udf("array<struct<table: int, axis: int, turn: int>>")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            out: list[list] = [[] for _ in range(len(vectors))]
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = _matrix(vectors.take(pa.array(at)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    for i, row in zip(at, nearest_axes(x, table, probes).tolist(), strict=True):
                        out[i] += [{"table": table, "axis": axis, "turn": turn} for turn, axis in enumerate(row)]
            yield pa.array(out, kind)

    return assign(vector)


def usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite numbers."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(wide, lambda x: x != 0), F.lit(False))


def best_in_block(queries: Column, rows: Column, nearest: int) -> Column:
    """array<struct<query_id, id, score>>: for each query of a block its best rows of another block."""
    kind = pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<query_id: long, id: long, score: double>>")
    def best(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for q, r in zip(left, right, strict=True):
                query_ids, ids = (x.values.field("id").to_numpy(zero_copy_only=False) for x in (q, r))
                a, b = (_matrix(x.values.field("vector")) for x in (q, r))
                norm_a, norm_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
                close = a @ b.T / norm_b
                found = []
                for i, near in enumerate(close):
                    near[ids == query_ids[i]] = -np.inf
                    k = min(nearest, len(near))
                    floor = np.partition(near, -k)[-k]
                    at = np.flatnonzero((near >= floor - 1e-9 * norm_a[i]) & (near > -np.inf))
                    score = (a[i] * b[at]).sum(axis=1) / (norm_a[i] * norm_b[at])
                    found += [{"query_id": query_ids[i], "id": ids[at[j]], "score": score[j]}
                              for j in np.lexsort((ids[at], -score))[:nearest]]
                out.append(found)
            yield pa.array(out, kind)

    return best(queries, rows)


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = 5, tables: int = 5, probes: int = 24,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, its ``nearest`` other rows: query_id, rank, vec_id and score.

    ``score`` is the cosine in double precision; of equal scores the smaller id comes first. A query probes
    further axes of the first table, which holds every vector once, until it has met ``nearest`` others, or
    all there are. Vectors that are null, zero or hold a null or non-finite component take no part, nor do rows
    without an id; vectors are compared with those of their own length. Copies of a row with the same id
    count once.
    """
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    first = Window.partitionBy("vector").orderBy("id")
    base = named.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= nearest + 1).drop("n")
    length = F.size("vector").alias("length")
    placed = stored(base.select("id", "vector", length, F.explode(axes(F.col("vector"), tables, 1)).alias("at"))
                    .select("id", "vector", "length", "at.table", "at.axis"))
    sizes = placed.groupBy("length", "table", "axis").agg(F.count("*").alias("rows"))

    asked = rows.where(queries).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).distinct()
    every = (asked.select("id", "vector", length, F.explode(axes(F.col("vector"), tables, 1 << 20)).alias("at"))
             .select("id", "vector", "length", "at.table", "at.axis", "at.turn")
             .where((F.col("turn") < probes) | (F.col("table") == 0)))
    met = Window.partitionBy("id", "vector", "table").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    probed = (every.join(F.broadcast(sizes), ["length", "table", "axis"])
              .withColumn("met", F.coalesce(F.sum("rows").over(met), F.lit(0)))
              .where((F.col("turn") < probes) | (F.col("met") <= nearest)))

    key = ["length", "table", "axis"]

    def blocks(df: DataFrame, name: str) -> DataFrame:
        """Lists of at most about ``BLOCK_ROWS`` vectors of one axis."""
        count = df.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        return (df.join(F.broadcast(count), key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
                .groupBy(*key, "block").agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("block"))

    found = (blocks(probed, "queries").join(blocks(placed, "rows"), key)
             .select(F.explode(best_in_block(F.col("queries"), F.col("rows"), nearest)).alias("hit")).select("hit.*")
             .groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
