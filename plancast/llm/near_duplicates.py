"""Groups of near-equal texts, by MinHash with tensored banding.

A text is the set of its word shingles. A signature of a few minimum hashes is equal in
two texts with the probability of their Jaccard similarity to the power of its length.
Instead of computing long signatures for many tables, a small collection of short ones
is computed and every pair of them makes a table key, so ``n`` signatures serve
``n * (n - 1) / 2`` tables. Their number follows from the similarity asked for, so that a
link is missed in less than ``MISSED`` of all cases even right at the threshold.

Texts that share a key are candidates. Equal sets are joined first. Then each text under
a key is compared with the most central one there. Texts that this leaves in different
groups are compared with each other, block by block, so that no link between them is
lost and no list of pairs is built. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.blocks import with_found
from plancast.session import stored

SIGNATURE = 2
MISSED = 3e-4
BLOCK_TEXTS = 256
# Ids given to rows without one start here, so that real ids name a group first.
NO_ID = 1 << 62


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words; texts are linked from ``percent`` % Jaccard similarity on."""

    width: int = 5
    percent: int = 80

    @cached_property
    def signatures(self) -> int:
        """The fewest signatures of which two agree in all but ``MISSED`` of the pairs at the threshold."""
        p, n = (self.percent / 100) ** SIGNATURE, 2
        while (1 - p) ** n + n * p * (1 - p) ** (n - 1) > MISSED:
            n += 1
        return n


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct shingles, ascending.

    Words are the runs between ASCII white space, A to Z in lower case. A text with fewer words than
    ``width`` has its whole sequence as its one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(width, len(h))
    if not n:
        return h
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = mixed(out) + h[k:len(h) - n + 1 + k]
    return np.unique(mixed(out))


def signature_keys(hashes: np.ndarray, signatures: int, step: int = 4096) -> np.ndarray:
    """One table key for each pair of signatures."""
    n = signatures * SIGNATURE
    seeds = mixed(np.arange(1, n + 1, dtype=np.uint64))[:, None]
    least = np.min([((hashes[i:i + step] ^ seeds) * (seeds | np.uint64(1))).min(axis=1)
                    for i in range(0, len(hashes), step)], axis=0).reshape(signatures, SIGNATURE)
    short = np.zeros(signatures, np.uint64)
    for k in range(SIGNATURE):
        short = mixed(short + least[:, k])
    a, b = np.triu_indices(signatures, 1)
    return mixed(mixed(short[a] + a.astype(np.uint64)) + short[b] + b.astype(np.uint64))


def _longs(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingle_set(text: Column, width: int) -> Column:
    """array<long> of shingle hashes."""

    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _longs([shingles(t.as_py(), width) for t in texts])

    return sets(text)


def sketch(text: Column, like: Similarity) -> Column:
    """struct<n: long, digest: binary, keys: array<long>>: set size, digest of the set, table keys."""

    @F.arrow_udf("struct<n: long, digest: binary, keys: array<long>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, digests, keys = [], [], []
            for t in texts:
                h = shingles(t.as_py(), like.width)
                n.append(len(h))
                digests.append(xxhash.xxh3_128_digest(h.tobytes()))
                keys.append(signature_keys(h, like.signatures) if len(h) else h)
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(digests, pa.binary()), _longs(keys)], names=["n", "digest", "keys"])

    return sketches(text)


def linked(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``sets`` has id and set."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
            .where(100 * common >= like.percent * either).select("a", "b").distinct())


def links_between(left: list[dict], right: list[dict], percent: int) -> list[dict]:
    """Links between two blocks of texts (id, root, set) that are in different groups."""
    sizes = np.array([len(r["set"]) for r in right])
    owners, elements = np.repeat(np.arange(len(right)), sizes), np.concatenate([r["set"] for r in right])
    order = np.argsort(elements, kind="stable")
    owners, elements = owners[order], elements[order]
    roots = np.array([r["root"] for r in right])
    found = []
    for text in left:
        start = np.searchsorted(elements, text["set"], "left")
        times = np.searchsorted(elements, text["set"], "right") - start
        at = np.arange(times.sum()) + np.repeat(start - np.cumsum(times) + times, times)
        common = np.bincount(owners[at], minlength=len(right))
        close = 100 * common >= percent * (len(text["set"]) + sizes - common)
        found += [{"a": text["id"], "b": right[i]["id"]} for i in np.flatnonzero(close & (roots != text["root"]))]
    return found


def block_links(left: Column, right: Column, percent: int) -> Column:
    """array<struct<a, b>>: the links between two lists of texts."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            yield pa.array([links_between(_texts(a), _texts(b), percent) for a, b in zip(lefts, rights, strict=True)],
                           pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links(left, right)


def _texts(block: pa.ListScalar) -> list[dict]:
    ids, roots, sets = (block.values.field(k) for k in ("id", "root", "set"))
    return [{"id": i, "root": r, "set": s.values.to_numpy()}
            for i, r, s in zip(ids.to_pylist(), roots.to_pylist(), sets, strict=True)]


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id: the smallest id that its links reach.

    Each round ties the larger neighbours of an id to its smallest neighbour, then the smaller ones,
    until only stars are left; the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        links = stored(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                       .union(least.select("a", "m")).distinct())


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id among the texts that links reach, ``kept`` marks the row that has
    it. Texts without words are linked with nothing. Rows that share an id count as one document and are
    kept or not together. A row without an id joins groups as others do but never names one that has an
    id; a group of such rows alone has no component_id, and its rows are kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn(
        "id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(NO_ID)))
    sketched = stored(texts.select("doc_id", "id", sketch(F.col("text"), like).alias("s"))
                      .select("doc_id", "id", "s.n", "s.digest", "s.keys"))
    copies = stored(sketched.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1"))
    # Large groups of copies are dealt out evenly; texts without words look for none.
    rows = (with_found(sketched.withColumn("digest", F.when(F.col("n") > 0, F.col("digest"))), copies, "digest")
            .withColumn("set_id", F.coalesce("first", "id")).drop("first"))
    keyed = rows.where("n > 0 AND id = set_id").select("id", F.explode("keys").alias("key"))
    under = stored(central_under_keys(keyed))
    wanted = under.select("id").distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").select("id", shingle_set(F.col("text"), like.width).alias("set")))
    compared = under.where("id != first").select("first", "id").distinct()
    links = stored(linked(compared.select(F.col("first").alias("a"), F.col("id").alias("b")), sets, like))
    groups = components(links)
    more = links_beside(compared, groups, sets, like)
    groups = components(links.union(more)).select(F.col("id").alias("set_id"), "root")
    component = F.coalesce("root", "set_id")
    groups = stored(groups.join(copies.select(F.col("first").alias("set_id"), "copies"), "set_id", "left")
                    .select(F.col("set_id").alias("key"), "root", F.coalesce("copies", F.lit(1)).alias("copies")))
    return (with_found(rows.withColumn("key", F.col("set_id")), groups, "key")
            .withColumn("component_id", F.when(component < NO_ID, component))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def central_under_keys(keyed: DataFrame) -> DataFrame:
    """The rows (id, key) that share a key, each with ``first``, the most central text under its key.

    A text from which others were derived has the keys that most of them have, so the sum of the numbers of
    texts under its keys is larger than theirs.
    """
    sizes = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size"))
    shared = stored(keyed.join(sizes.where("low < high").select("key", "size"), "key"))
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    first = (shared.join(weight, "id").groupBy("key")
             .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
             .select("key", (-F.col("top.minus")).alias("first")))
    return shared.select("id", "key").join(first, "key")


def links_beside(compared: DataFrame, groups: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Links between texts that were compared with the same central text but are in different groups.

    At least one text of such a link is outside the central text's group. These outsiders meet all texts
    beside them in blocks of at most about ``BLOCK_TEXTS``, and only links leave a block.
    """
    key = F.col("first").alias("key")
    mains = (compared.groupBy("first").agg(F.count("*").alias("copies")).join(groups.withColumnRenamed("id", "first"), "first")
             .select(key, F.col("root").alias("main"), "copies"))
    grouped = compared.join(groups, "id", "left").select("id", "first", F.coalesce("root", "id").alias("root"), key)
    named = stored(with_found(grouped, mains, "key").withColumn("outside", F.col("root") != F.coalesce("main", "first")))
    counts = (named.groupBy("first").agg(F.count("*").alias("copies"), F.count_if("outside").alias("n_out"))
              .where("copies > 1 AND n_out > 0")
              .select(key, "copies", F.ceil(F.col("copies") / BLOCK_TEXTS).alias("blocks"), F.ceil(F.col("n_out") / BLOCK_TEXTS).alias("outs")))
    rows = with_found(named.withColumn("key", F.col("first")), counts, "key").where("blocks IS NOT NULL").join(sets, "id")
    text = F.collect_list(F.struct("id", "root", "set"))
    beside = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).groupBy("first", "block")
              .agg(text.alias("beside")))
    outside = (rows.where("outside").withColumn("out", F.pmod(F.xxhash64("id"), F.col("outs"))).groupBy("first", "out")
               .agg(text.alias("outside"), F.first("blocks").alias("blocks"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))
    return (outside.join(beside, ["first", "block"])
            .select(F.explode(block_links(F.col("outside"), F.col("beside"), like.percent)).alias("link"))
            .select("link.*").distinct())
