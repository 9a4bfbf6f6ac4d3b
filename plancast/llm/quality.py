"""Importance resampling towards good text.

Two generative models say how likely each hashed n-gram is: one of texts labelled good
(the target), one of the whole corpus (raw). The log ratio of the two, summed over a
document, is its importance weight. Adding Gumbel noise to the log weights and taking the
largest k is a draw of k documents without replacement in proportion to their weights.

k is the number of documents that the target model explains no worse than the raw one by
more than ``margin``; clean documents lie well above that, also short ones, so the draw
spares them, and text that the target hardly produces goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.session import stored

BINS = 1 << 13
# Occurrences of a bin that weigh as much as the prior belief that both models agree on it.
PRIOR = 300
# Words, and runs of other signs, as bytes in lower case.
TOKEN = re.compile(rb"[a-z0-9_\x80-\xff]+|[^a-z0-9_\x80-\xff\s]+")


def ngram_bins(text: str | None) -> np.ndarray:
    """Bins of the text's words, pairs of words, and words that repeat the one before (bin 0)."""
    tokens = TOKEN.findall((text or "").encode().lower())
    h = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(17)
    return np.concatenate((1 + h % np.uint64(BINS - 1),
                           np.where(h[:-1] == h[1:], np.uint64(0), 1 + pairs % np.uint64(BINS - 1)))).astype(np.int64)


def bin_counts(texts: DataFrame) -> np.ndarray:
    """How often each bin occurs in the column ``text``: summed in each task, then over all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_bins(text.as_py()), minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "n"])

    out = np.zeros(BINS)
    for bin_, n in texts.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        out[bin_] = n
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models for each bin, drawn towards 0 where a bin is rare; all zero without a target text."""
    if not target.sum():
        return np.zeros(BINS)
    return np.log((target + PRIOR) / (raw * (target.sum() / raw.sum()) + PRIOR))


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """A text's log importance weight; 0 for a null or empty text."""

    @F.arrow_udf("double")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(ratio[ngram_bins(t.as_py())].sum()) for t in texts], pa.float64())

    return weights(text)


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000, parts: int = 1024) -> float:
    """The k-th largest value, by counting in ever narrower ranges; only ``parts`` counts reach the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    inside = rows
    while True:
        width = (high - low) / parts
        if not width or low + width == low:
            return high
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1))
        counts = sorted(inside.groupBy(part.alias("part")).count().collect(), reverse=True)
        for at, n in counts:
            if k <= n:
                break
            k -= n
        inside = inside.where(part == at)
        if n <= few:
            return inside.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]
        low, high = inside.agg(F.min(column), F.max(column)).first()


def draw(doc_id: Column, weight: Column, seed: int) -> Column:
    """The log weight with Gumbel noise, which depends on the id and the weight."""
    even = (F.shiftrightunsigned(F.xxhash64(doc_id, weight, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return weight - F.log(-F.log(even))


def scored_texts(docs: DataFrame, labels: DataFrame, margin: float, labelled: int, seed: int, id_column: str,
                 text_column: str) -> tuple[DataFrame, np.ndarray, float]:
    """The weights and draws of all documents, the log ratio behind them, and the least draw that is kept."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    good = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    ratio = log_ratio(bin_counts(texts.join(F.broadcast(good), "doc_id", "left_semi")), bin_counts(texts))
    scored = stored(texts.select("doc_id", log_weight(F.col("text"), ratio).alias("log_weight"))
                    .withColumn("draw", draw(F.col("doc_id"), F.col("log_weight"), seed)))
    k = scored.where(F.col("log_weight") >= -margin).count()
    return scored, ratio, kth_largest(scored, "draw", k) if k else float("inf")


def resample(docs: DataFrame, labels: DataFrame, margin: float = 4.0, labelled: int = 20_000, seed: int = 1,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: doc_id, log_weight, draw (log weight with noise) and kept.

    ``labels`` has doc_id and quality, 1 for good text. The target model learns from ``labelled`` good
    documents at most, chosen by a hash of their ids; the raw model counts every document. Without a good
    document all weights are equal and all documents stay. Rows that share an id get noise by their weight too.
    """
    scored, _, least = scored_texts(docs, labels, margin, labelled, seed, id_column, text_column)
    return scored.withColumn("kept", F.col("draw") >= least)


def resampled(docs: DataFrame, labels: DataFrame, margin: float = 4.0, labelled: int = 20_000, seed: int = 1,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that ``resample`` keeps, with all their columns.

    Each row is judged by its own text, so rows without an id or with the same one don't share a fate.
    """
    _, ratio, least = scored_texts(docs, labels, margin, labelled, seed, id_column, text_column)
    return docs.where(draw(F.col(id_column), log_weight(F.col(text_column), ratio), seed) >= least)
