"""The operations of this package, applied to a folder of tables.

Every function takes a session and the folder, reads the whole table it names and returns
its full result. Vocabularies come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bpe, fingerprints, mixing, neighbours, packing, quality, secrets, token_counts, warc
from plancast.llm import near_duplicates as near
from plancast.llm.near_vectors import near_vectors
from plancast.session import checkpoint_path

COPIES = near.Similarity(width=3, percent=85)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id rows of 2048 with segment bounds and positions, from all documents."""
    return packing.pack_documents(table(spark, data_dir, "documents"), packing.read_ranks())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    trip = bpe.round_trips(F.col("text"), bpe.vocabulary_json()).alias("trip")
    return table(spark, data_dir, "documents").select("doc_id", trip).select("doc_id", "trip.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the curriculum takes from each document, and when, in training order."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"))
    return (plan.withColumn("first_position", F.get("positions", F.lit(0)))
            .repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, one of each kept."""
    return near.near_duplicates(table(spark, data_dir, "documents"), COPIES)


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, one of each kept."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and longest-match pieces of each document."""
    counts = token_counts.count_pieces(F.col("text"), bpe.vocabulary_json()).alias("counts")
    return table(spark, data_dir, "documents").select("doc_id", counts).select("doc_id", "counts.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = checkpoint_path(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", "refers_to")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the patterns' finds, and all spans."""
    found = table(spark, data_dir, "documents").select(
        "doc_id", secrets.find_secrets(F.col("text"), packing.read_ranks()).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(_listed(patterns).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document for good text, and whether the draw keeps it."""
    return quality.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def compared_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of ``text`` to ``edited`` and to ``next_text``."""
    return versions.select("doc_id", "text", "edited", fingerprints.compare(
        F.col("text"), F.col("edited"), F.col("next_text")).alias("c")).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("c")[0]["fingerprint"].alias("fingerprint"), F.col("c")[1]["fingerprint"].alias("edited_fingerprint"),
        F.col("c")[1]["likeness"].alias("near_edited"), F.col("c")[2]["likeness"].alias("near_next"))
