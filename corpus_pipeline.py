"""From raw documents to token ids, in stages that each hand on a table of documents.

STAGES lists them in order. Each function takes (spark, docs, data_dir); all but the last
return the columns of ``docs``. ``run`` applies them to a folder's documents.

Documents may lack an id or share one. To choose one of several copies, the first stage
adds a number for each row, which is written with the rows; the second uses and drops it. Its
column has a name that the documents don't use and is known by its metadata.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bpe, mixing, packing, quality, secrets
from plancast.llm.near_duplicates import near_duplicates
from plancast.llm.queries import table
from plancast.session import checkpoint_path, stored

# Marks the column that numbers the rows, for the choice among copies.
ROW = "corpus_pipeline.row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, under a name that is free."""
    name, taken = "row", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {ROW: True})


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model of good text hardly produces, and number those that stay."""
    return numbered(quality.resampled(docs, table(spark, data_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the lowest number."""
    if not any(ROW in f.metadata for f in docs.schema):
        docs = stored(numbered(docs))
    row = next(f.name for f in docs.schema if ROW in f.metadata)
    copies = near_duplicates(docs, id_column=row).where("NOT kept").select(F.col("doc_id").alias(row))
    return docs.join(copies, row, "left_anti").drop(row)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and random strings in the texts; every document stays."""
    both = docs.select(F.struct("*").alias("row"), secrets.without_secrets(F.col("text"), packing.read_ranks()).alias("clean"))
    length = F.when(F.col("clean") != F.col("row.text"), F.length("clean")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("clean"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return both.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their targets: documents in training order, repeated where the mix reads them twice."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text: doc_id, source, token_ids."""
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), bpe.vocabulary_json()).alias("token_ids"))


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", in_training_order),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each returns is written and read again."""
    docs = table(spark, data_dir, "documents")
    folder = checkpoint_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
