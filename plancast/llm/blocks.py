"""Lists of bounded size for rows that share a key.

Rows of a key that must all meet, such as the members of an index cell, are compared list
by list inside a task, so no table of pairs is built and no task holds a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: list[str], size: int, name: str) -> DataFrame:
    """The other columns of ``rows`` in lists of about ``size`` rows at most; ``block`` numbers those of a key."""
    others = [c for c in rows.columns if c not in key]
    large = rows.groupBy(*key).agg(F.ceil(F.count("*") / size).alias("blocks")).where("blocks > 1")
    return (rows.join(large, key, "left")
            .withColumn("block", F.pmod(F.xxhash64(*others), F.coalesce("blocks", F.lit(1))))
            .groupBy(*key, "block").agg(F.collect_list(F.struct(*others)).alias(name)))


def with_found(rows: DataFrame, found: DataFrame, key: str, share: float = 0.001, parts: int | None = None) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row for each ``key`` and says in ``copies`` how many rows have it.

    Keys with more than ``share`` of all rows are sent to every task, as there are at most ``1 / share`` of
    them. Their rows then need no exchange by key and are dealt out evenly, like those without a key, over ``parts``
    partitions if that is given. The key column is not returned.
    """
    values = [c for c in found.columns if c not in (key, "copies")]
    few = share * rows.count()
    hot = found.where(F.col("copies") > few).select(F.col(key), F.struct(*values).alias("of_hot"))
    rest = found.where(F.col("copies") <= few).select(F.xxhash64(key).alias("dealt"), F.col(key).alias("sought"), F.struct(*values).alias("of_rest"))
    dealt = F.when(F.col("sought").isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64("sought"))
    spread = (rows.join(F.broadcast(hot), key, "left").withColumn("sought", F.when(F.col("of_hot").isNull(), F.col(key))).drop(key)
              .withColumn("dealt", dealt))
    spread = spread.repartition(parts, "dealt", "sought") if parts else spread
    return (spread.join(rest, ["dealt", "sought"], "left").withColumn("of_hot", F.coalesce("of_hot", "of_rest"))
            .select(*[c for c in rows.columns if c != key], *[F.col(f"of_hot.{v}").alias(v) for v in values]))
