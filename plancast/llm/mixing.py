"""Curriculum mixes: which documents a training run reads, how often and when.

Each source has a target, the words the run takes from it, and a schedule, its weight
over the run. The integral of the weight up to a moment is what the run has asked of
the source by then. The documents of a source stand in a fixed pseudo-random order,
repeated as often as the target needs; a document's place in that order, put through
the inverse of the integral, is its training position between 0 and 1. Sorting by
position gives the run.

Places come from running sums in two steps, over slices of a source and inside each
slice, so that a source with most of the rows is shared by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICES = 1024
WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """Weight of the ``weights[i]``-th sources over the run.

    Sources in code-point order, null last, take the entries in turn. ``early`` is the weight at the
    start relative to the mean; the weight changes evenly to ``2 - early`` at the end, so its integral
    over the run is 1.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    early: tuple[float, ...] = (1.5, 0.5, 1.0)
    share: float = 1.5
    most_repeats: float = 2.0


def word_count(text: Column) -> Column:
    """Runs of characters between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, schedule: Schedule) -> DataFrame:
    """One row for each source: source, source_size, target and early.

    ``schedule.share`` times all words are shared by weight; no source gives more than
    ``schedule.most_repeats`` times its size, and what it can't give goes to the others by weight. The
    shares are then the same multiple of the weight for all sources below their limit, so it is enough to
    find, in order of limit by weight, how many sources are full.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    n = len(schedule.weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), F.col("turn"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("turn", (F.pmod(F.row_number().over(by_name) - 1, F.lit(n)) + 1).cast("int"))
               .withColumn("weight", pick(schedule.weights)).withColumn("early", pick(schedule.early))
               .withColumn("limit", F.col("source_size") * schedule.most_repeats))
    everything = Window.partitionBy()
    filling = Window.partitionBy().orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * schedule.share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onward)).withColumn("full", F.row_number().over(filling))
    first = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("full", "level"))
    return (levels.withColumn("level", F.min(first).over(everything)["level"])
            .select("source", "source_size", "early", F.coalesce(
                F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")).alias("target")))


def position(done: Column, early: Column) -> Column:
    """When a source has given the share ``done`` of its target.

    The share given by time t is early * t + (1 - early) * t * t, the integral of its weight.
    """
    bend = 1 - early
    root = F.sqrt(F.greatest(early * early + 4 * bend * done, F.lit(0.0)))
    return F.when(early + root > 0, 2 * done / (early + root)).otherwise(F.lit(0.0))


def placed(docs: DataFrame, schedule: Schedule, id_column: str, text_column: str, source_column: str,
           whole_rows: bool = False) -> DataFrame:
    """``plan_mix``; with ``whole_rows`` each row of ``docs`` stands beside its plan as the struct ``row``."""
    sizes = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size"), *[F.struct("*").alias("row")] * whole_rows)
    order = F.xxhash64("doc_id", "size", F.lit(17))
    sizes = sizes.withColumn("order", order).withColumn("slice", F.pmod(F.col("order"), F.lit(SLICES)))
    slices = (sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
                          - F.col("slice_size")))
    targets = source_targets(sizes, schedule)
    facts = slices.join(targets, slices["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = sizes.join(facts.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                                   "before", "source_size", "target", "early"),
                      F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    # Texts settle ties between whole rows, so that a task that runs again gives each text the same place.
    ties = [F.col("row")[text_column]] * whole_rows
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size", *ties)
    start = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("size") > 0, F.greatest(F.lit(0.0), F.ceil(
        (F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size")))).otherwise(0).cast("int")
    places = F.when(F.col("rounds") > 0, F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), lambda k: position(
        (F.col("start") + k * F.col("source_size")) / F.col("target"), F.col("early")))).otherwise(F.array().cast("array<double>"))
    return (rows.withColumn("start", start).withColumn("rounds", rounds)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.col("rounds")).alias("taken"), places.alias("positions"), *["row"] * whole_rows))


def plan_mix(docs: DataFrame, schedule: Schedule = Schedule(), id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """For each row its size, source_size, target, taken words and training ``positions``.

    A document is read once for each of its positions. Where a source's target ends inside a document, the
    document counts if more than half of it lies before the end. Documents without words take no position. The order within
    a source depends on ids and sizes alone, so that a rerun gives the same mix; rows that share both are
    interchangeable. An empty table gives an empty mix.
    """
    return placed(docs, schedule, id_column, text_column, source_column)


def mix(docs: DataFrame, schedule: Schedule = Schedule(), id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """The documents in training order, each as often as the mix reads it, with all their columns.

    Every row takes its own positions, also where rows share an id or have none.
    """
    plan = placed(docs, schedule, id_column, text_column, source_column, whole_rows=True)
    return (plan.select("doc_id", "row", F.explode("positions").alias("at"))
            .repartitionByRange("at", "doc_id").sortWithinPartitions("at", "doc_id").select("row.*"))
