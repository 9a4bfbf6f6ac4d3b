"""Supply schedule: supplier plan cells to confirmed and requested schedule lines.

The supplier plan lists, per component, supplier, destination factory and row
tag, one quantity per ETD week. The schedule keeps one destination, splits rows
by tag into confirmed and requested lines, maps each component to its groups
and drops empty cells. Lines are not aggregated: the buyers track each one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.functions.calendar import iso_week_label, legacy_week_label
from plancast.operators.cleaning import ROW_KEY, distinct_cells
from plancast.operators.master import component_groups, group_mapping_first_rows

# Destination factory the schedule is built for.
DEFAULT_FACTORY = "CZ"
# Row-tag fragments: ': C' marks confirmed supply, ':B' requested supply.
CONFIRMED_TAG = ": C"
REQUESTED_TAG = ":B"

CONFIRMED = "confirmed"
REQUESTED = "requested"

SCHEDULE_COLUMNS = ["kind", "group_code", "component", "supplier", "etd_week", "qty",
                    "status", "shipment_id", "comment", "eta_week", "in_sap",
                    "src_file", "src_row"]


def schedule_kinds(tag: F.Column, confirmed_tag: str, requested_tag: str) -> F.Column:
    """Array of the schedule kinds a row tag selects; a tag may select both or none."""
    both = F.array(F.when(tag.contains(confirmed_tag), F.lit(CONFIRMED)),
                   F.when(tag.contains(requested_tag), F.lit(REQUESTED)))
    return F.filter(both, lambda k: k.isNotNull())


def with_tracking_columns(lines: DataFrame) -> DataFrame:
    """Add the empty tracking columns the buyers fill in later."""
    return lines.withColumns({
        "status": F.lit(None).cast("string"),
        "shipment_id": F.lit(None).cast("string"),
        "comment": F.lit(None).cast("string"),
        "eta_week": F.lit(None).cast("date"),
        "in_sap": F.lit(None).cast("boolean"),
    })


def build_supply_schedule(plan: DataFrame, master: DataFrame, as_of: dt.date,
                          factory: str = DEFAULT_FACTORY,
                          confirmed_tag: str = CONFIRMED_TAG,
                          requested_tag: str = REQUESTED_TAG) -> DataFrame:
    """Confirmed and requested schedule lines per group, from the planning week on.

    - cells landed twice count once;
    - only rows for ``factory`` (exact text) and weeks from ``as_of`` on;
    - ``kind`` comes from the row tag; a tag holding both fragments gives both kinds;
    - each row joins every (component, group) pair of the master on exact
      component text, a null group staying null; unmapped rows are dropped;
    - cells whose quantity is null or 0 are dropped; negatives and fractions stay.

    The filters are pushed into the Parquet scan before the single exchange that
    removes repeated cells.
    """
    cells = (plan.where((F.col("factory") == factory)
                        & (F.col("week_header") >= F.lit(as_of))
                        & F.col("qty").isNotNull() & (F.col("qty") != 0))
             .select("component", "date_tag", "supplier", "week_header", "qty",
                     "src_file", "src_row", "col_idx"))
    cells = distinct_cells(cells)
    tagged = (cells.withColumn("kind", F.explode(schedule_kinds(F.col("date_tag"), confirmed_tag,
                                                        requested_tag))))
    lines = tagged.join(component_groups(master), "component", "inner")
    return with_tracking_columns(
        lines.select("kind", "group_code", "component", "supplier",
                     F.col("week_header").alias("etd_week"), "qty", "src_file", "src_row")
    ).select(*SCHEDULE_COLUMNS)


def require_planning_week(plan: DataFrame, as_of: dt.date) -> None:
    """Raise ValueError unless the supplier plan has a column for the planning week.

    Without it, the schedule would silently begin with a later week.
    """
    if plan.where(F.col("week_header") == F.lit(as_of)).isEmpty():
        raise ValueError(f"the supplier plan has no column for the planning week {as_of.isoformat()}")


# Why a cell of the supplier plan gives no schedule line, in the order of the checks.
REJECT_REASONS = ["factory", "tag", "no_group", "no_quantity"]


def supply_plan_rejects(plan: DataFrame, master: DataFrame, as_of: dt.date,
                        factory: str = DEFAULT_FACTORY,
                        confirmed_tag: str = CONFIRMED_TAG,
                        requested_tag: str = REQUESTED_TAG) -> DataFrame:
    """Sheet rows of the supplier plan that yield no schedule line, with the first reason.

    Reasons, checked in order: 'factory' (not exactly the factory), 'tag' (null or
    neither fragment), 'no_group' (component matches no master component),
    'no_quantity' (every cell from ``as_of`` on is null or 0). Each cell is judged
    as the schedule judges it; where the cells of a row differ, the one that passes
    the most checks gives the reason.
    """
    current = ((F.col("week_header") >= F.lit(as_of)) & F.col("qty").isNotNull()
               & (F.col("qty") != 0))
    copied = ["component", "factory", "date_tag", "supplier"]
    # Equal cells of a row are one from here on, so the master meets few rows.
    kinds = plan.groupBy(*ROW_KEY, *copied).agg(F.max(F.coalesce(current, F.lit(False))).alias("has_qty"))
    known = (master.where(F.col("component").isNotNull())
             .select("component").distinct().withColumn("known", F.lit(True)))
    tag = F.col("date_tag")
    passed = (F.when(~F.col("factory").eqNullSafe(factory), 0)
              .when(tag.isNull() | ~(tag.contains(confirmed_tag) | tag.contains(requested_tag)), 1)
              .when(F.col("known").isNull(), 2)
              .when(~F.col("has_qty"), 3)
              .otherwise(len(REJECT_REASONS)))
    return (kinds.join(known, "component", "left")
            .groupBy(*ROW_KEY).agg(*[F.max(c).alias(c) for c in copied], F.max(passed).alias("passed"))
            .where(F.col("passed") < len(REJECT_REASONS))
            .select(*ROW_KEY, *copied, F.get(F.array(*map(F.lit, REJECT_REASONS)), "passed").alias("reason")))


def label_supply_schedule(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Schedule lines with the legacy week label and one looked-up code number.

    The code number comes from the master row listed last for the line's
    component (distinct rows, each at its first sheet row); no match gives null.
    """
    lookup = (group_mapping_first_rows(master)
              .where(F.col("component").isNotNull())
              .groupBy("component")
              .agg(F.max_by("codenumber", "first_row").alias("codenumber")))
    return (lines.join(lookup, "component", "left")
            .select("kind", "group_code", "component", "supplier", "etd_week",
                    legacy_week_label("etd_week").alias("week_label"),
                    "codenumber", "qty", "src_file", "src_row"))


def legacy_week_label_mismatch(labelled: DataFrame) -> DataFrame:
    """Weeks whose legacy label disagrees with the ISO label, with the supply they carry.

    Matching supply on the legacy label would put these lines into the wrong
    week (around the turn of the year).
    """
    return (labelled.withColumn("iso_label", iso_week_label("etd_week"))
            .where(F.col("week_label") != F.col("iso_label"))
            .groupBy("kind", "etd_week", "week_label", "iso_label")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty"))
            .select("kind", "etd_week", "week_label", "iso_label", "n_lines", "qty"))


def uncounted_supply(lines: DataFrame, horizon_end: dt.date) -> DataFrame:
    """Schedule lines the balance projection cannot count, with the reason.

    'after_horizon': ETD after the last disposition week; 'no_group': no group.
    A line meeting both gives two rows.
    """
    reasons = F.filter(
        F.array(F.when(F.col("etd_week") > F.lit(horizon_end), F.lit("after_horizon")),
                F.when(F.col("group_code").isNull(), F.lit("no_group"))),
        lambda r: r.isNotNull())
    return (lines.withColumn("reason", F.explode(reasons))
            .select("kind", "group_code", "component", "supplier", "etd_week", "qty",
                    "src_file", "src_row", "reason"))


def supplier_concentration(lines: DataFrame) -> DataFrame:
    """Per group, how much of its confirmed supply rests on its largest supplier.

    Confirmed lines are summed per (group, supplier) first, then per group:
    number of distinct suppliers, total quantity, the supplier with the largest
    quantity (ties to the greater supplier name), its quantity and its share of
    the total (null when the total is not positive).
    """
    per_supplier = (lines.where((F.col("kind") == CONFIRMED) & F.col("group_code").isNotNull())
                    .groupBy("group_code", "supplier").agg(F.sum("qty").alias("qty")))
    top = F.max_by("supplier", F.struct(F.col("qty"), F.col("supplier")))
    return (per_supplier.groupBy("group_code")
            .agg(F.count_distinct("supplier").alias("n_suppliers"),
                 F.sum("qty").alias("total_qty"),
                 top.alias("top_supplier"),
                 F.max("qty").alias("top_qty"))
            .withColumn("top_share", F.when(F.col("total_qty") > 0,
                                            F.col("top_qty") / F.col("total_qty"))))
