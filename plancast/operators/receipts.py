"""Deliveries seen from both sides: what suppliers confirm, what was asked for, what the ERP system expects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import week_start
from plancast.operators.balances import SUPPLY_LP
from plancast.operators.cleaning import distinct_cells
from plancast.operators.supply import CONFIRMED, CONFIRMED_TAG, DEFAULT_FACTORY, REQUESTED_TAG


def _summed_so_far(value: F.Column, keys: list[str], order: str) -> F.Column:
    """Running sum over the rows of ``keys``, which have one row for each week at most."""
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def erp_receipts_vs_supplier_plan(cells: DataFrame, applied: DataFrame, master: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Planned receipts and confirmed deliveries per group and arrival week, with their running difference.

    ``cells`` is the cleaned disposition, ``applied`` the schedule with the buyers' edits. A receipt counts once for
    every group that lists its code number. A delivery arrives in the week of its edited arrival, else of its
    departure. Weeks outside ``first`` to ``last`` are left out. A week appears when either side has an entry in
    it; ``open_difference`` sums confirmed minus planned up to it, so an entry in another week evens out later.
    """
    groups = (master.where(F.col("codenumber").isNotNull() & F.col("group_code").isNotNull())
              .select("codenumber", "group_code").distinct())
    planned = (cells.where((F.col("measure") == SUPPLY_LP) & (F.col("qty") != 0) & F.col("codenumber").isNotNull())
               .groupBy("codenumber", F.col("week_start").alias("arrival_week")).agg(F.sum("qty").alias("erp_qty"))
               .join(groups, "codenumber").select("group_code", "arrival_week", "erp_qty"))
    confirmed = (applied.where((F.col("kind") == CONFIRMED) & F.col("group_code").isNotNull())
                 .select("group_code", F.coalesce(week_start("eta_week"), "etd_week").alias("arrival_week"),
                         F.col("qty").alias("confirmed_qty"), F.when(F.col("in_sap"), F.col("qty")).alias("in_sap_qty")))
    figures = {"erp_qty": "long", "confirmed_qty": "double", "in_sap_qty": "double"}
    return (planned.unionByName(confirmed, allowMissingColumns=True)
            .where(F.col("arrival_week").between(F.lit(first), F.lit(last)))
            .groupBy("group_code", "arrival_week")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in figures.items()])
            .withColumn("open_difference", _summed_so_far(F.col("confirmed_qty") - F.col("erp_qty"), ["group_code"], "arrival_week")))


def unconfirmed_requests(plan: DataFrame, as_of: dt.date, factory: str = DEFAULT_FACTORY, confirmed_tag: str = CONFIRMED_TAG,
                         requested_tag: str = REQUESTED_TAG) -> DataFrame:
    """Requested and confirmed deliveries per component, supplier and week, with what is still open.

    Repeated cells count once. A tag that holds both fragments counts on both sides. Components need not be in the
    master table; a null component or supplier is a value of its own. ``open_qty`` sums requested minus
    confirmed up to the week and is negative where confirmations run ahead.
    """
    cells = distinct_cells(plan.where((F.col("factory") == factory) & (F.col("week_header") >= F.lit(as_of)) & (F.col("qty") != 0))
                           .select("component", "supplier", "date_tag", "week_header", "qty", "src_file", "src_row", "col_idx"))
    sides = {"requested": F.col("date_tag").contains(requested_tag), "confirmed": F.col("date_tag").contains(confirmed_tag)}
    return (cells.where(sides["requested"] | sides["confirmed"])
            .groupBy("component", "supplier", F.col("week_header").alias("etd_week"))
            .agg(*[F.sum(F.when(on_side, F.col("qty")).otherwise(0.0)).alias(side) for side, on_side in sides.items()])
            .withColumn("open_qty", _summed_so_far(F.col("requested") - F.col("confirmed"), ["component", "supplier"], "etd_week")))


def eta_slippage_by_supplier(applied: DataFrame) -> DataFrame:
    """Weeks between departure and edited arrival of confirmed lines, per supplier.

    ``applied`` is the schedule with the buyers' edits. Every line counts alike, whatever its quantity; suppliers
    without an arrival week have null slips.
    """
    slip = (F.date_diff(week_start("eta_week"), week_start("etd_week")) / 7).cast("long")
    return (applied.where(F.col("kind") == CONFIRMED).groupBy("supplier")
            .agg(F.count("*").alias("n_lines"), F.count("eta_week").alias("n_with_eta"), F.avg(slip).alias("avg_slip_weeks"),
                 F.min(slip).alias("min_slip_weeks"), F.max(slip).alias("max_slip_weeks")))
