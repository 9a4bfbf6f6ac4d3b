"""Group balances: weekly flows, scenario projections and shortage flags.

A group pools the stock, demand and supply of its code numbers. For every group
row (group code and description) and every week of the disposition horizon the
projection is

    balance[w] = stock + sum over weeks <= w of (supply - demand)

under four supply/demand scenarios, with no floor at zero, so a shortage carries
forward. The large inputs are aggregated first (per code number and week, then
per group and week); everything after that is groups x scenarios x weeks rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import legacy_week_label
from plancast.operators.master import (
    codenumber_groups,
    codenumber_multiplicity,
    group_mapping,
    group_rows,
)
from plancast.operators.supply import CONFIRMED, REQUESTED

# Disposition measures used by the balances.
STOCK = "Stock"
NET_FORECAST = "NetForecast"
ORDERS_CDD = "CustOrders CDD"
ORDERS_RDD = "CustOrders RDD"
SUPPLY_LP = "Supply LP"
OVERVIEW_MEASURES = [STOCK, ORDERS_CDD, ORDERS_RDD, NET_FORECAST, SUPPLY_LP]

# Scenarios of the balance report: (name, supply kind, demand figures). The
# healthy-stock row is shown without a balance.
SCENARIOS = [
    ("Forecast_confirmed", CONFIRMED, ("forecast", "orders_rdd")),
    ("Forecast_requested", REQUESTED, ("forecast", "orders_rdd")),
    ("Healthy_stock_forecast", None, ()),
    ("Orders_CDD_confirmed", CONFIRMED, ("orders_cdd",)),
    ("Orders_RDD_confirmed", CONFIRMED, ("orders_rdd",)),
]
SCENARIO_NAMES = [s[0] for s in SCENARIOS]
HEALTHY = "Healthy_stock_forecast"

# Weeks the shortage flag looks at.
FLAG_WEEKS = 19
# Weeks the saved report actually evaluates.
SAVED_FLAG_WEEKS = 2

GROUP_ROW = ["group_code", "group_description"]


def _weeks_array(weeks: list[dt.date]) -> F.Column:
    return F.array(*[F.lit(w) for w in sorted(weeks)])


def scenario_grid(master: DataFrame, weeks: list[dt.date],
                  scenarios: list[str] = SCENARIO_NAMES) -> DataFrame:
    """Every group row, scenario and horizon week, including groups without facts."""
    return (group_rows(master)
            .withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
            .withColumn("week_start", F.explode(_weeks_array(weeks))))


def disposition_with_groups(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Every cleaned disposition cell once per mapping row of its code number.

    A code number listed under two components of one group therefore appears
    twice; a cell without mapping is kept once with null group columns.
    """
    mapping = group_mapping(master).select("codenumber", "group_code", "group_description")
    return (cells.join(mapping, "codenumber", "left")
            .select("src_file", "src_row", "codenumber", "group_code", "group_description",
                    "measure", "week_start", "qty"))


def _figures_per_code(cells: DataFrame, as_of: dt.date) -> DataFrame:
    """Disposition figures per code number and week: map-side combinable sums."""
    m = F.col("measure")
    return (cells.where(F.col("codenumber").isNotNull()
                        & m.isin(STOCK, NET_FORECAST, ORDERS_CDD, ORDERS_RDD))
            .groupBy("codenumber", "week_start")
            .agg(F.sum(F.when((m == STOCK) & (F.col("week_start") == F.lit(as_of)),
                              F.col("qty"))).alias("stock"),
                 F.sum(F.when(m == NET_FORECAST, F.col("qty"))).alias("forecast"),
                 F.sum(F.when(m == ORDERS_CDD, F.col("qty"))).alias("orders_cdd"),
                 F.sum(F.when(m == ORDERS_RDD, F.col("qty"))).alias("orders_rdd")))


def weekly_flows(cells: DataFrame, master: DataFrame, lines: DataFrame,
                 weeks: list[dt.date], as_of: dt.date, dedupe: bool = False) -> DataFrame:
    """Opening stock, demand and scheduled supply per group row and week.

    ``cells`` is the cleaned disposition, ``lines`` the supply schedule.
    Disposition figures join the master mapping on code number; by default every
    mapping row counts, and a group row takes all figures of its group code, as
    the balance report does. With ``dedupe=True`` a code number counts once per
    (group code, description). Supply is summed per kind, group code and ETD
    week. Missing figures are 0; stock is repeated on every week.

    The disposition is first reduced to one row per code number and week, and
    only that reduced table meets the mapping: the mapping's fan-out is applied
    as a multiplicity instead of copying fact rows.
    """
    per_code = _figures_per_code(cells, as_of)
    figures = ["stock", "forecast", "orders_cdd", "orders_rdd"]
    if dedupe:
        mult = codenumber_groups(master).where(F.col("group_code").isNotNull()) \
            .withColumn("n", F.lit(1).cast("long"))
        keys = GROUP_ROW
    else:
        mult = codenumber_multiplicity(master)
        keys = ["group_code"]
    per_group = (per_code.join(mult, "codenumber", "inner")
                 .groupBy(*keys, "week_start")
                 .agg(*[F.sum(F.col(f) * F.col("n")).alias(f) for f in figures]))

    supply = (lines.where(F.col("group_code").isNotNull())
              .groupBy("group_code", F.col("etd_week").alias("week_start"))
              .agg(F.sum(F.when(F.col("kind") == CONFIRMED, F.col("qty"))).alias("confirmed"),
                   F.sum(F.when(F.col("kind") == REQUESTED, F.col("qty"))).alias("requested")))

    grid = group_rows(master).withColumn("week_start", F.explode(_weeks_array(weeks)))
    # A null description is a group row of its own, so it must find its figures too.
    joined = keys + ["week_start"]
    per_group = per_group.withColumnsRenamed({k: f"of_{k}" for k in joined})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in joined])
    out = (grid.join(per_group, same, "left").drop(*[f"of_{k}" for k in joined])
           .join(supply, ["group_code", "week_start"], "left"))
    # Opening stock sits in the first week; every week of a group row carries it.
    stock = F.sum(F.col("stock")).over(Window.partitionBy(*GROUP_ROW))
    return out.select(
        "group_code", "group_description", "week_start",
        F.coalesce(stock, F.lit(0)).cast("long").alias("stock"),
        *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f) for f in figures[1:]],
        *[F.coalesce(F.col(f), F.lit(0.0)).cast("double").alias(f)
          for f in ("confirmed", "requested")])


def projected_balances(flows: DataFrame, flag_weeks: int = FLAG_WEEKS) -> DataFrame:
    """Weekly balance per group row, scenario and week, with the shortage flags.

    ``negative_balance`` is true when the smallest balance of the first
    ``flag_weeks`` weeks is below zero; ``is_negative`` marks each negative week.
    The healthy-stock rows carry no balance and are never flagged.
    """
    entries = []
    for name, supply_kind, demand in SCENARIOS:
        if supply_kind is None:
            net = F.lit(None).cast("double")
        else:
            dem = sum((F.col(d) for d in demand[1:]), F.col(demand[0]))
            net = F.col(supply_kind) - dem
        entries.append(F.struct(F.lit(name).alias("scenario"), net.cast("double").alias("net")))
    stacked = (flows.withColumn("_s", F.explode(F.array(*entries)))
               .select(*GROUP_ROW, "week_start", "stock", "_s.scenario", "_s.net"))
    part = Window.partitionBy(*GROUP_ROW, "scenario")
    running = part.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.when(F.col("scenario") != HEALTHY,
                     F.col("stock") + F.sum("net").over(running))
    with_bal = stacked.withColumn("balance", balance.cast("double"))
    flag_end = F.date_add(F.min("week_start").over(part), 7 * flag_weeks)
    flagged = with_bal.withColumn(
        "negative_balance",
        F.coalesce(F.min(F.when(F.col("week_start") < flag_end, F.col("balance"))).over(part) < 0,
                   F.lit(False)))
    return flagged.select(
        *GROUP_ROW, "scenario", "week_start",
        legacy_week_label("week_start").alias("week_label"),
        "balance",
        (F.col("balance") < 0).alias("is_negative"),
        "negative_balance",
        F.lit(None).cast("string").alias("comments"))


def shortage_flags(balances: DataFrame, flag_weeks: int = FLAG_WEEKS) -> DataFrame:
    """Per group row and scenario: flag, lowest flagged balance, first short week, closing balance."""
    keys = GROUP_ROW + ["scenario"]
    part = Window.partitionBy(*keys)
    b = (balances.withColumn("_first", F.min("week_start").over(part))
         .withColumn("_last", F.max("week_start").over(part)))
    in_flag = F.col("week_start") < F.date_add(F.col("_first"), 7 * flag_weeks)
    return (b.groupBy(*keys)
            .agg(F.max("negative_balance").alias("negative_balance"),
                 F.min(F.when(in_flag, F.col("balance"))).alias("min_balance_19"),
                 F.min(F.when(F.col("balance") < 0, F.col("week_start"))).alias("first_short_week"),
                 F.max(F.when(F.col("week_start") == F.col("_last"), F.col("balance")))
                 .alias("closing_balance")))


def shortage_worklist(flags: DataFrame) -> DataFrame:
    """Group rows that run short under confirmed supply, with the quantity they lack at worst.

    ``requested_covers`` tells whether the shortage would not arise if suppliers delivered as requested.
    """
    confirmed, requested = (F.col("scenario") == name for name in ("Forecast_confirmed", "Forecast_requested"))
    return (flags.groupBy(*GROUP_ROW)
            .agg(F.max(F.when(confirmed, F.col("negative_balance"))).alias("short"),
                 F.max(F.when(confirmed, F.col("first_short_week"))).alias("first_short_week"),
                 F.max(F.when(confirmed, -F.col("min_balance_19"))).alias("missing_qty"),
                 F.max(F.when(requested, ~F.col("negative_balance"))).alias("requested_covers"))
            .where("short").drop("short"))


def shortage_flags_as_saved(balances: DataFrame, weeks: int = SAVED_FLAG_WEEKS) -> DataFrame:
    """The flag as the saved report evaluates it: only its first ``weeks`` weeks have formulas."""
    return (shortage_flags_window(balances, weeks)
            .select(*GROUP_ROW, "scenario", "negative_balance"))


def shortage_flags_window(balances: DataFrame, weeks: int) -> DataFrame:
    """Flag per group row and scenario over the first ``weeks`` weeks of the horizon."""
    keys = GROUP_ROW + ["scenario"]
    first = F.min("week_start").over(Window.partitionBy(*keys))
    b = balances.withColumn("_in", F.col("week_start") < F.date_add(first, 7 * weeks))
    return (b.groupBy(*keys)
            .agg(F.coalesce(F.min(F.when(F.col("_in"), F.col("balance"))) < 0, F.lit(False))
                 .alias("negative_balance")))


def opening_stock_by_group(cells: DataFrame, master: DataFrame, as_of: dt.date) -> DataFrame:
    """Opening stock (first disposition week) per group row; 0 for groups without stock.

    Figures are matched on group code only, as in the balance report.
    """
    per_code = (cells.where((F.col("measure") == STOCK) & (F.col("week_start") == F.lit(as_of))
                            & F.col("codenumber").isNotNull())
                .groupBy("codenumber").agg(F.sum("qty").alias("stock")))
    per_group = (per_code.join(codenumber_multiplicity(master), "codenumber")
                 .groupBy("group_code").agg(F.sum(F.col("stock") * F.col("n")).alias("stock")))
    return (group_rows(master).join(per_group, "group_code", "left")
            .select(*GROUP_ROW, F.coalesce(F.col("stock"), F.lit(0)).cast("long").alias("stock")))


def planned_receipts(cells_with_groups: DataFrame) -> DataFrame:
    """Non-zero ERP planned receipts ('Supply LP') by code number, group and arrival week."""
    return (cells_with_groups
            .where((F.col("measure") == SUPPLY_LP) & (F.col("qty") != 0))
            .select("codenumber", "group_code", "group_description",
                    F.col("week_start").alias("eta_week"), "qty"))


def short_group_components(flags: DataFrame, master: DataFrame,
                           scenario: str = "Forecast_confirmed") -> DataFrame:
    """Components and code numbers of the groups flagged short under ``scenario``."""
    short = (flags.where((F.col("scenario") == scenario) & F.col("negative_balance"))
             .select(*GROUP_ROW, "first_short_week", "min_balance_19"))
    parts = master.select("group_code", "component", "codenumber").distinct()
    return (short.join(parts, "group_code")
            .select(*GROUP_ROW, "component", "codenumber", "first_short_week",
                    "min_balance_19"))


def net_requirements(balances: DataFrame, scenario: str = "Forecast_confirmed") -> DataFrame:
    """Extra supply needed per group row and week to keep the balance from going negative.

    The cumulative requirement by week w is the largest shortfall (negative
    balance) of weeks up to w, since supply added earlier carries forward; the
    net requirement of week w is its increase over the week before. Rows are
    the weeks with a positive net requirement (the order proposals).
    """
    part = Window.partitionBy(*GROUP_ROW).orderBy("week_start")
    shortfall = F.greatest(F.lit(0.0), -F.col("balance"))
    cumulative = F.max(shortfall).over(part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = (balances.where(F.col("scenario") == scenario)
         .withColumn("cumulative_requirement", cumulative))
    net = F.col("cumulative_requirement") - F.coalesce(
        F.lag("cumulative_requirement").over(part), F.lit(0.0))
    return (b.withColumn("net_requirement", net)
            .where(F.col("net_requirement") > 0)
            .select(*GROUP_ROW, "week_start", "balance", "cumulative_requirement",
                    "net_requirement"))
