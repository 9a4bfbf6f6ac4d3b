"""End-to-end planning queries over a folder of landed extracts.

Every function takes a ``SparkSession`` and the folder holding the extract
tables and returns a lazy DataFrame. Only small, bounded values reach the
driver to parameterise the plans: the horizon weeks, the month headers of the
attach-rate export, one group's pivot columns, the names of vendors without a
code. ``as_of`` pins the planning week (default: the first week of the
disposition export).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plancast.functions.calendar import add_months
from plancast.operators import allocation, attach_forecast, audit, build_plan, cleaning, purchasing, receipts
from plancast.operators import balances as bal
from plancast.operators import master as master_ops
from plancast.operators import supply as sup
from plancast.plans.context import attach_months as export_months
from plancast.plans.context import planning_context
from plancast.sources.tables import (
    ATTACH_EXPORT,
    DISPO_EXPORT,
    GROUP_MASTER,
    OPTION_FORECAST,
    PO_REQUESTS,
    SCHEDULE_EDITS,
    SUPPLY_PLAN,
    VENDOR_CODES,
    read_extract,
)

AsOf = str | dt.date | None


# Measures each aggregate needs; cells of other measures are dropped at the scan.
FLOW_MEASURES = [bal.STOCK, bal.NET_FORECAST, bal.ORDERS_CDD, bal.ORDERS_RDD]
ALLOCATION_MEASURES = [bal.STOCK, bal.NET_FORECAST, bal.ORDERS_RDD]


# Names a table of ``cleaning.store_by_row`` that stands in for the disposition export of the folder.
DISPOSITION_TABLE_SETTING = "plancast.disposition_table"


def _disposition(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The raw disposition, and whether it is stored by sheet row."""
    table = spark.conf.get(DISPOSITION_TABLE_SETTING, None)
    return (spark.table(table), True) if table else (read_extract(spark, data_dir, DISPO_EXPORT), False)


def disposition_figures(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Cleaned disposition cells of the given measures, by default all that have a code number."""
    raw, by_row = _disposition(spark, data_dir)
    return cleaning.disposition_figures(raw, measures, by_row)


# ---- disposition ---------------------------------------------------------

def clean_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer weekly quantities per disposition sheet row, code number and measure."""
    return cleaning.clean_disposition(*_disposition(spark, data_dir))


def disposition_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned disposition cells with their group and description, unmapped cells kept."""
    return bal.disposition_with_groups(clean_disposition(spark, data_dir),
                                       read_extract(spark, data_dir, GROUP_MASTER))


def planned_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero ERP planned receipts by code number, group and arrival week."""
    cells = disposition_figures(spark, data_dir, [bal.SUPPLY_LP])
    return bal.planned_receipts(bal.disposition_with_groups(
        cells, read_extract(spark, data_dir, GROUP_MASTER)))


def opening_stock_by_group(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Opening stock of each group from the first disposition week."""
    ctx = planning_context(spark, data_dir, as_of)
    return bal.opening_stock_by_group(disposition_figures(spark, data_dir, [bal.STOCK]),
                                      read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group row, scenario and horizon week the balance report shows."""
    ctx = planning_context(spark, data_dir)
    return bal.scenario_grid(read_extract(spark, data_dir, GROUP_MASTER), list(ctx.weeks))


# ---- supply schedule -----------------------------------------------------

def build_supply_schedule(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Confirmed and requested schedule lines per group from the planning week on."""
    ctx = planning_context(spark, data_dir, as_of)
    return sup.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN),
                                     read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def supplier_concentration(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of each group's confirmed supply held by its largest supplier."""
    return sup.supplier_concentration(build_supply_schedule(spark, data_dir, as_of))


def supply_plan_rejects(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Supplier plan rows that yield no schedule line, with the first reason."""
    ctx = planning_context(spark, data_dir, as_of)
    return sup.supply_plan_rejects(read_extract(spark, data_dir, SUPPLY_PLAN),
                                   read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def label_supply_schedule(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Schedule lines with legacy week label and looked-up code number."""
    return sup.label_supply_schedule(build_supply_schedule(spark, data_dir, as_of),
                                     read_extract(spark, data_dir, GROUP_MASTER))


def legacy_week_label_mismatch(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Schedule weeks whose legacy label disagrees with the ISO week label."""
    return sup.legacy_week_label_mismatch(label_supply_schedule(spark, data_dir, as_of))


def uncounted_supply(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Schedule lines outside the horizon or without a group."""
    ctx = planning_context(spark, data_dir, as_of)
    lines = sup.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN),
                                      read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)
    return sup.uncounted_supply(lines, ctx.horizon_end)


# ---- balances ------------------------------------------------------------

def weekly_flows(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                 dedupe: bool = False) -> DataFrame:
    """Stock, demand and scheduled supply per group row and horizon week."""
    ctx = planning_context(spark, data_dir, as_of)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    cells = disposition_figures(spark, data_dir, FLOW_MEASURES)
    lines = sup.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN), master,
                                      ctx.as_of)
    return bal.weekly_flows(cells, master, lines, list(ctx.weeks), ctx.as_of, dedupe=dedupe)


def projected_balances(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly balances per group row under the report's scenarios, with shortage flags."""
    return bal.projected_balances(weekly_flows(spark, data_dir, as_of))


def projected_balances_dedupe(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Balances without double counting code numbers listed under several components."""
    return bal.projected_balances(weekly_flows(spark, data_dir, as_of, dedupe=True))


def shortage_flags(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Whether and when each group row's balance first goes negative, per scenario."""
    return bal.shortage_flags(projected_balances(spark, data_dir, as_of))


def shortage_flags_as_saved(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The shortage flag over the first two weeks only, as the saved report evaluates it."""
    return bal.shortage_flags_as_saved(projected_balances(spark, data_dir, as_of))


def net_requirements(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly extra supply per group that keeps the confirmed-supply balance at or above zero."""
    return bal.net_requirements(projected_balances(spark, data_dir, as_of))


def short_group_components(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Components and code numbers of groups short under confirmed supply."""
    return bal.short_group_components(shortage_flags(spark, data_dir, as_of),
                                      read_extract(spark, data_dir, GROUP_MASTER))


# ---- allocation, demand rates, overview ---------------------------------


def allocation_proposal(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each component's opening stock split over its weekly demand, first come, first served."""
    ctx = planning_context(spark, data_dir, as_of)
    return allocation.allocation_proposal(disposition_figures(spark, data_dir, ALLOCATION_MEASURES),
                                          read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def clear_to_build(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units of each option that the opening stock allows, and the code number that limits them."""
    ctx = planning_context(spark, data_dir, as_of)
    return allocation.clear_to_build(disposition_figures(spark, data_dir, [bal.STOCK]),
                                     read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def shared_build_plan(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of each option's forecast that can be built when scarce stock is shared fairly."""
    ctx = planning_context(spark, data_dir, as_of)
    return build_plan.shared_build_plan(clean_option_forecast(spark, data_dir), disposition_figures(spark, data_dir, [bal.STOCK]),
                                        read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)


def option_demand_vs_erp_forecast(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly need of each code number from the option forecast beside its ERP forecast."""
    ctx = planning_context(spark, data_dir, as_of)
    return allocation.option_demand_vs_erp_forecast(
        clean_option_forecast(spark, data_dir), disposition_figures(spark, data_dir, [bal.NET_FORECAST]),
        read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of, ctx.horizon_end)


def clean_option_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed period cells of the option forecast, numbered in sheet order."""
    return cleaning.clean_option_forecast(read_extract(spark, data_dir, OPTION_FORECAST))


def bom_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per group, SOI and code number as a long bill-of-materials matrix."""
    return master_ops.bom_matrix(read_extract(spark, data_dir, GROUP_MASTER))


def group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the master with description and status."""
    return master_ops.group_index(read_extract(spark, data_dir, GROUP_MASTER))


def master_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code numbers whose master rows multiply disposition figures in joins."""
    return master_ops.master_fanout(read_extract(spark, data_dir, GROUP_MASTER))


def component_codenumber_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code number each component resolves to (later listing wins)."""
    return master_ops.component_codenumber_lookup(read_extract(spark, data_dir, GROUP_MASTER))


def unmapped_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposition code numbers that no master row maps to a group."""
    return audit.unmapped_disposition(disposition_figures(spark, data_dir),
                                      read_extract(spark, data_dir, GROUP_MASTER))


def dispo_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings of the disposition export per file: cells, repeats and late deliveries."""
    return audit.dispo_load_audit(read_extract(spark, data_dir, DISPO_EXPORT))


# ---- attach rates ----------------------------------------------------------

def clean_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly attach rates per sheet row, excluded systems dropped."""
    return cleaning.clean_attach_rates(read_extract(spark, data_dir, ATTACH_EXPORT))


def attach_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month headers of the attach-rate export decoded to fiscal labels and months."""
    return cleaning.month_labels(read_extract(spark, data_dir, ATTACH_EXPORT))


BACKTEST_MONTHS = 13


FORECAST_TEST_MONTHS = 6


def attach_rate_forecast(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Expected attach rates from the current month on, and what was expected for the six months before it."""
    current, months = planning_context(spark, data_dir, as_of).current_month, export_months(spark, data_dir)
    return attach_forecast.attach_rate_forecast(clean_attach_rates(spark, data_dir), current,
                                                add_months(current, -FORECAST_TEST_MONTHS), max([current, *months]))


# ---- schedule edits --------------------------------------------------------


def unconfirmed_requests(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """How far confirmed deliveries lag behind requested ones, per component, supplier and week."""
    ctx = planning_context(spark, data_dir, as_of)
    return receipts.unconfirmed_requests(read_extract(spark, data_dir, SUPPLY_PLAN), ctx.as_of)


# ---- purchase orders -------------------------------------------------------

# Order constants of the purchasing site the order export is set up for.
DEFAULT_ORDER_CONSTANTS = purchasing.OrderConstants(
    ccn="C1", mas_loc="M1", request_div="R1", pur_loc="P1", delivery="D1", inspection="I1")


def vendor_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor name to the vendor number the order export uses."""
    return purchasing.vendor_code_lookup(read_extract(spark, data_dir, VENDOR_CODES))


def po_vendor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order vendors without a vendor number."""
    return purchasing.po_vendor_check(read_extract(spark, data_dir, PO_REQUESTS),
                                      read_extract(spark, data_dir, VENDOR_CODES))


def purchase_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                    constants: purchasing.OrderConstants = DEFAULT_ORDER_CONSTANTS) -> DataFrame:
    """15-field order lines with vendor numbers; fails when a vendor has no code."""
    ctx = planning_context(spark, data_dir, as_of)
    lines = read_extract(spark, data_dir, PO_REQUESTS)
    codes = read_extract(spark, data_dir, VENDOR_CODES)
    purchasing.require_vendor_codes(lines, codes)
    return purchasing.purchase_orders(lines, codes, constants, ctx.day)
