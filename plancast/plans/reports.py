"""Report jobs: compute a planning report and write its tables as one dated folder.

Each job reads the extracts of ``data_dir``, builds its tables with the
operators and writes them below ``out_root`` with ``sinks.write_report``
(folder '<report>_<ddMMyyyy>'), together with the copies or the record of
inputs a buyer needs to trace the numbers. Each returns the report's manifest
(table, path, rows).

Tables that several outputs share (the cleaned disposition, the supply
schedule) are written once and read back, which also cuts their lineage so
that a lost executor only recomputes from the written table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import attach, balances, cleaning, demand, edits, overview, purchasing, supply
from plancast.operators.master import bom_matrix, group_index
from plancast.plans.context import planning_context
from plancast.sinks.writers import (
    read_latest_version,
    report_folder,
    source_files,
    write_next_version,
    write_po_csv,
    write_report,
    write_table,
)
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


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and continue from the written copy."""
    write_table(df, path)
    return spark.read.parquet(path)


def supply_schedule_report(spark: SparkSession, data_dir: str, out_root: str,
                           as_of: dt.date | str | None = None,
                           run_label: str | None = None) -> DataFrame:
    """Confirmed and requested schedule lines as two tables, plus the source files."""
    ctx = planning_context(spark, data_dir, as_of)
    plan = read_extract(spark, data_dir, SUPPLY_PLAN)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    lines = supply.build_supply_schedule(plan, master, ctx.as_of)
    folder = report_folder(out_root, "supply_schedule", ctx.as_of, run_label)
    lines = _materialise(spark, lines, os.path.join(folder, "_lines"))
    return write_report(spark, {
        "supply_confirmed": lines.where(F.col("kind") == supply.CONFIRMED).drop("kind"),
        "supply_requested": lines.where(F.col("kind") == supply.REQUESTED).drop("kind"),
        "rejects": supply.supply_plan_rejects(plan, master, ctx.as_of),
    }, out_root, "supply_schedule", ctx.as_of, sources=source_files(plan, master),
        run_label=run_label)


def balance_report(spark: SparkSession, data_dir: str, out_root: str,
                   as_of: dt.date | str | None = None, dedupe: bool = False,
                   run_label: str | None = None) -> DataFrame:
    """Projected balances with flags, planned receipts, and the inputs they came from.

    Written beside the balances: the planned receipts, the mapped disposition,
    both schedules and the master table, so every balance can be traced.
    """
    ctx = planning_context(spark, data_dir, as_of)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    folder = report_folder(out_root, "group_balances", ctx.as_of, run_label)
    cells = _materialise(spark, cleaning.clean_disposition(read_extract(spark, data_dir, DISPO_EXPORT)),
                         os.path.join(folder, "_disposition"))
    lines = _materialise(spark, supply.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN),
                                                             master, ctx.as_of),
                         os.path.join(folder, "_schedule"))
    flows = balances.weekly_flows(cells, master, lines, list(ctx.weeks), ctx.as_of, dedupe=dedupe)
    mapped = balances.disposition_with_groups(cells, master)
    return write_report(spark, {
        "balances": balances.projected_balances(flows),
        "planned_receipts": balances.planned_receipts(mapped),
        "disposition": mapped,
        "supply_confirmed": lines.where(F.col("kind") == supply.CONFIRMED),
        "supply_requested": lines.where(F.col("kind") == supply.REQUESTED),
        "groups": master,
    }, out_root, "group_balances", ctx.as_of, run_label=run_label)


def allocation_report(spark: SparkSession, data_dir: str, out_root: str,
                      as_of: dt.date | str | None = None,
                      run_label: str | None = None) -> DataFrame:
    """Gross demand per component and week with stock rows; mapped disposition and master beside it."""
    ctx = planning_context(spark, data_dir, as_of)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    cells = cleaning.clean_disposition(read_extract(spark, data_dir, DISPO_EXPORT))
    return write_report(spark, {
        "demand": demand.allocation_demand(cells, master, ctx.as_of),
        "disposition": balances.disposition_with_groups(cells, master),
        "groups": master,
    }, out_root, "allocation", ctx.as_of, run_label=run_label)


def demand_rate_report(spark: SparkSession, data_dir: str, out_root: str,
                       as_of: dt.date | str | None = None,
                       run_label: str | None = None) -> DataFrame:
    """Per-option and per-group demand rates, with the raw forecast kept beside them."""
    ctx = planning_context(spark, data_dir, as_of)
    raw = read_extract(spark, data_dir, OPTION_FORECAST)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    per_option = demand.demand_rate_by_option(cleaning.clean_option_forecast(raw), master)
    return write_report(spark, {
        "demand_per_option": per_option,
        "demand_per_group": demand.demand_rate_by_group(per_option),
        "forecast": raw,
    }, out_root, "demand_rate", ctx.as_of, run_label=run_label)


def forecast_check_report(spark: SparkSession, data_dir: str, out_root: str,
                          as_of: dt.date | str | None = None,
                          run_label: str | None = None) -> DataFrame:
    """Attach-rate check: one partition per system ordered by SOI, the system index, all rates."""
    ctx = planning_context(spark, data_dir, as_of)
    rates = cleaning.clean_attach_rates(read_extract(spark, data_dir, ATTACH_EXPORT))
    return write_report(spark, {
        "check": attach.forecast_check(rates, ctx.current_month),
        "systems": attach.system_index(rates),
        "all_forecast": attach.with_system_key(rates),
    }, out_root, "forecast_check", ctx.as_of, keyed={"check": ("system", ["soi"])},
        run_label=run_label)


def overview_report(spark: SparkSession, data_dir: str, out_root: str,
                    as_of: dt.date | str | None = None,
                    run_label: str | None = None) -> DataFrame:
    """Group overview: index, and per group its BOM, sorted disposition and confirmed supply."""
    ctx = planning_context(spark, data_dir, as_of)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    cells = cleaning.clean_disposition(read_extract(spark, data_dir, DISPO_EXPORT))
    lines = supply.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN), master, ctx.as_of)
    return write_report(spark, {
        "groups": group_index(master),
        "bom": bom_matrix(master),
        "disposition": overview.overview_disposition(cells, master),
        "supply": overview.group_confirmed_supply(lines, master),
    }, out_root, "groups_overview", ctx.as_of, keyed={
        "bom": ("group_code", ["soi_status", "soi", "component_status", "codenumber"]),
        "disposition": ("group_code", ["measure", "codenumber"]),
        "supply": ("group_code", ["component", "etd_week"]),
    }, run_label=run_label)


def tracking_report(spark: SparkSession, data_dir: str, out_root: str,
                    as_of: dt.date | str | None = None,
                    run_label: str | None = None) -> DataFrame:
    """Schedule with the buyers' latest edits applied, and the tracking values to fix."""
    ctx = planning_context(spark, data_dir, as_of)
    master = read_extract(spark, data_dir, GROUP_MASTER)
    raw_edits = read_extract(spark, data_dir, SCHEDULE_EDITS)
    lines = supply.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN), master, ctx.as_of)
    return write_report(spark, {
        "schedule": edits.apply_schedule_edits(lines, raw_edits),
        "violations": edits.check_tracking_values(raw_edits),
        "late_edits": edits.late_edits(raw_edits),
    }, out_root, "schedule_tracking", ctx.as_of, run_label=run_label)


def purchase_order_export(spark: SparkSession, data_dir: str, out_root: str,
                          constants: purchasing.OrderConstants,
                          as_of: dt.date | str | None = None, run_label: str | None = None) -> str:
    """One quoted CSV file per vendor; nothing is written when a vendor has no code.

    Returns the folder holding one sub-folder per vendor name. A second export of a day needs a
    ``run_label`` of its own.
    """
    ctx = planning_context(spark, data_dir, as_of)
    lines = read_extract(spark, data_dir, PO_REQUESTS)
    codes = read_extract(spark, data_dir, VENDOR_CODES)
    purchasing.require_vendor_codes(lines, codes)
    orders = purchasing.purchase_orders(lines, codes, constants, ctx.day)
    path = report_folder(out_root, "purchase_orders", ctx.day, run_label)
    return write_po_csv(orders, path, purchasing.ORDER_COLUMNS)


def clean_tables_report(spark: SparkSession, data_dir: str, out_root: str,
                        as_of: dt.date | str | None = None,
                        run_label: str | None = None) -> DataFrame:
    """The cleaned long tables: disposition, attach rates and option forecast."""
    ctx = planning_context(spark, data_dir, as_of)
    dispo = read_extract(spark, data_dir, DISPO_EXPORT)
    attach_raw = read_extract(spark, data_dir, ATTACH_EXPORT)
    forecast = read_extract(spark, data_dir, OPTION_FORECAST)
    return write_report(spark, {
        "disposition": cleaning.clean_disposition(dispo),
        "attach_rates": cleaning.clean_attach_rates(attach_raw),
        "option_forecast": cleaning.clean_option_forecast(forecast),
    }, out_root, "clean_tables", ctx.as_of, sources=source_files(dispo, attach_raw, forecast),
        run_label=run_label)


def store_schedule(spark: SparkSession, data_dir: str, table_root: str,
                   as_of: dt.date | str | None = None) -> int:
    """Store the supply schedule as version 0 of a versioned table, ready for edits."""
    ctx = planning_context(spark, data_dir, as_of)
    lines = supply.build_supply_schedule(read_extract(spark, data_dir, SUPPLY_PLAN),
                                         read_extract(spark, data_dir, GROUP_MASTER), ctx.as_of)
    stored = (lines.withColumn("last_edit_id", F.lit(None).cast("long"))
              .withColumn("last_edited_at", F.lit(None).cast("timestamp")))
    return write_next_version(spark, stored.select(*STORED_SCHEDULE_COLUMNS), table_root)


STORED_SCHEDULE_COLUMNS = supply.SCHEDULE_COLUMNS[:-2] + ["last_edit_id", "last_edited_at",
                                                          "src_file", "src_row"]


def upsert_schedule_edits(spark: SparkSession, table_root: str, edits_df: DataFrame) -> int:
    """Merge buyers' edits into the stored schedule as its next version.

    The newest edit of each line wins against the line's current edit, so a
    rerun with the same edits writes a version equal to the previous one.
    Returns the new version number; earlier versions are kept.
    """
    stored = read_latest_version(spark, table_root)
    return write_next_version(spark, edits.merge_edits(stored, edits_df), table_root)
