"""Readers for the landed planning extracts.

Each extract is a Parquet table named after its sheet type inside a data
folder, e.g. ``<data_dir>/dispo_export.parquet``. Readers return the raw table;
column pruning and filter pushdown happen when the operators select from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Names of the planning extracts.
GROUP_MASTER = "group_master"
DISPO_EXPORT = "dispo_export"
SUPPLY_PLAN = "supply_plan"
SCHEDULE_EDITS = "schedule_edits"
ATTACH_EXPORT = "attach_export"
OPTION_FORECAST = "option_forecast"
PO_REQUESTS = "po_requests"
VENDOR_CODES = "vendor_codes"

EXTRACTS = (GROUP_MASTER, DISPO_EXPORT, SUPPLY_PLAN, SCHEDULE_EDITS, ATTACH_EXPORT,
            OPTION_FORECAST, PO_REQUESTS, VENDOR_CODES)


_DISPO_TEXT = ["material_description", "material_number", "purchasing_group", "strat_buyer",
               "mrp_type", "mrp_controller", "frame_contract", "planned_deliv_time",
               "trading_partner_code", "vendor_name"]

# Column names and SQL types of each extract, in landing order.
EXTRACT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    GROUP_MASTER: [("group_code", "string"), ("group_description", "string"),
                   ("group_status", "string"), ("component", "string"),
                   ("component_status", "string"), ("codenumber", "string"), ("soi", "string"),
                   ("soi_status", "string"), ("usage", "double"), ("src_file", "string"),
                   ("src_row", "bigint")],
    DISPO_EXPORT: [("codenumber", "string"), ("figure", "string")]
    + [(c, "string") for c in _DISPO_TEXT]
    + [("week_label", "string"), ("col_idx", "int"), ("qty_text", "string"),
       ("src_file", "string"), ("src_row", "bigint"), ("loaded_at", "timestamp")],
    SUPPLY_PLAN: [("component", "string"), ("factory", "string"), ("date_tag", "string"),
                  ("supplier", "string"), ("col_a", "string"), ("col_b", "string"),
                  ("col_c", "string"), ("col_d", "string"), ("week_header", "date"),
                  ("col_idx", "int"), ("qty", "double"), ("src_file", "string"),
                  ("src_row", "bigint"), ("loaded_at", "timestamp")],
    SCHEDULE_EDITS: [("edit_id", "bigint"), ("sheet", "string"), ("group_code", "string"),
                     ("component", "string"), ("supplier", "string"), ("etd_week", "date"),
                     ("status", "string"), ("shipment_id", "string"), ("comment", "string"),
                     ("eta_week", "date"), ("in_sap", "string"), ("edited_by", "string"),
                     ("edited_at", "timestamp"), ("loaded_at", "timestamp")],
    ATTACH_EXPORT: [("system_submodel", "string"), ("system_status", "string"),
                    ("soi_submodel", "string"), ("soi_code", "string"),
                    ("soi_sales_text", "string"), ("av_comment", "string"),
                    ("soi_status", "string"), ("measure", "string"), ("month_header", "string"),
                    ("col_idx", "int"), ("rate", "double"), ("src_file", "string"),
                    ("src_row", "bigint")],
    OPTION_FORECAST: [("product_code", "string"), ("measure", "string"),
                      ("period_header", "string"), ("col_idx", "int"), ("qty", "double"),
                      ("src_file", "string"), ("src_row", "bigint")],
    PO_REQUESTS: [("requestor", "string"), ("vendor", "string"), ("pr_item", "string"),
                  ("reqd_date", "date"), ("order_qty", "double"), ("src_file", "string"),
                  ("src_row", "bigint")],
    VENDOR_CODES: [("vendor", "string"), ("code", "bigint"), ("src_row", "bigint")],
}


def extract_schema(name: str) -> str:
    """DDL schema of an extract, for CSV landings and streaming readers."""
    return ", ".join(f"{c} {t}" for c, t in EXTRACT_COLUMNS[name])


def extract_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_extract(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract table from ``data_dir``.

    Parquet extracts carry their own schema; CSV extracts (a header row,
    ``<name>.csv`` file or folder) are read with the extract's fixed schema,
    never inferred.
    """
    if fmt == "parquet":
        return spark.read.parquet(extract_path(data_dir, name))
    if fmt == "csv":
        return (spark.read.schema(extract_schema(name)).option("header", "true")
                .option("mode", "FAILFAST").csv(extract_path(data_dir, name, "csv")))
    raise ValueError(f"unsupported extract format {fmt!r}")
