"""Header promotion for sheets read as rows of cell texts.

Planning sheets often carry banner rows above the header and helper columns
left of the data. ``promote_header`` takes one sheet row as the header, drops
the columns before ``first_col`` and turns every data row into long cells
named by their header text. The header table is one row per file and column,
so joining it to the data never moves the data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.sources.workbooks import excel_serial_date

KEY = ["src_file", "sheet"]


def promote_header(rows: DataFrame, header_row: int, first_col: int = 0,
                   first_name: str | None = None) -> DataFrame:
    """Long cells ``(src_file, sheet, src_row, col_idx, header, value)`` of the rows below the header.

    ``header_row`` is the 1-based sheet row holding the header; columns before
    the 0-based ``first_col`` are skipped; ``first_name`` renames the first
    kept column (e.g. 'COMPONENT'). Workbooks do not store a row's trailing
    empty cells, so each data row is padded to the header's width: every
    headed column gives a cell, null when empty.
    """
    head_rows = rows.where(F.col("src_row") == header_row)
    header = (head_rows.select(*KEY, F.posexplode("cells").alias("col_idx", "header"))
              .where(F.col("col_idx") >= first_col))
    if first_name is not None:
        header = header.withColumn(
            "header", F.when(F.col("col_idx") == first_col, F.lit(first_name)).otherwise(F.col("header")))
    width = (header.where(F.col("header").isNotNull())
             .groupBy(*KEY).agg((F.max("col_idx") + 1).alias("_width")))
    missing = F.greatest(F.lit(0), F.coalesce(F.col("_width"), F.lit(0)) - F.size("cells"))
    padded = F.concat(F.col("cells"), F.array_repeat(F.lit(None).cast("string"), missing))
    data = (rows.where(F.col("src_row") > header_row)
            .join(width, KEY, "left")
            .select(*KEY, "src_row", F.posexplode(padded).alias("col_idx", "value"))
            .where(F.col("col_idx") >= first_col))
    return (data.join(header, KEY + ["col_idx"], "left")
            .select(*KEY, "src_row", F.col("col_idx").cast("int"), "header", "value"))


def sheet_cells(cells: DataFrame, keys: dict[str, str], is_period: F.Column,
                period_name: str = "period_header", value_name: str = "value") -> DataFrame:
    """Landed cell rows from a promoted sheet: one row per period column of each sheet row.

    ``keys`` maps output column names to the header texts of the sheet's
    descriptive columns, whose values are repeated on every cell of the row;
    ``is_period`` (an expression on ``header``) picks the period columns. The
    descriptive values come from one aggregate per sheet row, joined back on
    the row key.
    """
    h = F.col("header")
    attrs = (cells.where(h.isin(*keys.values()))
             .groupBy("src_file", "src_row")
             .agg(*[F.max(F.when(h == text, F.col("value"))).alias(name)
                    for name, text in keys.items()]))
    periods = (cells.where(is_period)
               .select("src_file", "src_row", F.col("header").alias(period_name), "col_idx",
                       F.col("value").alias(value_name)))
    return (periods.join(attrs, ["src_file", "src_row"], "left")
            .select(*keys, period_name, "col_idx", value_name, "src_file", "src_row"))


# Header texts of the supplier commitment sheet's descriptive columns.
SUPPLY_FACTORY_HEADER = "factory\n(destination)"
SUPPLY_TAG_HEADER = "date"
SUPPLY_SUPPLIER_HEADER = "Supplier"


def supply_plan_from_cells(cells: DataFrame, component_header: str = "COMPONENT",
                           factory_header: str = SUPPLY_FACTORY_HEADER,
                           tag_header: str = SUPPLY_TAG_HEADER,
                           supplier_header: str = SUPPLY_SUPPLIER_HEADER) -> DataFrame:
    """Supplier-plan cells in the landed layout from a promoted commitment sheet.

    ``cells`` comes from ``promote_header`` with the component column named
    ``component_header``. Columns whose header is a date (a serial day number)
    are ETD weeks; each becomes one cell row with the sheet row's component,
    factory, row tag and supplier, like the landed ``supply_plan`` table.
    """
    long = sheet_cells(cells, {"component": component_header, "factory": factory_header,
                               "date_tag": tag_header, "supplier": supplier_header},
                       excel_serial_date("header").isNotNull(), value_name="qty_text")
    return long.select("component", "factory", "date_tag", "supplier",
                       excel_serial_date("period_header").alias("week_header"), "col_idx",
                       F.col("qty_text").try_cast("double").alias("qty"), "src_file", "src_row")


# Header texts of the disposition export's key columns.
DISPO_CODENUMBER_HEADER = "SAP - Product Number Print"
DISPO_FIGURE_HEADER = "Figure"
# Week column headers: 'W{ISO week}.{ISO year}'.
DISPO_WEEK_PATTERN = r"^\s*W\d{1,2}\.\d{4}\s*$"


def dispo_cells_from_sheet(cells: DataFrame, codenumber_header: str = DISPO_CODENUMBER_HEADER,
                           figure_header: str = DISPO_FIGURE_HEADER,
                           week_pattern: str = DISPO_WEEK_PATTERN) -> DataFrame:
    """Disposition cells in the landed layout from a promoted export sheet.

    ``cells`` comes from ``promote_header`` (header on the first row). Columns
    whose header is a week label become one cell row each, carrying the sheet
    row's code number and figure and the raw cell text, like the landed
    ``dispo_export`` table; descriptive columns are dropped.
    """
    long = sheet_cells(cells, {"codenumber": codenumber_header, "figure": figure_header},
                       F.col("header").rlike(week_pattern), value_name="qty_text")
    return long.select("codenumber", "figure", F.trim("period_header").alias("week_label"),
                       "col_idx", "qty_text", "src_file", "src_row")


# Header texts of the attach-rate export's descriptive columns.
ATTACH_HEADERS = {
    "system_submodel": "System SubModel",
    "system_status": "System SubModel - Sales Status Code",
    "soi_submodel": "SOI SubModel",
    "soi_code": "SOI SubModel - Product Code",
    "soi_sales_text": "SOI SubModel - Sales Text",
    "av_comment": "SOI SubModel - Availability list -Comment",
    "soi_status": "System SubModel Sales Status Code",
    "measure": "Measure",
}


def attach_cells_from_sheet(cells: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Attach-rate cells in the landed layout: month columns are headers ending in '-FYyy]'."""
    long = sheet_cells(cells, headers or ATTACH_HEADERS,
                       F.col("header").rlike(r"-FY\d{1,2}\]\s*$"), "month_header", "rate_text")
    return long.select(*(headers or ATTACH_HEADERS), "month_header", "col_idx",
                       F.col("rate_text").try_cast("double").alias("rate"), "src_file", "src_row")


def forecast_cells_from_sheet(cells: DataFrame, product_header: str = "Product Code",
                              measure_header: str = "Measure") -> DataFrame:
    """Option-forecast cells in the landed layout: every column after the two keys is a period."""
    keys = {"product_code": product_header, "measure": measure_header}
    long = sheet_cells(cells, keys, F.col("header").isNotNull()
                       & ~F.col("header").isin(product_header, measure_header), value_name="qty_text")
    return long.select("product_code", "measure", "period_header", "col_idx",
                       F.col("qty_text").try_cast("double").alias("qty"), "src_file", "src_row")


def table_from_sheet(cells: DataFrame, columns: dict[str, str]) -> DataFrame:
    """A plain table from a promoted sheet: one row per sheet row, columns picked by header text.

    ``columns`` maps output names to header texts; values stay text. Used for
    the non-wide sheets such as the purchase-order template.
    """
    h = F.col("header")
    return (cells.where(h.isin(*columns.values()))
            .groupBy("src_file", "src_row")
            .agg(*[F.max(F.when(h == text, F.col("value"))).alias(name)
                   for name, text in columns.items()])
            .select(*columns, "src_file", "src_row"))


# Header texts of the purchase-order template sheets.
PO_HEADERS = {"requestor": "REQUESTOR", "vendor": "VENDOR", "pr_item": "PR_ITEM",
              "reqd_date": "REQD_DATE", "order_qty": "ORDER_QTY"}
VENDOR_CODE_HEADERS = {"vendor": "VENDOR", "code": "CODE"}


def po_lines_from_sheet(cells: DataFrame) -> DataFrame:
    """Purchase-order template lines in the landed layout (dates are serial day numbers)."""
    t = table_from_sheet(cells, PO_HEADERS)
    return t.select("requestor", "vendor", "pr_item",
                    excel_serial_date("reqd_date").alias("reqd_date"),
                    F.col("order_qty").try_cast("double").alias("order_qty"), "src_file", "src_row")


def vendor_codes_from_sheet(cells: DataFrame) -> DataFrame:
    """Vendor-code rows in the landed layout."""
    t = table_from_sheet(cells, VENDOR_CODE_HEADERS)
    return t.select("vendor", F.col("code").try_cast("double").cast("long").alias("code"), "src_row")


# Header texts of the master sheet ('groups').
GROUP_MASTER_HEADERS = {"group_code": "GROUP", "group_description": "GROUP_DESCRIPTION",
                        "group_status": "GROUP_STATUS", "component": "COMPONENT",
                        "component_status": "COMPONENT_status", "codenumber": "CODENUMBER",
                        "soi": "SOI", "soi_status": "SOI_status", "usage": "USAGE"}


def group_master_from_sheet(cells: DataFrame) -> DataFrame:
    """Master rows in the landed layout from a promoted 'groups' sheet."""
    t = table_from_sheet(cells, GROUP_MASTER_HEADERS)
    return t.withColumn("usage", F.col("usage").try_cast("double"))
