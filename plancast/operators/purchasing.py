"""Purchase orders: template lines to 15-field order lines with vendor numbers.

Vendor names are resolved to vendor codes (the later listing wins). The order
export refuses to start when any vendor has no code, so no partial set of
vendor files is ever written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import format_slash_date, week_start
from plancast.functions.text import strip_apostrophes, vendor_number
from plancast.operators.balances import NET_FORECAST, ORDERS_RDD, STOCK, SUPPLY_LP

# Columns of an order file, in file order.
ORDER_COLUMNS = ["CCN", "MAS_LOC", "REQUEST_DIV", "PLACED_DATE", "REQUESTOR", "VENDOR", "PUR_LOC",
                 "PR_ITEM", "PR_REVISION", "REQD_DATE", "ORDER_QTY", "FJ_SEIBAN", "DELIVERY",
                 "INSPECTION", "APPLY_SEC_CODE"]

# Order fields the ERP upload expects to hold a single space.
BLANK_FIELD = " "


@dataclass(frozen=True)
class OrderConstants:
    """Fixed order fields: company, locations, divisions and terms of the purchasing site."""

    ccn: str
    mas_loc: str
    request_div: str
    pur_loc: str
    delivery: str
    inspection: str


class MissingVendorCodeError(ValueError):
    """Raised when a purchase-order vendor has no vendor code."""


def vendor_code_lookup(vendor_codes: DataFrame) -> DataFrame:
    """Vendor name to vendor code: the row with the largest sheet row wins (code may be null)."""
    return (vendor_codes.where(F.col("vendor").isNotNull())
            .groupBy("vendor")
            .agg(F.max_by("code", "src_row").alias("code"),
                 F.count_distinct("code").alias("n_codes"))
            .withColumn("vendor_number",
                        F.when(F.col("code").isNotNull(), vendor_number("code"))))


def po_vendor_check(po_lines: DataFrame, vendor_codes: DataFrame) -> DataFrame:
    """Purchase-order vendors (exact text) that no vendor-code row lists, with their line counts."""
    known = vendor_codes.where(F.col("vendor").isNotNull()).select("vendor").distinct()
    return (po_lines.where(F.col("vendor").isNotNull())
            .join(known, "vendor", "left_anti")
            .groupBy("vendor").agg(F.count(F.lit(1)).alias("n_lines")))


def require_vendor_codes(po_lines: DataFrame, vendor_codes: DataFrame) -> None:
    """Fail before any write when a vendor of the order lines has no code, listed or not."""
    codes = vendor_code_lookup(vendor_codes).where(F.col("code").isNotNull()).select("vendor")
    missing = (po_lines.where(F.col("vendor").isNotNull()).select("vendor").distinct()
               .join(codes, "vendor", "left_anti"))
    count, name = missing.agg(F.count(F.lit(1)), F.min("vendor")).first()
    if count:
        raise MissingVendorCodeError(
            f"{count} vendors have no vendor code, {name!r} among them; po_vendor_check lists those that no row names")


def purchase_orders(po_lines: DataFrame, vendor_codes: DataFrame, constants: OrderConstants,
                    as_of: dt.date) -> DataFrame:
    """One 15-field order line per template row, plus vendor_name, src_file and src_row.

    ``VENDOR`` is '000' followed by the vendor code; dates are 'yyyy/MM/dd';
    three fields hold a single space. Call ``require_vendor_codes`` first when
    the lines are going to be written.
    """
    codes = vendor_code_lookup(vendor_codes).select("vendor", "code")
    c = constants
    return (po_lines.join(codes, "vendor", "left")
            .select(
                F.lit(c.ccn).alias("CCN"),
                F.lit(c.mas_loc).alias("MAS_LOC"),
                F.lit(c.request_div).alias("REQUEST_DIV"),
                F.lit(as_of.strftime("%Y/%m/%d")).alias("PLACED_DATE"),
                F.col("requestor").alias("REQUESTOR"),
                vendor_number("code").alias("VENDOR"),
                F.lit(c.pur_loc).alias("PUR_LOC"),
                F.col("pr_item").alias("PR_ITEM"),
                F.lit(BLANK_FIELD).alias("PR_REVISION"),
                format_slash_date("reqd_date").alias("REQD_DATE"),
                F.col("order_qty").cast("double").alias("ORDER_QTY"),
                F.lit(BLANK_FIELD).alias("FJ_SEIBAN"),
                F.lit(c.delivery).alias("DELIVERY"),
                F.lit(c.inspection).alias("INSPECTION"),
                F.lit(BLANK_FIELD).alias("APPLY_SEC_CODE"),
                F.col("vendor").alias("vendor_name"),
                "src_file", "src_row"))


def listed_vendors(dispo: DataFrame) -> DataFrame:
    """The vendor name that the raw disposition lists with each code number, the smallest text of several."""
    return (dispo.where(F.col("codenumber").isNotNull() & F.col("vendor_name").isNotNull())
            .groupBy(strip_apostrophes("codenumber").alias("codenumber")).agg(F.min("vendor_name").alias("vendor")))


def purchase_proposal(cells: DataFrame, requests: DataFrame, vendors: DataFrame, vendor_codes: DataFrame,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Orders that keep the stock of each code number at or above zero from week ``first`` to ``last``.

    ``cells`` is the cleaned disposition, ``requests`` the purchase-order lines requested already, ``vendors`` the
    result of ``listed_vendors``. The balance of a week is the opening stock plus planned receipts and requested
    orders minus demand, up to and including it. Requests dated before ``first`` count in it; without date or
    quantity, or for code numbers that ``cells`` lacks, they don't count. A proposal is what the largest shortfall
    so far grows by, so the proposals of a code number add up to its largest shortfall.
    """
    measure, qty = F.col("measure"), F.col("qty")
    sign = (F.when((measure == STOCK) & (F.col("week_start") == F.lit(first)) | (measure == SUPPLY_LP), qty)
            .when(measure.isin(NET_FORECAST, ORDERS_RDD), -qty))
    in_horizon = F.col("week_start").between(F.lit(first), F.lit(last))
    erp = (cells.where(F.col("codenumber").isNotNull()).groupBy("codenumber", "week_start")
           .agg(F.sum(sign).cast("double").alias("change"), F.lit(True).alias("listed")))
    requested = (requests.where(F.col("pr_item").isNotNull() & F.col("reqd_date").isNotNull() & F.col("order_qty").isNotNull())
                 .groupBy(F.col("pr_item").alias("codenumber"), F.greatest(week_start("reqd_date"), F.lit(first)).alias("week_start"))
                 .agg(F.sum("order_qty").cast("double").alias("change"), F.lit(False).alias("listed")))
    code = Window.partitionBy("codenumber")
    so_far = code.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = code.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    weekly = (erp.unionByName(requested).where(in_horizon).groupBy("codenumber", "week_start")
              .agg(F.coalesce(F.sum("change"), F.lit(0.0)).alias("change"), F.max("listed").alias("listed")))
    short = (weekly.withColumns({"listed": F.max("listed").over(code), "short": -F.sum("change").over(so_far)}).where("listed")
             .withColumn("covered", F.greatest(F.max("short").over(earlier), F.lit(0.0))).where("short > covered"))
    numbers = vendor_code_lookup(vendor_codes).select("vendor", "vendor_number")
    return (short.join(vendors, "codenumber", "left").join(numbers, "vendor", "left")
            .select("vendor", "vendor_number", F.col("codenumber").alias("pr_item"), F.col("week_start").alias("reqd_date"),
                    (F.col("short") - F.col("covered")).alias("order_qty")))
