"""Report jobs write their tables, and the files read back to the query results."""

import csv
import os

from pyspark.sql import functions as F

from plancast.operators import purchasing
from plancast.plans import queries as Q
from plancast.plans import reports

from oracle import spark_rows

CONSTANTS = purchasing.OrderConstants("C1", "M1", "R1", "P1", "D1", "I1")


def _multiset(df):
    from collections import Counter
    return Counter(spark_rows(df)[1])


def test_balance_report_round_trip(spark, sf0001, scratch):
    manifest = {r.table: r for r in reports.balance_report(spark, sf0001, scratch).collect()}
    assert set(manifest) == {"balances", "planned_receipts", "disposition", "supply_confirmed",
                             "supply_requested", "groups"}
    written = spark.read.parquet(manifest["balances"].path)
    assert _multiset(written) == _multiset(Q.projected_balances(spark, sf0001))
    assert manifest["balances"].n_rows == written.count()
    assert os.path.basename(os.path.dirname(manifest["balances"].path)) == "group_balances_03112025"


def workbooks_of(spark, folder, *tables):
    return sorted({r.src_file for t in tables for r in spark.read.parquet(f"{folder}/{t}.parquet").select("src_file").distinct().collect()})


def test_supply_schedule_report_splits_kinds_and_records_sources(spark, sf0001, scratch):
    manifest = {r.table: r for r in reports.supply_schedule_report(spark, sf0001, scratch).collect()}
    lines = Q.build_supply_schedule(spark, sf0001)
    conf = spark.read.parquet(manifest["supply_confirmed"].path)
    req = spark.read.parquet(manifest["supply_requested"].path)
    assert conf.count() + req.count() == lines.count()
    assert conf.count() == lines.where("kind = 'confirmed'").count()
    sources = [r.source_file for r in spark.read.parquet(manifest["sources"].path).collect()]
    assert sorted(sources) == workbooks_of(spark, sf0001, "supply_plan", "group_master")


def test_overview_sections_are_sorted_within_group(spark, sf0001, scratch):
    manifest = {r.table: r for r in reports.overview_report(spark, sf0001, scratch).collect()}
    path = manifest["disposition"].path
    group_dirs = sorted(d for d in os.listdir(path) if d.startswith("group_code="))
    assert group_dirs
    folder = os.path.join(path, group_dirs[0])
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    rows = []
    for p in parts:
        rows += [(r.measure, r.codenumber) for r in spark.read.parquet(os.path.join(folder, p)).collect()]
    key = [(m or "￿", c or "￿") for m, c in rows]
    assert key == sorted(key)


def test_purchase_order_files_read_back_exactly(spark, sf0001, scratch):
    out = reports.purchase_order_export(spark, sf0001, scratch, CONSTANTS)
    orders = Q.purchase_orders(spark, sf0001)
    vendors = [d for d in os.listdir(out) if d.startswith("vendor_name=")]
    n_vendors = orders.select("vendor_name").distinct().count()
    assert len(vendors) == n_vendors
    total = 0
    for v in vendors:
        files = [f for f in os.listdir(os.path.join(out, v)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, v, files[0]), newline="") as fh:
            text = fh.read()
        lines = text.splitlines()
        assert lines[0] == ",".join(f'"{c}"' for c in purchasing.ORDER_COLUMNS)
        assert '" "' in lines[1]
        rows = list(csv.reader(text.splitlines()[1:]))
        total += len(rows)
        assert all(len(r) == 15 for r in rows)
    assert total == orders.count()


def test_purchase_orders_refuse_unknown_vendor(spark, scratch):
    # Made-up template and vendor list for the test.
    lines = spark.createDataFrame(
        [("PLN-1", "Known AB", "1", None, 1.0, "f.xlsx", 2),
         ("PLN-1", "Unknown AB", "2", None, 2.0, "f.xlsx", 3)],
        "requestor string, vendor string, pr_item string, reqd_date date, order_qty double, "
        "src_file string, src_row long")
    codes = spark.createDataFrame([("Known AB", 12345, 2)], "vendor string, code long, src_row long")
    try:
        purchasing.require_vendor_codes(lines, codes)
        raise AssertionError("expected a missing vendor error")
    except purchasing.MissingVendorCodeError as e:
        assert "Unknown AB" in str(e)
    out = purchasing.purchase_orders(lines.where(F.col("vendor") == "Known AB"), codes, CONSTANTS,
                                     __import__("datetime").date(2025, 11, 3))
    assert out.first().VENDOR == "00012345"


def test_tracking_report_is_repeatable(spark, sf0001, scratch):
    first = {r.table: r.n_rows for r in reports.tracking_report(spark, sf0001, scratch + "/a").collect()}
    second = {r.table: r.n_rows for r in reports.tracking_report(spark, sf0001, scratch + "/b").collect()}
    assert first == second


def test_clean_tables_report(spark, sf0001, scratch):
    manifest = {r.table: r.n_rows for r in reports.clean_tables_report(spark, sf0001, scratch).collect()}
    assert manifest["disposition"] == Q.clean_disposition(spark, sf0001).count()
    assert manifest["attach_rates"] == Q.clean_attach_rates(spark, sf0001).count()
    assert manifest["sources"] == len(workbooks_of(spark, sf0001, "dispo_export", "attach_export", "option_forecast"))


def test_rerun_with_run_label_writes_a_new_folder(spark, sf0001, scratch):
    first = {r.table: r.path for r in reports.demand_rate_report(spark, sf0001, scratch).collect()}
    again = {r.table: r.path for r in
             reports.demand_rate_report(spark, sf0001, scratch, run_label="03112025_0905").collect()}
    assert "demand_rate_03112025_03112025_0905" in again["demand_per_group"]
    assert first["demand_per_group"] != again["demand_per_group"]
    try:
        reports.demand_rate_report(spark, sf0001, scratch)
        raise AssertionError("an existing report must not be overwritten")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
