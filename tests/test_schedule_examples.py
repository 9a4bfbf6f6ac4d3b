"""Small hand-computed examples of supplier-plan rejects, late edits and tracking checks, with made-up rows."""

from __future__ import annotations

import datetime as dt
from plancast.operators.supply import build_supply_schedule, supply_plan_rejects
from plancast.plans import queries as Q
from plancast.plans.context import planning_context
from plancast.sources.tables import SUPPLY_PLAN, read_extract

WEEK = dt.date(2025, 11, 3)
EDIT = ("edit_id long, sheet string, group_code string, component string, supplier string, etd_week date, "
        "status string, in_sap string, edited_at timestamp, loaded_at timestamp")


def edit(number, edited, landed, supplier="S", status=None, in_sap=None, sheet="supply_confirmed"):
    at = [None if m is None else dt.datetime(2025, 11, 3, 8, 0) + dt.timedelta(seconds=m) for m in (edited, landed)]
    return (number, sheet, "G", "C", supplier, WEEK, status, in_sap, *at)


def test_every_rejected_row_has_the_reason_of_its_best_cell(spark):
    old = WEEK - dt.timedelta(days=7)
    cells = [
        (1, "C", "CZ", "ETD: C", WEEK, 5.0),
        (2, "C", "MX", "ETD: C", WEEK, 5.0),
        (3, "C", "CZ", None, WEEK, 5.0),
        (4, "X", "CZ", "ETD :B", WEEK, 5.0),
        (5, "C", "CZ", "ETD :B", WEEK, 0.0), (5, "C", "CZ", "ETD :B", old, 5.0),
        (6, "C", None, "ETD: C", WEEK, 5.0), (6, "C", "CZ", None, WEEK, 5.0),
    ]
    plan = spark.createDataFrame(
        [("f", r, c, f, t, "S", w, i, q) for i, (r, c, f, t, w, q) in enumerate(cells)],
        "src_file string, src_row long, component string, factory string, date_tag string, supplier string, "
        "week_header date, col_idx int, qty double")
    master = spark.createDataFrame([("C", "G"), (None, "G")], "component string, group_code string")
    rejects = {r.src_row: r.reason for r in supply_plan_rejects(plan, master, WEEK).collect()}
    assert rejects == {2: "factory", 3: "tag", 4: "no_group", 5: "no_quantity", 6: "tag"}
    assert [r.src_row for r in build_supply_schedule(plan, master, WEEK).collect()] == [1]


def test_every_sheet_row_is_scheduled_or_rejected(spark, odd_dir):
    rows = ["src_file", "src_row"]
    scheduled = Q.build_supply_schedule(spark, odd_dir).select(*rows).distinct()
    rejected = Q.supply_plan_rejects(spark, odd_dir).select(*rows)
    both = scheduled.unionAll(rejected).groupBy(*rows).count()
    assert both.where("count > 1").isEmpty()
    assert both.count() == read_extract(spark, odd_dir, SUPPLY_PLAN).select(*rows).distinct().count()


def test_a_given_day_needs_no_disposition(spark):
    assert planning_context(spark, "no/such/folder", "2025-11-05").as_of == WEEK
