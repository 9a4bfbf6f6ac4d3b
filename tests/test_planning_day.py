"""The planning day, group rows without a description, vendors without a code, and stream checkpoints."""

from __future__ import annotations

import datetime as dt

import pytest

from plancast.operators import balances, purchasing
from plancast.plans.context import planning_context


def test_later_day_trims_the_horizon_and_names_the_month(spark, sf0001):
    ctx = planning_context(spark, sf0001, "2026-01-02")
    assert ctx.as_of == ctx.weeks[0] == dt.date(2025, 12, 29)
    assert ctx.current_month == dt.date(2026, 1, 1)


def test_group_without_description_has_figures(spark):
    week = dt.date(2025, 11, 3)
    cells = spark.createDataFrame([("f", 1, "100", "Stock", week, 7), ("f", 2, "100", "NetForecast", week, 3)],
                                  "src_file string, src_row long, codenumber string, measure string, week_start date, qty long")
    master = spark.createDataFrame(
        [("G", None, "A", c, "R", "100", "S", "O", 1.0, "m", i) for i, c in enumerate("AB")],
        "group_code string, group_description string, group_status string, component string, component_status string, "
        "codenumber string, soi string, soi_status string, usage double, src_file string, src_row long")
    lines = spark.createDataFrame([], "kind string, group_code string, etd_week date, qty double")
    row = balances.weekly_flows(cells, master, lines, [week], week, dedupe=True).first()
    assert (row.stock, row.forecast) == (7, 3)


def test_listed_vendor_with_null_code_stops_the_export(spark):
    lines = spark.createDataFrame([("V",), (None,)], "vendor string")
    codes = spark.createDataFrame([("V", None, 1)], "vendor string, code long, src_row long")
    with pytest.raises(purchasing.MissingVendorCodeError, match="1 vendors"):
        purchasing.require_vendor_codes(lines, codes)
