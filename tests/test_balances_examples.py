"""Hand-computed balance and statistics examples on rows built by the tests."""

import datetime as dt

import pytest

from plancast.operators import balances, supply

W = [dt.date(2025, 11, 3) + dt.timedelta(days=7 * i) for i in range(3)]
MASTER_DDL = ("group_code string, group_description string, group_status string, component string, "
              "component_status string, codenumber string, soi string, soi_status string, usage double, "
              "src_file string, src_row bigint")
CELL_DDL = "src_file string, src_row bigint, codenumber string, measure string, week_start date, qty bigint"
LINE_DDL = ("kind string, group_code string, component string, supplier string, etd_week date, qty double, "
            "status string, shipment_id string, comment string, eta_week date, in_sap boolean, "
            "src_file string, src_row bigint")


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELL_DDL)


def _master(spark, rows):
    return spark.createDataFrame(
        [(g, d, "Active", c, "Released", cn, "S1", "Orderable", 1.0, "m.xlsx", r)
         for g, d, c, cn, r in rows], MASTER_DDL)


def _example(spark):
    series = {"NetForecast": [30, 40, 50], "CustOrders RDD": [10, 20, 0], "CustOrders CDD": [5, 15, 10]}
    cells = [("d.xlsx", 2, "100", "Stock", W[0], 100)]
    for i, (m, vals) in enumerate(series.items()):
        cells += [("d.xlsx", 3 + i, "100", m, w, v) for w, v in zip(W, vals)]
    lines = [("confirmed", "G", "C1", "S", W[1], 25.0, None, None, None, None, None, "p.xlsx", 4),
             ("requested", "G", "C1", "S", W[0], 20.0, None, None, None, None, None, "p.xlsx", 5),
             ("requested", "G", "C1", "S", W[2], 60.0, None, None, None, None, None, "p.xlsx", 5)]
    return _cells(spark, cells), spark.createDataFrame(lines, LINE_DDL)


def test_worked_balance_example(spark):
    cells, lines = _example(spark)
    master = _master(spark, [("G", "Group G", "C1", "100", 2)])
    flows = balances.weekly_flows(cells, master, lines, W, W[0])
    bal = balances.projected_balances(flows)
    got = {}
    for r in bal.collect():
        got.setdefault(r.scenario, []).append((r.week_start, r.balance, r.negative_balance))
    series = {k: [b for _, b, _ in sorted(v)] for k, v in got.items()}
    assert series["Forecast_confirmed"] == [60, 25, -25]
    assert series["Forecast_requested"] == [80, 20, 30]
    assert series["Orders_CDD_confirmed"] == [95, 105, 95]
    assert series["Orders_RDD_confirmed"] == [90, 95, 95]
    assert series["Healthy_stock_forecast"] == [None, None, None]
    flags = {s: v[0][2] for s, v in got.items()}
    assert flags == {"Forecast_confirmed": True, "Forecast_requested": False,
                     "Orders_CDD_confirmed": False, "Orders_RDD_confirmed": False,
                     "Healthy_stock_forecast": False}
    saved = {r.scenario: r.negative_balance for r in balances.shortage_flags_as_saved(bal).collect()}
    assert saved["Forecast_confirmed"] is False
    short = {r.scenario: r for r in balances.shortage_flags(bal).collect()}
    assert short["Forecast_confirmed"].first_short_week == W[2]
    assert short["Forecast_confirmed"].closing_balance == -25
    assert short["Healthy_stock_forecast"].min_balance_19 is None


@pytest.mark.parametrize("short_week,flagged", [(18, True), (19, False)])
def test_flag_looks_at_nineteen_weeks(spark, short_week, flagged):
    weeks = [dt.date(2025, 11, 3) + dt.timedelta(days=7 * i) for i in range(26)]
    cells = _cells(spark, [("d.xlsx", 2, "100", "Stock", weeks[0], 10),
                           ("d.xlsx", 3, "100", "NetForecast", weeks[short_week], 11)])
    lines = spark.createDataFrame([], LINE_DDL)
    bal = balances.projected_balances(balances.weekly_flows(
        cells, _master(spark, [("G", "Group G", "C1", "100", 2)]), lines, weeks, weeks[0]))
    row = bal.where("scenario = 'Forecast_confirmed'").first()
    assert row.negative_balance is flagged


def test_fan_out_and_dedupe(spark):
    # One code number listed under two components of one group.
    cells = _cells(spark, [("d.xlsx", 2, "100", "Stock", W[0], 100)])
    master = _master(spark, [("G", "Group G", "C1", "100", 2), ("G", "Group G", "C2", "100", 3)])
    lines = spark.createDataFrame([], LINE_DDL)
    plain = balances.weekly_flows(cells, master, lines, W, W[0]).first().stock
    dedup = balances.weekly_flows(cells, master, lines, W, W[0], dedupe=True).first().stock
    assert (plain, dedup) == (200, 100)


def test_supply_tags(spark):
    plan = spark.createDataFrame(
        [("C1", "CZ", tag, "S", dt.date(2025, 11, 3), 5, 1.0, "p.xlsx", 4 + i)
         for i, tag in enumerate(["x: C", "x:B", "x:C", None, "a: C b:B"])],
        "component string, factory string, date_tag string, supplier string, week_header date, "
        "col_idx int, qty double, src_file string, src_row bigint")
    master = _master(spark, [("G", "Group G", "C1", "100", 2)])
    lines = supply.build_supply_schedule(plan, master, dt.date(2025, 11, 3)).collect()
    assert sorted((r.src_row, r.kind) for r in lines) == [
        (4, "confirmed"), (5, "requested"), (8, "confirmed"), (8, "requested")]


def test_net_requirements_example(spark):
    cells, lines = _example(spark)
    master = _master(spark, [("G", "Group G", "C1", "100", 2)])
    bal = balances.projected_balances(balances.weekly_flows(cells, master, lines, W, W[0]))
    rows = [(r.week_start, r.net_requirement) for r in balances.net_requirements(bal).collect()]
    # Forecast_confirmed balances 60, 25, -25: 25 units are needed in week 3.
    assert rows == [(W[2], 25.0)]

