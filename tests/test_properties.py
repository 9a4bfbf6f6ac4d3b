"""Properties of the balance projection and the quantity rule."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plancast.functions.text import to_quantity
from plancast.plans import queries as Q

SCEN = {"Forecast_confirmed": ("confirmed", ["forecast", "orders_rdd"]),
        "Forecast_requested": ("requested", ["forecast", "orders_rdd"]),
        "Orders_CDD_confirmed": ("confirmed", ["orders_cdd"]),
        "Orders_RDD_confirmed": ("confirmed", ["orders_rdd"])}


def test_closing_balance_is_stock_plus_supply_minus_demand(spark, sf001):
    flows = Q.weekly_flows(spark, sf001)
    totals = {}
    for r in flows.collect():
        t = totals.setdefault((r.group_code, r.group_description), {"stock": r.stock})
        for f in ("forecast", "orders_cdd", "orders_rdd", "confirmed", "requested"):
            t[f] = t.get(f, 0) + getattr(r, f)
    flags = Q.shortage_flags(spark, sf001).collect()
    assert flags
    for r in flags:
        if r.scenario not in SCEN:
            assert r.closing_balance is None
            continue
        t = totals[(r.group_code, r.group_description)]
        supply, demand = SCEN[r.scenario]
        want = t["stock"] + t[supply] - sum(t[d] for d in demand)
        assert abs(r.closing_balance - want) < 1e-6


numerals = st.builds(
    lambda sign, whole, frac, marks, pad: (
        " " * pad + sign + (f"{whole:,}".replace(",", "'") if marks else str(whole))
        + (f".{frac}" if frac else "") + " " * pad),
    st.sampled_from(["", "-"]), st.integers(0, 10 ** 12), st.sampled_from(["", "0", "5", "999", "0001"]),
    st.booleans(), st.integers(0, 2))


@settings(max_examples=60, deadline=None)
@given(st.lists(numerals, min_size=1, max_size=25))
def test_quantity_rule_matches_exact_truncation(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.q for r in df.select(to_quantity(F.col("t")).alias("q")).collect()]
    want = [int(decimal.Decimal(t.strip().replace("'", ""))) for t in texts]
    assert got == want
