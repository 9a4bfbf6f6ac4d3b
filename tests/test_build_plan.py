"""The fair share of scarce stock, against a loop on small made-up needs and by its defining property on the extracts."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from oracle import duck_rows
from plancast.operators.build_plan import fair_rates
from plancast.plans import queries as Q
from plancast.plans import sql_statements as R


def _loop(needs):
    """Raise all rates together in exact numbers; whoever uses a part that runs out stops."""
    uses, stock = defaultdict(dict), {}
    for part, option, _, _, need, amount in needs:
        uses[option][part], stock[part] = Fraction(need), Fraction(amount)
    rates, rising = dict.fromkeys(uses, Fraction(0)), set(uses)
    while rising:
        def room(part):
            return (stock[part] - sum(rates[o] * uses[o].get(part, 0) for o in uses)) / sum(uses[o].get(part, 0) for o in rising)
        parts = {p for o in rising for p in uses[o]}
        step = min([room(p) for p in parts] + [1 - rates[o] for o in rising])
        full = {p for p in parts if room(p) == step}
        for o in rising:
            rates[o] += step
        rising = {o for o in rising if rates[o] < 1 and not full & set(uses[o])}
    return rates


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_loop(spark, seed):
    rnd = random.Random(seed)
    stock = {f"part{p}": float(rnd.choice([0, 5, 20, 60, 400])) for p in range(12)}
    needs = [(part, f"option{o}", None, 1.0, float(rnd.randrange(1, 20)), stock[part])
             for o in range(25) for part in rnd.sample(sorted(stock), rnd.randrange(1, 4))]
    got = fair_rates(spark.createDataFrame(needs, "codenumber string, soi string, measure string, forecast_qty double, need double, stock double"))
    want = _loop(needs)
    assert {r.soi: pytest.approx(r.fill_rate) for r in got.collect()} == {o: float(r) for o, r in want.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_no_rate_can_rise_without_lowering_a_smaller_one(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    plan = {(r.soi, r.measure): r for r in Q.shared_build_plan(spark, data_dir).collect()}
    _, needs = duck_rows(data_dir, R.OPTION_NEEDS_SQL)
    assert set(plan) == {(n[0], n[1]) for n in needs}
    used, highest, stock = defaultdict(float), defaultdict(float), {}
    for soi, measure, part, forecast, usage, amount in needs:
        row = plan[soi, measure]
        assert row.forecast_qty == pytest.approx(forecast) and row.buildable_qty == pytest.approx(forecast * row.fill_rate)
        used[part, measure] += forecast * usage * row.fill_rate
        highest[part, measure] = max(highest[part, measure], row.fill_rate)
        stock[part, measure] = amount
    assert all(used[p] <= stock[p] * (1 + 1e-9) + 1e-6 for p in used)
    held = {(soi, measure) for soi, measure, part, *_ in needs
            if used[part, measure] >= stock[part, measure] * (1 - 1e-9) - 1e-6 and plan[soi, measure].fill_rate >= highest[part, measure] - 1e-9}
    assert all(option in held for option, row in plan.items() if row.fill_rate < 1)


def test_no_needs_no_rates(spark):
    empty = spark.createDataFrame([], "codenumber string, soi string, measure string, forecast_qty double, need double, stock double")
    assert fair_rates(empty).isEmpty()
