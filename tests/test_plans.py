"""Physical-plan checks: queries stay in the JVM and never funnel rows into one task.

Every query of ``plancast.plans.queries`` is planned on the sf0.01 folder and
its formatted plan is checked for Python evaluation and for single-partition
exchanges (a global window, sort or limit over all rows).
"""

import contextlib
import io

import pytest

from plancast.__main__ import query_names
from plancast.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "pythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", query_names())
def test_plan_stays_in_jvm_and_partitioned(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name}: {node}"
    assert "SinglePartition" not in plan, name


def test_weekly_flows_aggregates_before_shuffling(spark, sf001):
    plan = _plan(Q.weekly_flows(spark, sf001))
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(factory), IsNotNull(week_header), EqualTo(factory,CZ)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(Q.build_supply_schedule(spark, sf001))
    assert "col_a" not in plan and "loaded_at" not in plan
    plan = _plan(Q.clean_disposition(spark, sf001))
    assert "material_description" not in plan and "vendor_name" not in plan


def test_cleaning_needs_no_sort_of_all_cells(spark, sf001):
    for name in ("clean_disposition", "clean_attach_rates"):
        assert "Window" not in _plan(getattr(Q, name)(spark, sf001)), name
