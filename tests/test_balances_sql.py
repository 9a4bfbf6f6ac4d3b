"""Balance-report queries agree with their plain-SQL statements."""

import pytest

from plancast.plans import queries as Q
from plancast.plans import sql_statements as R

from oracle import assert_same

CASES = [
    ("clean_disposition", R.CLEAN_DISPOSITION_SQL),
    ("disposition_with_groups", R.DISPOSITION_WITH_GROUPS_SQL),
    ("planned_receipts", R.PLANNED_RECEIPTS_SQL),
    ("opening_stock_by_group", R.OPENING_STOCK_BY_GROUP_SQL),
    ("scenario_grid", R.SCENARIO_GRID_SQL),
    ("build_supply_schedule", R.BUILD_SUPPLY_SCHEDULE_SQL),
    ("uncounted_supply", R.UNCOUNTED_SUPPLY_SQL),
    ("label_supply_schedule", R.LABEL_SUPPLY_SCHEDULE_SQL),
    ("legacy_week_label_mismatch", R.LEGACY_WEEK_LABEL_MISMATCH_SQL),
    ("supply_plan_rejects", R.SUPPLY_PLAN_REJECTS_SQL),
    ("weekly_flows", R.WEEKLY_FLOWS_SQL),
    ("projected_balances", R.PROJECTED_BALANCES_SQL),
    ("projected_balances_dedupe", R.PROJECTED_BALANCES_DEDUPE_SQL),
    ("shortage_flags", R.SHORTAGE_FLAGS_SQL),
    ("shortage_flags_as_saved", R.SHORTAGE_FLAGS_AS_SAVED_SQL),
    ("short_group_components", R.SHORT_GROUP_COMPONENTS_SQL),
    ("net_requirements", R.NET_REQUIREMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    n = assert_same(getattr(Q, name)(spark, sf001), sf001, sql)
    assert n >= 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), odd_dir, sql)
