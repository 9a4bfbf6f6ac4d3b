"""The attach-rate forecast: as good as the trailing figures, never negative, and blind to its own month and later ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.operators.attach_forecast import attach_rate_forecast
from plancast.plans import queries as Q

CURRENT, FIRST, LAST = dt.date(2025, 11, 1), dt.date(2025, 5, 1), dt.date(2026, 3, 1)
FIGURES = ["average_3_mth", "average_6_mth", "median_3_mth", "median_6_mth", "mode_3_mth", "mode_6_mth"]


def test_a_month_never_changes_its_own_or_earlier_predictions(spark, sf0001):
    rates = Q.clean_attach_rates(spark, sf0001)
    before = attach_rate_forecast(rates, CURRENT, FIRST, LAST).drop("actual_rate").cache()
    for month in (dt.date(2025, 7, 1), CURRENT):
        changed = rates.withColumn("rate", F.when(F.col("month_start") == F.lit(month), F.col("rate") * 7 + 1).otherwise(F.col("rate")))
        after = attach_rate_forecast(changed, CURRENT, FIRST, LAST).drop("actual_rate")
        untouched = F.col("month_start") <= F.lit(month if month < CURRENT else LAST)
        assert before.where(untouched).exceptAll(after.where(untouched)).isEmpty()


def test_rows_without_history(spark):
    """Made-up rates: one sheet row begins in the month that is predicted, and nothing is known before the first month."""
    rows = [("f", 1, "A", "X", "Attach Rate As Is", dt.date(2025, m, 1), 0.5) for m in (5, 6, 7)]
    rows.append(("f", 2, "A", "Y", "Attach Rate As Is", dt.date(2025, 7, 1), 0.1))
    rates = spark.createDataFrame(rows, "src_file string, src_row long, system string, soi string, measure string, month_start date, rate double")
    got = {(r.src_row, r.month_start.month): r.predicted_rate for r in attach_rate_forecast(rates, CURRENT, FIRST, LAST).collect()}
    assert got == {(1, 5): 0.0, (1, 6): 0.5, (1, 7): 0.5, (2, 7): 0.5}
    assert attach_rate_forecast(rates.limit(0), CURRENT, FIRST, LAST).isEmpty()
