"""Attach-rate forecast: a proposal for the planned rates, learned from how well simple figures did before.

Means and medians over windows of different length predict each sheet row from its own earlier months. For every
month, the figure is used that had the smallest mean error over all sheet rows in the months before it. So a
prediction never depends on its own month or a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.attach import AS_IS
from plancast.operators.cleaning import ROW_KEY

# Months of history that the figures look back on; the last stands for the whole history.
WINDOWS = (3, 6, 9, 12, 1_000)


def _mean(rates: F.Column) -> F.Column:
    return F.aggregate(rates, F.lit(0.0), lambda total, rate: total + rate) / F.size(rates)


def _median(rates: F.Column) -> F.Column:
    ranked, n = F.sort_array(rates), F.size(rates)
    return (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2


def _predictions(known: F.Column) -> F.Column:
    """All figures of a sheet row, from its known rates with the newest first."""
    latest = {n: F.slice(known, 1, n) for n in WINDOWS}
    return F.array(*[F.struct(F.lit(f"{name}_{n}").alias("figure"), of(rates).alias("rate"))
                     for n, rates in latest.items() for name, of in (("mean", _mean), ("median", _median))])


def attach_rate_forecast(rates: DataFrame, current_month: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """Predicted beside actual rate per sheet row and month from ``first`` to ``last``.

    ``rates`` are the cleaned attach rates. Months before ``current_month`` are predicted from the months before
    them, later ones from all months before ``current_month``; their actual rate is null. A sheet row without any earlier
    month gets the mean of all earlier rates, and 0 where there is none. Predictions are never negative.
    """
    now = F.lit(current_month)
    as_is = rates.where(F.col("measure") == AS_IS)
    history = (as_is.where(F.col("month_start") < now).groupBy(*ROW_KEY)
               .agg(F.reverse(F.sort_array(F.collect_list(F.struct("month_start", "rate")))).alias("history")))
    # A sheet row has one entry for each month, so its history is short.
    until = F.least("month_start", now)
    known = F.transform(F.filter("history", lambda h: h.month_start < F.col("until")), lambda h: h.rate)
    judged = (as_is.where(F.col("month_start") <= F.lit(last)).withColumn("until", until).join(history, ROW_KEY, "left")
              .withColumn("known", F.coalesce(known, F.array().cast("array<double>")))
              .withColumn("figures", F.when(F.size("known") > 0, _predictions(F.col("known")))))

    tried = (judged.where(F.col("month_start") < now).select("month_start", "rate", F.explode("figures").alias("f"))
             .groupBy("month_start", "f.figure").agg(F.sum(F.abs(F.col("f.rate") - F.col("rate"))).alias("error")))
    months = as_is.where(F.col("month_start") < now).groupBy("month_start").agg(F.sum("rate").alias("total"), F.count("rate").alias("n"))
    # One row for each month and figure from here on: some hundred at most.
    targets = as_is.where(F.col("month_start").between(F.lit(first), F.lit(last))).select(until.alias("until")).distinct()
    errors = (targets.join(tried, F.col("month_start") < F.col("until")).groupBy("until", "figure").agg(F.sum("error").alias("error")))
    best = errors.groupBy("until").agg(F.min_by("figure", F.struct("error", "figure")).alias("best"))
    overall = (targets.join(months, F.col("month_start") < F.col("until")).groupBy("until")
               .agg((F.sum("total") / F.sum("n")).alias("overall")))
    chosen = F.get(F.filter("figures", lambda f: f.figure == F.col("best")), F.lit(0)).rate
    return (judged.where(F.col("month_start") >= F.lit(first))
            .join(F.broadcast(best), "until", "left").join(F.broadcast(overall), "until", "left")
            .select(*ROW_KEY, "system", "soi", "month_start",
                    F.greatest(F.coalesce(chosen, "overall", F.lit(0.0)), F.lit(0.0)).alias("predicted_rate"),
                    F.when(F.col("month_start") < now, F.col("rate")).alias("actual_rate")))
