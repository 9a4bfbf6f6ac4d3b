"""Scarce stock shared fairly between the options that need the same code numbers.

All fill rates rise together. When a code number runs out, the options that use it stay where they are and the
others rise on. Which code number runs out first only matters among those that share an option, so each
round settles every code number that runs out before all its neighbours; the number of rounds is the length
of the longest chain of code numbers that wait for each other, not their count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.allocation import option_usage
from plancast.operators.balances import STOCK
from plancast.session import stored

OPTION = ["soi", "measure"]
PART = ["codenumber", "measure"]


def shared_build_plan(forecast: DataFrame, cells: DataFrame, master: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each option's forecast that the opening stock allows when it is shared fairly.

    ``forecast`` is the cleaned option forecast, ``cells`` the cleaned disposition. Each forecast measure is planned
    alone with the whole stock. No fill rate could be higher without lowering another that is equal or lower. Missing
    or negative stock counts as 0; options without a forecast or without any needed code number have no row.
    """
    stock = (cells.where((F.col("measure") == STOCK) & (F.col("week_start") == F.lit(as_of)) & F.col("codenumber").isNotNull())
             .groupBy("codenumber").agg(F.greatest(F.sum("qty"), F.lit(0)).cast("double").alias("stock")))
    wanted = (forecast.where(F.col("soi").isNotNull()).groupBy(*OPTION).agg(F.sum("qty").alias("forecast_qty")).where("forecast_qty > 0"))
    needs = (wanted.join(option_usage(master).where("usage > 0"), "soi").join(stock, "codenumber", "left")
             .select("codenumber", *OPTION, "forecast_qty", (F.col("forecast_qty") * F.col("usage")).alias("need"),
                     F.coalesce("stock", F.lit(0.0)).alias("stock")))
    rates = fair_rates(needs)
    return rates.select(*OPTION, "forecast_qty", "fill_rate", (F.col("forecast_qty") * F.col("fill_rate")).alias("buildable_qty"))


def fair_rates(needs: DataFrame) -> DataFrame:
    """Fair fill rate of each option (soi, measure, forecast_qty, fill_rate).

    ``needs`` has what each option takes of each code number when it is built in full, with the stock of the code number.
    Null measures are a value of their own.
    """
    measure_key = F.struct(F.col("measure")).alias("measure")
    open_needs = stored(needs.withColumn("measure", measure_key))
    settled = None
    while not open_needs.isEmpty():
        # The rate at which each code number runs out if its options rise together, and the lowest one of each option.
        # Levels are compared for equality below, so they are worked out once.
        level = stored(open_needs.groupBy(*PART).agg((F.first("stock") / F.sum("need")).alias("level")))
        levels = open_needs.join(level, PART)
        lowest = levels.groupBy(*OPTION).agg(F.min("level").alias("lowest"))
        judged = levels.join(lowest, OPTION)
        runs_out = (judged.groupBy(*PART).agg(F.min("lowest").alias("first")).join(level, PART)
                    .where((F.col("first") == F.col("level")) & (F.col("level") < 1)).select(*PART, F.lit(True).alias("out")))
        rates = (judged.join(runs_out, PART, "left").groupBy(*OPTION)
                 .agg(F.first("forecast_qty").alias("forecast_qty"), F.min("lowest").alias("lowest"),
                      F.min(F.when(F.col("out"), F.col("level"))).alias("rate"))
                 .withColumn("fill_rate", F.when(F.col("lowest") >= 1, 1.0).otherwise(F.col("rate")))
                 .where(F.col("fill_rate").isNotNull()).select(*OPTION, "forecast_qty", "fill_rate"))
        now = stored(rates)
        settled = now if settled is None else settled.unionByName(now)
        marked = open_needs.join(now.select(*OPTION, "fill_rate"), OPTION, "left")
        taken = (marked.groupBy(*PART).agg(F.sum(F.col("need") * F.col("fill_rate")).alias("taken")))
        open_needs = stored(marked.where(F.col("fill_rate").isNull()).drop("fill_rate").join(taken, PART)
                            .withColumn("stock", F.greatest(F.col("stock") - F.coalesce("taken", F.lit(0.0)), F.lit(0.0))).drop("taken"))
    if settled is None:
        settled = open_needs.select(*OPTION, "forecast_qty", F.lit(0.0).alias("fill_rate"))
    return settled.withColumn("measure", F.col("measure.measure"))
