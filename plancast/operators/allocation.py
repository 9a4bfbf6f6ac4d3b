"""Scarce parts: who gets the stock, what can be built from it, what the option forecast needs.

- The allocation proposal gives each component's opening stock to its weekly demand,
  first come, first served.
- The bill of materials of an option tells how many units the stock allows, and which code
  number runs out first.
- The same usages turn the option forecast into a need per code number, to be held against
  the forecast in the ERP system.

Facts are summed per code number before they meet the master table, and the results are
summed with partial sums, so a code number used by most options is no hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import month_from_units_header
from plancast.operators.balances import NET_FORECAST, ORDERS_RDD, STOCK


def allocation_proposal(cells: DataFrame, master: DataFrame, as_of: dt.date) -> DataFrame:
    """Opening stock of each component split over its weekly gross demand in week order.

    Stock and demand of a code number count fully for every component that lists it, once each.
    Week by week, cumulative demand is an interval on the line from 0 to the total; what it shares
    with the interval from 0 to the stock is allocated. Negative stock or demand counts as 0 there, but is
    shown as it is. Weeks without a demand cell are left out.
    """
    measure, opening = F.col("measure"), F.col("week_start") == F.lit(as_of)
    is_demand = measure.isin(NET_FORECAST, ORDERS_RDD)
    parts = (master.where(F.col("component").isNotNull() & F.col("codenumber").isNotNull())
             .select("component", "codenumber").distinct())
    per_code = (cells.where(F.col("codenumber").isNotNull() & (is_demand | (measure == STOCK) & opening))
                .groupBy("codenumber", "week_start")
                .agg(F.sum(F.when(is_demand, F.col("qty"))).alias("demand"), F.sum(F.when(measure == STOCK, F.col("qty"))).alias("stock")))
    weeks = (per_code.join(parts, "codenumber").groupBy("component", "week_start")
             .agg(F.sum("demand").alias("gross_demand"), F.sum("stock").alias("stock")))
    component = Window.partitionBy("component")
    so_far = component.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.greatest(F.coalesce("gross_demand", F.lit(0)), F.lit(0))
    stock = F.greatest("opening_stock", F.lit(0))
    return (weeks.withColumns({"opening_stock": F.coalesce(F.sum("stock").over(component), F.lit(0)),
                               "needed": needed, "until": F.sum(needed).over(so_far)})
            .where(F.col("gross_demand").isNotNull())
            .withColumn("allocated", F.least("until", stock) - F.least(F.col("until") - F.col("needed"), stock))
            .select("component", "week_start", "opening_stock", "gross_demand", "allocated",
                    (F.col("needed") - F.col("allocated")).alias("uncovered")))


def option_usage(master: DataFrame) -> DataFrame:
    """Units of each code number in one unit of an option (soi, codenumber, usage).

    Rows of one group add up, null usage counting as 0; of several groups that list the pair, the largest
    usage counts. Rows without a group are a group of their own.
    """
    return (master.where(F.col("soi").isNotNull() & F.col("codenumber").isNotNull())
            .groupBy("soi", "codenumber", "group_code").agg(F.sum(F.coalesce("usage", F.lit(0.0))).alias("usage"))
            .groupBy("soi", "codenumber").agg(F.max("usage").alias("usage")))


def clear_to_build(cells: DataFrame, master: DataFrame, as_of: dt.date) -> DataFrame:
    """Whole units of each option that the opening stock allows, and the code number that limits them.

    Each option is judged as if it had all stock to itself. The limiting code number alone allows the
    fewest units, the smallest text among equals. Missing or negative stock counts as 0; code numbers with a
    usage of 0 or less are not needed.
    """
    stock = (cells.where((F.col("measure") == STOCK) & (F.col("week_start") == F.lit(as_of)) & F.col("codenumber").isNotNull())
             .groupBy("codenumber").agg(F.greatest(F.sum("qty"), F.lit(0)).alias("stock")))
    needs = option_usage(master).where("usage > 0").join(stock, "codenumber", "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
    units = F.floor(F.col("stock") / F.col("usage")).alias("units")
    return (needs.groupBy("soi").agg(F.min(F.struct(units, "codenumber", "stock")).alias("limit"), F.count("*").alias("n_codenumbers"))
            .select("soi", F.col("limit.units").alias("buildable"), F.col("limit.codenumber").alias("limiting_codenumber"),
                    F.col("limit.stock").alias("limiting_stock"), "n_codenumbers"))


def option_demand_vs_erp_forecast(forecast: DataFrame, cells: DataFrame, master: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Monthly need of each code number from the option forecast beside its forecast in the ERP system.

    ``forecast`` is the cleaned option forecast, ``cells`` the cleaned disposition; months run from that of
    ``first`` to that of ``last``. A week belongs to the month of its Monday. Forecast measures are kept apart and
    each faces the same ERP forecast. Pairs with a usage of 0 are shown.
    """
    def in_months(month: F.Column) -> F.Column:
        return month.between(F.lit(first.replace(day=1)), F.lit(last))

    wanted = (forecast.withColumn("month_start", month_from_units_header("period_label")).where(in_months(F.col("month_start")))
              .groupBy("soi", "measure", "month_start").agg(F.sum(F.coalesce("qty", F.lit(0.0))).alias("qty")))
    need = (wanted.join(option_usage(master), "soi").groupBy("codenumber", "measure", "month_start")
            .agg(F.sum(F.col("qty") * F.col("usage")).alias("option_need")))
    month = F.trunc("week_start", "month")
    erp = (cells.where((F.col("measure") == NET_FORECAST) & F.col("codenumber").isNotNull() & in_months(month))
           .groupBy("codenumber", month.alias("month_start")).agg(F.sum("qty").alias("erp_forecast")))
    return (need.join(erp, ["codenumber", "month_start"], "left").withColumn("erp_forecast", F.coalesce("erp_forecast", F.lit(0)))
            .select("codenumber", "measure", "month_start", "option_need", "erp_forecast",
                    (F.col("option_need") - F.col("erp_forecast")).alias("difference")))
