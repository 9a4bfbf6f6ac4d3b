"""Generic sheet helpers on small wide frames built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from plancast.functions import calendar as cal


def _wide(spark):
    return spark.createDataFrame(
        [("SOI1", "Units", 14.0, 1.0, None, 3.0),
         ("SOI2", "Units", None, None, None, None),
         (None, None, None, None, None, None)],
        "`Product Code` string, Measure string, `Lead time wks` double, `Units [Nov 2025]` double, "
        "`Units [Dec 2025]` double, `W1.2026` double")


def test_run_stamps(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 3, 9, 5),)], "t timestamp")
    r = df.select(cal.calendar_week_stamp(F.to_date("t")).alias("cw"), cal.day_stamp("t").alias("d"),
                  cal.day_stamp("t", True).alias("dt")).first()
    assert (r.cw, r.d, r.dt) == ("CW45_2025", "03112025", "03112025_0905")
