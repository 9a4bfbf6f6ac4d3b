"""Column rules on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from plancast.functions import calendar as cal
from plancast.functions import text


def _one(spark, expr, value, ddl):
    df = spark.createDataFrame([(value,)], f"v {ddl}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_week_from_label(spark):
    cases = {"W45.2025": dt.date(2025, 11, 3), "W1.2026": dt.date(2025, 12, 29),
             "W18.2026": dt.date(2026, 4, 27), "W53.2020": dt.date(2020, 12, 28),
             " W2.2026 ": dt.date(2026, 1, 5), "2026-01-05": None, "W.2026": None, None: None}
    for label, want in cases.items():
        assert _one(spark, cal.week_from_label, label, "string") == want, label


def test_legacy_and_iso_labels(spark):
    assert _one(spark, cal.legacy_week_label, dt.date(2024, 12, 30), "date") == "W1.2024"
    assert _one(spark, cal.legacy_week_label, dt.date(2027, 1, 1), "date") == "W53.2027"
    assert _one(spark, cal.iso_week_label, dt.date(2024, 12, 30), "date") == "W1.2025"
    assert _one(spark, cal.iso_week_label, dt.date(2027, 1, 1), "date") == "W53.2026"


def test_fiscal_months(spark):
    assert _one(spark, cal.fiscal_month_label, dt.date(2025, 3, 31), "date") == "Mar-FY24"
    assert _one(spark, cal.fiscal_month_label, dt.date(2025, 4, 1), "date") == "Apr-FY25"
    assert _one(spark, cal.fiscal_month_label, dt.date(2005, 5, 1), "date") == "May-FY5"
    assert _one(spark, cal.month_from_fiscal_label, "Mar-FY24", "string") == dt.date(2025, 3, 1)
    assert _one(spark, cal.month_from_fiscal_label, "Apr-FY25", "string") == dt.date(2025, 4, 1)
    assert _one(spark, cal.month_from_fiscal_label, "bad", "string") is None
    header = "Attach Rate Units per Sys. [Apr-FY24]"
    assert _one(spark, cal.fiscal_label_from_header, header, "string") == "Apr-FY24"


def test_quantities(spark):
    cases = {"1'234": 1234, "": 0, None: 0, "2.9": 2, "-2.9": -2, " 17 ": 17, "'-3": -3,
             "12'345.99": 12345, "0.0": 0}
    for raw, want in cases.items():
        assert _one(spark, text.to_quantity, raw, "string") == want, raw


def test_system_key_vendor_number_and_rounding(spark):
    name = "Qs1 Rack Server SubModel 00000 Performance Bundle"
    assert _one(spark, text.system_key, name, "string") == "Qs1_Rack_Server_SubModel_00000_"
    assert _one(spark, text.vendor_number, 12345, "bigint") == "00012345"
    assert _one(spark, text.round_half_even, 2.5, "double") == 2.0
    assert _one(spark, text.round_half_even, 3.5, "double") == 4.0
    assert _one(spark, text.strip_apostrophes, "'10600001", "string") == "10600001"
