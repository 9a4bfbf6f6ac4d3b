"""Extract schemas match the landed tables, and CSV extracts read back to the same rows."""

import os
from collections import Counter

import pytest

from plancast.sources import tables

from oracle import spark_rows


@pytest.mark.parametrize("name", tables.EXTRACTS)
def test_schema_matches_landed_table(spark, sf0001, name):
    df = tables.read_extract(spark, sf0001, name)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == tables.EXTRACT_COLUMNS[name]


def test_csv_extract_round_trip(spark, sf0001, scratch):
    df = tables.read_extract(spark, sf0001, tables.SCHEDULE_EDITS)
    df.write.option("header", "true").csv(os.path.join(scratch, "schedule_edits.csv"))
    back = tables.read_extract(spark, scratch, tables.SCHEDULE_EDITS, fmt="csv")
    assert Counter(spark_rows(back)[1]) == Counter(spark_rows(df)[1])


def test_orders_run_without_disposition_when_week_is_given(spark, sf0001, scratch):
    from plancast.plans import queries as Q

    for name in (tables.PO_REQUESTS, tables.VENDOR_CODES):
        tables.read_extract(spark, sf0001, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    orders = Q.purchase_orders(spark, scratch, as_of="2025-11-05")
    assert orders.first().PLACED_DATE == "2025/11/05"
    with pytest.raises(Exception):
        Q.purchase_orders(spark, scratch)
