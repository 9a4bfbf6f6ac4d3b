"""The command line runs a query into a new folder and lists what it can run."""

import os

from plancast.__main__ import main, query_names


def test_list_and_query(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    assert "projected_balances" in capsys.readouterr().out
    assert "purchase_orders" in query_names()
    out = os.path.join(scratch, "flags")
    assert main(["query", "shortage_flags", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    out2 = os.path.join(scratch, "grid")
    assert main(["query", "group_index", "--data", sf0001, "--out", out2, "--as-of", "2025-11-05"]) == 0
    assert spark.read.parquet(out2).count() > 0
