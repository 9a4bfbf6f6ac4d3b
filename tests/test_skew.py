"""Results stay exact when one code number holds most of the disposition.

The test derives an extract folder from the sf0.001 tables: the rows of the
high-runner code number are repeated under new sheet rows until they are more
than a third of the table, and part of them land a second time.
"""

import os

import pytest
from pyspark.sql import functions as F

from plancast.plans import queries as Q
from plancast.plans import sql_statements as R
from plancast.sources.tables import EXTRACTS

from oracle import assert_same

HOT = "10600001"


@pytest.fixture(scope="module")
def skewed_dir(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in EXTRACTS:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "dispo_export":
            hot = df.where(F.col("codenumber") == HOT)
            copies = [hot.withColumn("src_row", F.col("src_row") + F.lit(100000 * k)) for k in range(1, 40)]
            for c in copies:
                df = df.unionByName(c)
            relanded = (copies[0].where(F.col("col_idx") < 20)
                        .withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 12 DAYS")))
            df = df.unionByName(relanded)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_code_number_share(spark, skewed_dir):
    d = spark.read.parquet(os.path.join(skewed_dir, "dispo_export.parquet"))
    assert d.where(F.col("codenumber") == HOT).count() * 3 > d.count()


@pytest.mark.parametrize("name,sql", [
    ("clean_disposition", R.CLEAN_DISPOSITION_SQL),
    ("weekly_flows", R.WEEKLY_FLOWS_SQL),
    ("projected_balances", R.PROJECTED_BALANCES_SQL),
    ("disposition_with_groups", R.DISPOSITION_WITH_GROUPS_SQL),
    ("dispo_load_audit", R.DISPO_LOAD_AUDIT_SQL),
    ("unmapped_disposition", R.UNMAPPED_DISPOSITION_SQL),
])
def test_skewed_matches_sql(spark, skewed_dir, name, sql):
    assert_same(getattr(Q, name)(spark, skewed_dir), skewed_dir, sql)
