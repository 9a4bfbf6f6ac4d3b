"""Projections and lookups of the master table (groups, components, code numbers, BOM).

The master table has no key: rows repeat, a code number can sit under several
groups or components, and row order decides lookups. Each projection below is
one distinct or grouped query over it; joins against the large fact tables
are left to the planner, which broadcasts a projection only when its measured
size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAPPING_COLUMNS = ["group_code", "component", "codenumber", "group_description", "group_status"]


def group_mapping(master: DataFrame) -> DataFrame:
    """Distinct (group_code, component, codenumber, group_description, group_status).

    This is how the balance report maps code numbers to groups: a code number
    under two components of one group maps twice.
    """
    return master.select(*MAPPING_COLUMNS).distinct()


def codenumber_multiplicity(master: DataFrame) -> DataFrame:
    """Per (codenumber, group_code): how many mapping rows join a disposition cell to the group.

    Applying this count to figures pre-aggregated per code number gives the
    same sums as joining every cell to every mapping row, without copying cells.
    """
    return (group_mapping(master).where(F.col("codenumber").isNotNull()
                                        & F.col("group_code").isNotNull())
            .groupBy("codenumber", "group_code").agg(F.count(F.lit(1)).alias("n")))


def group_mapping_first_rows(master: DataFrame) -> DataFrame:
    """The mapping rows, each at the smallest sheet row holding it (row order matters for lookups)."""
    return master.groupBy(*MAPPING_COLUMNS).agg(F.min("src_row").alias("first_row"))


def group_rows(master: DataFrame) -> DataFrame:
    """Distinct (group_code, group_description) with a group code: the rows of the balance report."""
    return (master.where(F.col("group_code").isNotNull())
            .select("group_code", "group_description").distinct())


def group_index(master: DataFrame) -> DataFrame:
    """Distinct (group_code, group_description, group_status), nulls compared equal."""
    return master.select("group_code", "group_description", "group_status").distinct()


def component_groups(master: DataFrame) -> DataFrame:
    """Distinct (component, group_code) for non-null components; a null group stays null."""
    return (master.where(F.col("component").isNotNull())
            .select("component", "group_code").distinct())


def codenumber_groups(master: DataFrame) -> DataFrame:
    """Distinct (codenumber, group_code, group_description) for non-null code numbers."""
    return (master.where(F.col("codenumber").isNotNull())
            .select("codenumber", "group_code", "group_description").distinct())


def component_codenumbers(master: DataFrame) -> DataFrame:
    """Distinct (codenumber, component) for non-null components."""
    return (master.where(F.col("component").isNotNull())
            .select("codenumber", "component").distinct())


def component_codenumber_lookup(master: DataFrame) -> DataFrame:
    """Resolve each component to one code number: the later listing in the master wins.

    Distinct mapping rows are placed at their first sheet row; per component the
    code number of the row placed last wins (it may be null). ``n_codenumbers``
    counts the distinct non-null code numbers listed for the component.
    """
    placed = (group_mapping_first_rows(master)
              .where(F.col("component").isNotNull()))
    return (placed.groupBy("component")
            .agg(F.max_by("codenumber", "first_row").alias("codenumber"),
                 F.count_distinct("codenumber").alias("n_codenumbers")))


def master_fanout(master: DataFrame) -> DataFrame:
    """Code numbers with more than one mapping row, which multiply disposition figures in joins."""
    mapping = group_mapping(master).where(F.col("codenumber").isNotNull())
    return (mapping.groupBy("codenumber")
            .agg(F.count(F.lit(1)).alias("n_mapping_rows"),
                 F.count_distinct("group_code").alias("n_groups"))
            .where(F.col("n_mapping_rows") > 1))


def bom_matrix(master: DataFrame) -> DataFrame:
    """Long bill of materials: usage per (group, SOI status, SOI, component status, code number).

    Master rows are not de-duplicated, so repeated rows add up; null usage counts
    as 0 and rows with a null key part are left out. Absent cells are 0.
    """
    keys = ["group_code", "soi_status", "soi", "component_status", "codenumber"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (master.where(cond)
            .groupBy(*keys)
            .agg(F.sum(F.coalesce(F.col("usage"), F.lit(0.0))).alias("usage")))
