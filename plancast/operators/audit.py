"""Audits of the landed extracts: landings per file and keys without master data.

Counts of distinct things are computed as staged aggregations (cell, then
sheet row, then file), so that every stage is a plain grouped sum that
combines map-side before it shuffles; no task gathers all rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.cleaning import CELL_KEY, ROW_KEY


def dispo_load_audit(raw: DataFrame) -> DataFrame:
    """Per source file: sheet rows, cells, landed rows, loads, first/last load and blank rows."""
    filled = (F.col("codenumber").isNotNull() | F.col("figure").isNotNull()
              | F.col("qty_text").isNotNull()).cast("int")
    # One exchange of the landed rows (by sheet row, which bounds every key):
    # landings per (cell, load), then per cell and per sheet row without further
    # exchanges. Loads per file come from a pruned scan of two columns that
    # combines map-side to a few rows per file.
    per_load = (raw.repartition(*ROW_KEY).groupBy(*CELL_KEY, "loaded_at")
                .agg(F.count(F.lit(1)).alias("landed"), F.max(filled).alias("filled")))
    per_cell = (per_load.groupBy(*CELL_KEY)
                .agg(F.sum("landed").alias("landed"), F.max("filled").alias("filled")))
    per_row = (per_cell.groupBy(*ROW_KEY)
               .agg(F.count(F.lit(1)).alias("cells"), F.sum("landed").alias("landed"),
                    F.max("filled").alias("filled")))
    per_file = (per_row.groupBy("src_file")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum("cells").alias("n_cells"),
                     F.sum("landed").alias("n_landed"),
                     F.sum(F.when(F.col("filled") == 0, 1).otherwise(0)).alias("blank_rows")))
    loads = (raw.groupBy("src_file", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("src_file")
             .agg(F.count(F.lit(1)).alias("n_loads"),
                  F.min("loaded_at").alias("first_loaded_at"),
                  F.max("loaded_at").alias("last_loaded_at")))
    return (per_file.join(loads, "src_file")
            .select("src_file",
                    F.col("n_rows").cast("long"), F.col("n_cells").cast("long"),
                    F.col("n_landed").cast("long"), F.col("n_loads").cast("long"),
                    "first_loaded_at", "last_loaded_at",
                    F.col("blank_rows").cast("long")))


def unmapped_disposition(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Disposition code numbers no master row lists, with their sheet rows and files."""
    known = master.where(F.col("codenumber").isNotNull()).select("codenumber").distinct()
    rows = (cells.where(F.col("codenumber").isNotNull())
            .select("codenumber", *ROW_KEY).distinct()
            .join(known, "codenumber", "left_anti"))
    per_file = rows.groupBy("codenumber", "src_file").agg(F.count(F.lit(1)).alias("rows"))
    return (per_file.groupBy("codenumber")
            .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
            .select("codenumber", F.col("n_rows").cast("long"), F.col("n_files").cast("long")))
