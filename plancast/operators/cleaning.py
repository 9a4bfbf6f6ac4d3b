"""Cleaning of the raw extracts into canonical long tables.

The extracts arrive cell by cell: one row per period cell of a sheet row, with
the row's other cells repeated, and ``(src_file, src_row, col_idx)`` naming the
cell. A cell may land more than once; every cleaner counts it once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import (
    fiscal_label_from_header,
    fiscal_year_from_label,
    month_from_fiscal_label,
    week_from_label,
)
from plancast.functions.text import strip_apostrophes, to_quantity
from plancast.session import stored

CELL_KEY = ["src_file", "src_row", "col_idx"]
ROW_KEY = ["src_file", "src_row"]

# Blocks of 64 sheet rows whose marks are handed to every task.
MARKS_FOR_EVERY_TASK = 2_000_000

# Token in a system name that marks systems left out of attach-rate work.
EXCLUDED_SYSTEM_TOKEN = " CS"

# Length of the fixed text before the 'Mon-FYyy' label in attach-rate month headers.
MONTH_HEADER_PREFIX = 28


def distinct_cells(df: DataFrame, by_row: bool = False) -> DataFrame:
    """One row per cell: copies of a cell differ only in landing time, which is dropped.

    Once the landing time is gone, copies are equal rows, so a distinct removes them. With
    ``by_row`` the table is stored by sheet row (``store_by_row``), and nothing has to move.
    """
    cells = df.drop("loaded_at")
    return cells.distinct() if by_row else _distinct_in_rows(cells)


def _distinct_in_rows(cells: DataFrame, filled: Column | None = None) -> DataFrame:
    """Distinct cells; with ``filled``, only those of sheet rows that have a filled one.

    Most sheet rows hold each column once, and their cells need not move. A summary of a few numbers per sheet row
    finds the others: those are marked by one bit each, and only marked cells are compared. Columns are told apart
    by one bit each, too, so a row of more than 64 columns is always compared. Two blocks of rows may share their
    hash; the cells that this marks besides are compared without need. The marks are worked out at once, since their
    number decides whether each task gets all of them or the cells meet them by block.
    """
    columns = F.bit_count(F.bit_or(F.expr("shiftleft(1L, col_idx)")))
    doubtful = ~F.count(F.lit(1)).eqNullSafe(columns)
    if filled is not None:
        doubtful = doubtful | ~F.max(filled)
    number = F.coalesce("src_row", F.lit(0)).cast("long")
    block, bit = F.xxhash64("src_file", F.shiftright(number, 6)), F.expr("cast(coalesce(src_row, 0) & 63 as int)")
    marks = stored(cells.groupBy(*ROW_KEY).agg(doubtful.alias("_doubtful")).where("_doubtful")
                   .groupBy(block.alias("_block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks")))
    few = marks.count() <= MARKS_FOR_EVERY_TASK
    met = cells.join(marks.hint("broadcast" if few else "shuffle_hash"), block == F.col("_block"), "left")
    marked = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    compared = met.where(marked).select(*cells.columns).repartition(*ROW_KEY).distinct()
    if filled is not None:
        rows = met.where(marked & filled).select(*[F.col(k).alias(f"_{k}") for k in ROW_KEY]).distinct()
        same_row = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ROW_KEY])
        compared = compared.join(rows.hint("shuffle_hash"), same_row, "left_semi")
    return met.where(~marked).select(*cells.columns).union(compared)


def dealt_by_row(cells: DataFrame) -> DataFrame:
    """The cells with those of a sheet row in one task, for aggregates of texts or lists per sheet row.

    Such aggregates sort what a task holds. Straight after the scan that is all cells of a piece of a file, which may be
    very many since extracts compress well; after an exchange it is one shuffle partition.
    """
    return cells.repartition(*ROW_KEY)


def store_by_row(raw: DataFrame, table: str, buckets: int) -> None:
    """Save an extract as a table in ``buckets`` buckets by sheet row, for jobs that clean it again and again.

    Removing repeated cells and testing for blank rows then need no exchange. A bucket is read by one task, so
    choose buckets of a few hundred MB. The table must not exist.
    """
    raw.write.bucketBy(buckets, *ROW_KEY).sortBy(*ROW_KEY).saveAsTable(table)


_DISPO_COLUMNS = ["src_file", "src_row", "col_idx", "codenumber", "figure", "week_label", "qty_text"]


def _cleaned(cells: DataFrame) -> DataFrame:
    return cells.select(
        "src_file", "src_row",
        strip_apostrophes("codenumber").alias("codenumber"),
        strip_apostrophes("figure").alias("measure"),
        week_from_label("week_label").alias("week_start"),
        to_quantity("qty_text").alias("qty"))


def clean_disposition(raw: DataFrame, by_row: bool = False) -> DataFrame:
    """Integer weekly quantities per sheet row, code number and measure.

    - a cell landed several times counts once;
    - a sheet row whose code number, figure and every quantity cell are null is
      dropped (wholly blank rows of the sheet);
    - apostrophes are removed from code number and measure;
    - the week header 'Wn.yyyy' becomes the Monday of that ISO week;
    - quantities are truncated toward zero, blank cells become 0.

    A summary per sheet row tells which rows are blank and which hold a cell twice. ``by_row`` says that ``raw`` is
    a table of ``store_by_row``, which needs no exchange at all.
    """
    cells = raw.select(*_DISPO_COLUMNS)
    filled = (F.col("codenumber").isNotNull() | F.col("figure").isNotNull()
              | F.col("qty_text").isNotNull())
    if not by_row:
        return _cleaned(_distinct_in_rows(cells, filled))
    row_filled = F.max(filled.cast("int")).over(Window.partitionBy(*ROW_KEY))
    return _cleaned(distinct_cells(cells, by_row).withColumn("_row_filled", row_filled)
                    .where(F.col("_row_filled") == 1))


def disposition_figures(raw: DataFrame, measures: list[str] | None = None, by_row: bool = False) -> DataFrame:
    """Cleaned disposition cells of the given measures (all cells with a code number if None).

    Such a cell has a figure or a code number, so it never belongs to a wholly
    blank sheet row and needs no test for that: the filter runs before repeated
    cells are removed, and the result equals
    ``clean_disposition`` restricted to those measures (or to non-null code
    numbers).
    """
    if measures is None:
        cond = F.col("codenumber").isNotNull()
    else:
        cond = strip_apostrophes("figure").isin(*measures)
    return _cleaned(distinct_cells(raw.select(*_DISPO_COLUMNS).where(cond), by_row))


def month_labels(raw_attach: DataFrame) -> DataFrame:
    """Decode each distinct month header: fiscal label, first day of month, fiscal year."""
    label = fiscal_label_from_header("month_header", MONTH_HEADER_PREFIX)
    return (raw_attach.select("month_header").distinct()
            .select("month_header",
                    label.alias("label"),
                    month_from_fiscal_label(label).alias("month_start"),
                    fiscal_year_from_label(label).cast("int").alias("fiscal_year")))


def clean_attach_rates(raw: DataFrame, excluded_token: str = EXCLUDED_SYSTEM_TOKEN) -> DataFrame:
    """Zero-filled monthly attach rates per sheet row.

    Sheet rows whose system is null or contains ``excluded_token`` are dropped,
    blank rates count as 0 and the month header becomes the first day of its
    month. The cells of a sheet row repeat its system and measure; a cell that
    lacks them takes those of its row, so a row is kept or dropped as a whole.
    """
    label = fiscal_label_from_header("month_header", MONTH_HEADER_PREFIX)
    copied = ["system_submodel", "measure"]
    lacks = reduce(or_, [F.col(c).isNull() for c in copied])
    # Only cells that lack something meet the values of their row; the others need not move.
    # The distinct values are dealt out before the maximum of texts, which sorts all rows that a task holds.
    of_row = (raw.select(*[F.col(k).alias(f"_{k}") for k in ROW_KEY], *copied).distinct()
              .repartition(*[f"_{k}" for k in ROW_KEY])
              .groupBy(*[f"_{k}" for k in ROW_KEY]).agg(*[F.max(c).alias(f"_{c}") for c in copied]))
    same_row = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ROW_KEY])
    mended = (raw.where(lacks).join(of_row, same_row, "left")
              .withColumns({c: F.coalesce(c, f"_{c}") for c in copied}).select(*raw.columns))
    whole = raw.where(~lacks).union(mended)
    return (whole.where(F.col("system_submodel").isNotNull()
                        & ~F.col("system_submodel").contains(excluded_token))
            .select(
                "src_file", "src_row",
                F.col("system_submodel").alias("system"),
                "system_status",
                F.col("soi_code").alias("soi"),
                F.col("soi_sales_text").alias("soi_description"),
                "soi_status", "av_comment", "measure",
                month_from_fiscal_label(label).alias("month_start"),
                F.coalesce(F.col("rate"), F.lit(0.0)).alias("rate"),
            ))


def clean_option_forecast(raw: DataFrame) -> DataFrame:
    """Bracketed period cells of the option forecast, numbered in sheet order.

    Only period headers holding '[' are months; others such as a lead-time
    column are ignored. ``period_idx`` is the 0-based rank of the column among
    the kept cells of the sheet row; blank quantities stay null.
    """
    kept = raw.where(F.col("period_header").contains("["))
    idx = F.dense_rank().over(Window.partitionBy(*ROW_KEY).orderBy("col_idx")) - 1
    return kept.select(
        "src_file", "src_row",
        F.col("product_code").alias("soi"),
        "measure",
        idx.cast("int").alias("period_idx"),
        F.col("period_header").alias("period_label"),
        "qty",
    )
