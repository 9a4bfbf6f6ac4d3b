"""Removal of cells that landed more than once, and of blank sheet rows."""

import datetime as dt

from plancast.operators import cleaning
from plancast.operators.cleaning import clean_attach_rates, clean_disposition, distinct_cells

CELLS = "src_file string, src_row long, col_idx int, codenumber string, figure string, week_label string, qty_text string"
ATTACH_CELLS = ("src_file string, src_row long, col_idx int, system_submodel string, system_status string, soi_code string, "
                "soi_sales_text string, soi_status string, av_comment string, measure string, month_header string, rate double")


def test_repeated_cells_count_once_in_rows_of_any_width(spark):
    rows = [("a", 1, c, "x", "Stock", "W45.2025", "1") for c in (1, 2, 65, 130, None)]  # 1 and 65 are 64 columns apart
    rows += [("a", 2, 1, "x", "Stock", "W45.2025", q) for q in ("1", "2")]  # landed again with another quantity
    rows += [(None, 3, 1, "x", "Stock", "W45.2025", "1"), ("b", 4, 1, "x", "Stock", "W45.2025", "1")]
    found = distinct_cells(spark.createDataFrame(rows + rows[:-1], CELLS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_blank_rows_go_whether_repeated_or_not(spark):
    blank = [("a", r, c, None, None, "W45.2025", None) for r, c in ((1, 1), (1, 2), (2, 1), (2, 1))]
    partly = [("a", 3, 1, None, None, "W45.2025", None), ("a", 3, 2, None, None, "W46.2025", "5")]
    found = clean_disposition(spark.createDataFrame(blank + partly + partly[:1], CELLS)).collect()
    assert sorted((r.src_row, str(r.week_start), r.qty) for r in found) == [(3, "2025-11-03", 0), (3, "2025-11-10", 5)]


def test_attach_cells_take_what_they_lack_from_their_row(spark):
    header = " " * 28 + "Nov-FY26"
    rows = [("a", r, c, system, None, "s", None, None, None, measure, header, 1.0)
            for r, c, system, measure in ((1, 1, "X1", None), (1, 2, None, "m"), (2, 1, None, "m"), (3, 1, "Y CS", "m"), (3, 2, None, "m"))]
    found = clean_attach_rates(spark.createDataFrame(rows, ATTACH_CELLS)).collect()
    assert [(r.src_row, r.system, r.measure) for r in found] == [(1, "X1", "m")] * 2


def test_cells_of_rows_without_copies_do_not_move(spark):
    rows = [("a", r, c, "x", "Stock", "W45.2025", "1") for r in range(1, 201) for c in (1, 2)]
    cells = distinct_cells(spark.createDataFrame(rows + [rows[7]], CELLS))
    assert sorted(map(tuple, cells.collect())) == rows
    plan = cells._jdf.queryExecution().executedPlan().toString()
    kept, compared = plan.split("Union")[-1].split("hashpartitioning(src_file")
    assert "BroadcastHashJoin" in kept and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_more_marks_than_a_task_should_hold_give_the_same_cells(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MARKS_FOR_EVERY_TASK", 0)
    test_repeated_cells_count_once_in_rows_of_any_width(spark)
    test_blank_rows_go_whether_repeated_or_not(spark)
