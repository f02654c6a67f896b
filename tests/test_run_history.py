"""The sales of monthly runs, repaired cells and the trace of report totals, on rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.plans.cell_repairs import repaired_day, repaired_number, unread_cells
from tillroll.plans.sales_mart import month_close_restatement
from tillroll.plans.corrections import cleaned_amendments
from tillroll.plans.run_history import changes_by_run, sales_of_all_runs, sales_of_run
from tillroll.plans.sales_mart import current_sales
from tillroll.sources.tables import AMENDMENTS, MANIFEST, SALES, SHEET_CELLS, read_table


@pytest.mark.parametrize("run", [date(2023, 2, 1), date(2024, 12, 1), date(2025, 9, 1), date(2027, 2, 1)])
def test_a_run_holds_what_a_build_at_its_instant_would(spark, odd_dir, run):
    lines, cells, manifest, amendments = (read_table(spark, odd_dir, n) for n in (SALES, SHEET_CELLS, MANIFEST, AMENDMENTS))
    history = sales_of_all_runs(lines, cells, manifest, cleaned_amendments(amendments))
    instant = F.lit(run.isoformat()).cast("timestamp_ntz")
    late = manifest.where(F.col("uploaded_at") >= instant)
    known = [t.join(late, "file_id", "left_anti") for t in (lines, cells, manifest)]
    expected = current_sales(*known, amendments.where(F.col("changed_at") < instant))
    found = sales_of_run(history, run)
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_runs_follow_uploads_and_corrections(spark):
    runs = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    manifest = spark.createDataFrame(
        [(1, "a.csv", datetime(2023, 12, 5)), (2, "a.csv", datetime(2024, 2, 1))],
        "file_id long, path string, uploaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(1, "o1", "p", "1", "2.5", "2023-12-01", None), (1, "o2", "p", "1", "4", "2023-12-01", None), (2, "o1", "p", "1", "2.5", "2023-12-01", None)],
        "file_id long, order_id string, product_id string, quantity string, price string, sale_date string, line_total string",
    )
    cells = spark.createDataFrame([], "file_id long, sheet_index int, row_num int, col_num int, cell_type string, number_format string, value string")
    amendments = spark.createDataFrame(
        [(1, "o1", "upsert", None, "3", datetime(2024, 1, 9))],
        "amend_id long, order_id string, op string, quantity string, price string, changed_at timestamp_ntz",
    )
    history = sales_of_all_runs(lines, cells, manifest, cleaned_amendments(amendments), runs)
    changes = [tuple(r)[1:] for r in changes_by_run(history, runs).orderBy("run_date").collect()]
    # The second run sees the new price of o1; the third sees the later upload, which no longer holds o2.
    assert changes == [(2, 2, 0, 6.5), (2, 1, 1, 7.0), (1, 0, 1, 3.0)]
    with pytest.raises(ValueError, match="ascending"):
        sales_of_all_runs(lines, cells, manifest, amendments, runs[::-1])


def test_cells_are_repaired_by_rule_or_not_at_all(spark):
    numbers = {
        "12.50": 12.5, "12,50": 12.5, "$ 12,5": 12.5, "-€3.10": -3.1, "7 £": 7.0, "€1,234": None, "1,234": None,
        "1.234,50": None, "$5$": None, ",50": None, "abc": None, "+$4": 4.0,
    }
    rows = spark.createDataFrame([(n,) for n in numbers], "c string")
    assert {r[0]: r[1] for r in rows.select("c", repaired_number(F.col("c"))).collect()} == numbers
    days = {
        "2025-03-01": date(2025, 3, 1), "31/12/2024": date(2024, 12, 31), "12/31/2024": None, "2025-02-30": None,
        "2025-03-01T23:59": date(2025, 3, 1), "2025-03-01 08:00:59": date(2025, 3, 1), "2025-03-01 24:00": None, "2025-03-01  08:00": None,
    }
    rows = spark.createDataFrame([(d,) for d in days], "c string")
    assert {r[0]: r[1] for r in rows.select("c", repaired_day(F.col("c"))).collect()} == days


def test_every_unread_cell_is_listed_with_its_raw_text(spark):
    lines = spark.createDataFrame(
        [(1, 1, "2", " 3,5 ", "n/a", "x"), (1, 2, "2", "3.5", "2025-01-01", None)],
        "file_id long, line_no long, quantity string, price string, sale_date string, line_total string",
    )
    found = {(r["line_no"], r["column"], r["raw"], r["repaired"]) for r in unread_cells(lines).collect()}
    assert found == {(1, "price", " 3,5 ", "3.5"), (1, "line_total", "x", None)}


def test_months_of_sales_are_found_from_their_days_alone(spark, small_dir, capsys):
    month_close_restatement(spark, small_dir).explain()
    assert "ReadSchema: struct<sale_date:string>" in capsys.readouterr().out
