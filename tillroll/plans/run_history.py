"""The consolidated sales as they stood at the start of every month, all runs in one table.

A run at some instant would know only the uploads and corrections made before it. Building its table anew for each
run would read all sales as often as there are runs. Here every upload and every state of an order's corrections
carries the set of runs that it holds for, as the bits of one number. Sales are then consolidated once, and each
distinct sale is stored once with the runs whose tables hold it. The table of a run is a filter on that number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum, revenue
from tillroll.operators.cleaning import any_filled, nullify_cells, type_cells
from tillroll.operators.joins import lookup_join
from tillroll.plans import sqltext
from tillroll.plans.cleaned import SALES_DAYS, SALES_NUMBERS
from tillroll.plans.corrections import SALE_COLUMNS, cleaned_amendments, effective_corrections, stored
from tillroll.sources.tables import AMENDMENTS, MANIFEST, SALES, SHEET_CELLS, read_table
from tillroll.sources.workbook import WORKBOOK_ROWS_CTE, rows_from_cells

# Runs take place at midnight on the first of every month, from 2023-02 to 2027-02.
RUN_DATES = tuple(date(2023 + month // 12, month % 12 + 1, 1) for month in range(1, 50))
# A set of runs has to fit into a positive bigint, with one bit to spare.
MOST_RUNS = 62


def _first_run(moment: str, runs: Sequence[date]) -> Column:
    """Number of the first run after a moment, counted from 0; the number of runs if there is none."""
    instants = F.array(*(F.lit(run.isoformat()).cast("timestamp_ntz") for run in runs))
    return F.size(F.filter(instants, lambda instant: instant <= F.col(moment)))


def _run_set(first: str, end: str) -> Column:
    """The runs from ``first`` up to, but without, ``end``."""
    return F.expr(f"shiftleft(1L, {end}) - shiftleft(1L, {first})")


def upload_runs(manifest: DataFrame, runs: Sequence[date]) -> DataFrame:
    """(file_id, _known): the runs for which a file is the latest upload of its path."""
    by_time = Window.partitionBy("path").orderBy("uploaded_at", "file_id")
    known = manifest.select("file_id", "path", "uploaded_at").withColumn("_first", _first_run("uploaded_at", runs))
    until = F.coalesce(F.lead("_first").over(by_time), F.lit(len(runs)))
    return known.withColumn("_end", until).select("file_id", _run_set("_first", "_end").alias("_known"))


def correction_runs(amendments: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Every state of each corrected order, with the runs that see it (_state); the first state is uncorrected."""
    made = amendments.withColumn("_first", _first_run("changed_at", runs)).where(F.col("_first") < len(runs))
    steps = effective_corrections(made, "_first")
    before = steps.select("order_id").distinct().select(
        "order_id", F.lit(-1).alias("_first"), F.lit(False).alias("_deleted"),
        *(F.lit(None).cast("double").alias(c) for c in ("_quantity", "_price")),
    )
    by_run = Window.partitionBy("order_id").orderBy("_first")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = steps.unionByName(before).select(
        "order_id", F.greatest("_first", F.lit(0)).alias("_from"),
        F.coalesce(F.lead("_first").over(by_run), F.lit(len(runs))).alias("_end"),
        F.max("_deleted").over(so_far).alias("_deleted"),
        *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("_quantity", "_price")),
    )
    return states.select("order_id", "_deleted", "_quantity", "_price", _run_set("_from", "_end").alias("_state"))


def sales_of_all_runs(
    lines: DataFrame, cells: DataFrame, manifest: DataFrame, amendments: DataFrame, runs: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Each distinct sale that any run's table holds, with ``runs``: bit i is set if run i holds it.

    Uploads that the manifest doesn't list are known to every run.
    """
    if not 0 < len(runs) <= MOST_RUNS or sorted(set(runs)) != list(runs):
        raise ValueError(f"runs must be 1 to {MOST_RUNS} different dates in ascending order")
    every = F.lit((1 << len(runs)) - 1)
    from_csv = type_cells(nullify_cells(lines.select("file_id", *SALE_COLUMNS), SALE_COLUMNS), SALES_NUMBERS, SALES_DAYS)
    from_books = rows_from_cells(cells).withColumn("line_total", F.lit(None).cast("double"))
    landed = from_csv.unionByName(from_books.select("file_id", *SALE_COLUMNS))
    dated = lookup_join(landed, upload_runs(manifest, runs), "file_id", match_nulls=False)
    known = F.when(any_filled(SALE_COLUMNS), F.coalesce("_known", every))
    sales = dated.groupBy(*SALE_COLUMNS).agg(F.bit_or(known).alias("_known")).where("_known != 0")

    corrected = lookup_join(sales, correction_runs(amendments, runs), "order_id", match_nulls=False)
    seen = F.col("_known").bitwiseAND(F.coalesce("_state", every))
    kept = corrected.where(~F.coalesce("_deleted", F.lit(False))).select(
        "order_id", "product_id", F.coalesce("_quantity", "quantity").alias("quantity"),
        F.coalesce("_price", "price").alias("price"), "sale_date", "line_total", seen.alias("runs"),
    )
    return kept.groupBy(*SALE_COLUMNS).agg(F.bit_or("runs").alias("runs")).where("runs != 0")


def sales_of_run(history: DataFrame, run: date, runs: Sequence[date] = RUN_DATES) -> DataFrame:
    """The sales table of one run."""
    if run not in runs:
        raise ValueError(f"there was no run on {run}")
    return history.where(F.col("runs").bitwiseAND(F.lit(1 << list(runs).index(run))) != 0).drop("runs")


def changes_by_run(history: DataFrame, runs: Sequence[date] = RUN_DATES) -> DataFrame:
    """Per run, how many sales its table holds, how many came and went since the run before, and their revenue."""
    value = exact_sum(revenue("line_total", "price", "quantity"))
    # Few sets of runs occur, so that only their totals have to be counted for every run.
    totals = history.groupBy("runs").agg(F.count(F.lit(1)).alias("n"), value.alias("value"))
    each = totals.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(len(runs) - 1))))
    held = each.select(
        "run", "n", "value", F.expr("shiftright(runs, run) & 1 = 1").alias("now"),
        F.expr("shiftright(shiftleft(runs, 1), run) & 1 = 1").alias("before"),
    )
    counted = held.groupBy("run").agg(
        F.sum(F.when(F.col("now"), F.col("n"))).alias("sales"),
        F.sum(F.when(F.col("now") & ~F.col("before"), F.col("n"))).alias("added"),
        F.sum(F.when(F.col("before") & ~F.col("now"), F.col("n"))).alias("removed"),
        F.sum(F.when(F.col("now"), F.col("value"))).alias("revenue"),
    )
    dates = history.sparkSession.createDataFrame(list(enumerate(runs)), "run int, run_date date")
    return dates.join(counted, "run", "left").na.fill(0).select("run_date", "sales", "added", "removed", "revenue")


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of all runs, made anew only if an input has changed."""
    names = (SALES, SHEET_CELLS, MANIFEST, AMENDMENTS)

    def build() -> DataFrame:
        lines, cells, manifest, amendments = (read_table(spark, tables_dir, n, spread=n == SALES) for n in names)
        return sales_of_all_runs(lines, cells, manifest, cleaned_amendments(amendments))

    return stored(spark, tables_dir, "sales_by_run", names, build)


def sales_table_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's run changed in the consolidated sales table."""
    return changes_by_run(sales_history(spark, tables_dir))


_SALE = ", ".join(SALE_COLUMNS)

SALES_TABLE_RUN_HISTORY_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()}, {WORKBOOK_ROWS_CTE},
runs AS (SELECT range AS t FROM range(TIMESTAMP '{RUN_DATES[0]}', TIMESTAMP '{RUN_DATES[-1]}' + INTERVAL 1 DAY, INTERVAL 1 MONTH)),
current AS (
  SELECT t, file_id FROM runs JOIN source_files ON uploaded_at < t
  QUALIFY row_number() OVER (PARTITION BY t, path ORDER BY uploaded_at DESC, file_id DESC) = 1
  UNION ALL
  SELECT t, file_id FROM runs, (SELECT file_id FROM sale_txn UNION SELECT file_id FROM sheet_cells)
  WHERE file_id NOT IN (SELECT file_id FROM source_files)),
landed AS (
  SELECT DISTINCT file_id, {_SALE} FROM sales_typed WHERE COALESCE(order_id, product_id, CAST(quantity AS VARCHAR),
    CAST(price AS VARCHAR), CAST(sale_date AS VARCHAR), CAST(line_total AS VARCHAR)) IS NOT NULL
  UNION ALL SELECT file_id, order_id, product_id, quantity, price, sale_date, NULL FROM wb_rows),
amend AS (
  SELECT amend_id, {sqltext.clean('order_id')} AS order_id, lower({sqltext.strip('op')}) AS op,
    {sqltext.number(sqltext.clean('quantity'))} AS quantity, {sqltext.number(sqltext.clean('price'))} AS price, changed_at
  FROM txn_amendments),
eff AS (
  SELECT t, order_id, bool_or(op = 'delete') AS deleted,
    arg_max(quantity, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND quantity IS NOT NULL) AS q,
    arg_max(price, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND price IS NOT NULL) AS p
  FROM runs JOIN amend ON changed_at < t WHERE op IN ('upsert', 'delete') AND order_id IS NOT NULL GROUP BY ALL),
tables AS (
  SELECT DISTINCT c.t, l.order_id, product_id, COALESCE(q, quantity) AS quantity, COALESCE(p, price) AS price, sale_date, line_total
  FROM landed l JOIN current c ON l.file_id = c.file_id LEFT JOIN eff e ON e.t = c.t AND e.order_id = l.order_id
  WHERE NOT COALESCE(deleted, FALSE)),
marked AS (SELECT *, lag(t) OVER (PARTITION BY {_SALE} ORDER BY t) AS seen FROM tables),
counted AS (
  SELECT t, count(*) AS sales, count(*) FILTER (WHERE seen IS DISTINCT FROM t - INTERVAL 1 MONTH) AS added,
    {sqltext.money_sum(sqltext.revenue())} AS revenue FROM marked GROUP BY t),
every AS (SELECT t, COALESCE(sales, 0) AS sales, COALESCE(added, 0) AS added, COALESCE(revenue, 0) AS revenue FROM runs LEFT JOIN counted USING (t))
SELECT CAST(t AS DATE) AS run_date, sales, added, lag(sales, 1, 0) OVER (ORDER BY t) + added - sales AS removed, revenue FROM every"""
