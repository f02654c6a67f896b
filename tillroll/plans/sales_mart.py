"""The one sales table to report from, stored and replaced as a whole, and what closed months owe to later changes.

The table holds the sales of all current uploads, CSV and workbooks, with corrections applied. Unlike the enriched
chain, where a repeated lookup key multiplies sales, every sale here has exactly one product, seller and region:
of several listings the one uploaded last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import clean_cell, exact_sum, revenue, to_day
from tillroll.operators.cleaning import nullify_cells, type_cells
from tillroll.operators.joins import JoinStep, enrich, lookup_join
from tillroll.plans import sqltext
from tillroll.plans.cleaned import PRODUCT_COLUMNS, REGION_COLUMNS, SALES_DAYS, SALES_NUMBERS, SELLER_COLUMNS, cleaned_sales
from tillroll.plans.corrections import (
    CONSOLIDATED_SALES_UPSERT_SQL,
    SALE_COLUMNS,
    apply_corrections,
    cleaned_amendments,
    consolidated_sales_upsert,
    effective_corrections,
    latest_upload_lines,
    stored,
)
from tillroll.session import saved
from tillroll.sources.tables import AMENDMENTS, MANIFEST, PRODUCTS, REGIONS, SALES, SELLERS, SHEET_CELLS, read_table
from tillroll.sources.workbook import WORKBOOK_ROWS_CTE, rows_from_cells

# Day of the following month at whose start a month's books close.
CLOSING_DAY = 6


def latest_listing(rows: DataFrame, manifest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each key, the first of ``columns``: the one whose file was uploaded last.

    Files that the manifest doesn't know come last; ties go to the larger file_id, then to the least cells.
    """
    cleaned = nullify_cells(rows.select(*columns, "file_id"), columns)
    dated = lookup_join(cleaned, manifest.select("file_id", "uploaded_at"), "file_id", match_nulls=False)
    order = [F.desc_nulls_last("uploaded_at"), F.desc_nulls_last("file_id"), *(F.asc_nulls_last(c) for c in columns[1:])]
    ranked = dated.where(F.col(columns[0]).isNotNull()).withColumn("_rank", F.row_number().over(Window.partitionBy(columns[0]).orderBy(*order)))
    return ranked.where("_rank = 1").select(*columns)


def current_sales(lines: DataFrame, cells: DataFrame, manifest: DataFrame, amendments: DataFrame) -> DataFrame:
    """Distinct sales of the uploads that no later upload of the same path replaces, corrections applied."""
    from_csv = cleaned_sales(latest_upload_lines(lines, manifest))
    from_books = rows_from_cells(latest_upload_lines(cells, manifest)).withColumn("line_total", F.lit(None).cast("double"))
    sales = from_csv.unionByName(from_books.select(*SALE_COLUMNS))
    return apply_corrections(sales, effective_corrections(cleaned_amendments(amendments)))


def sales_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales table anew if an input has changed, switch to it, and return it."""
    names = (MANIFEST, SALES, SHEET_CELLS, AMENDMENTS, PRODUCTS, SELLERS, REGIONS)
    return stored(spark, tables_dir, "sales_mart", names, lambda: _mart(*(read_table(spark, tables_dir, n, spread=n == SALES) for n in names)))


def _mart(manifest: DataFrame, sales: DataFrame, cells: DataFrame, amendments: DataFrame, *lookups: DataFrame) -> DataFrame:
    columns = (PRODUCT_COLUMNS, SELLER_COLUMNS, REGION_COLUMNS)
    single = [saved(latest_listing(rows, manifest, c), "latest-listings") for rows, c in zip(lookups, columns)]
    steps = [JoinStep(c[0], c[0]) for c in columns]
    mart = enrich([current_sales(sales, cells, manifest, amendments), *single], steps, match_nulls=False)
    return mart.select(*SALE_COLUMNS, "product_name", "category", "seller_id", "seller_name", "region", "manager")


def _closing(day: Column) -> Column:
    """When the books of a day's month closed."""
    return F.date_add(F.add_months(F.trunc(day, "month"), 1), CLOSING_DAY - 1).cast("timestamp_ntz")


def closed_sales(lines: DataFrame, amendments: DataFrame) -> DataFrame:
    """Sales as they stood when the books of their month closed: landed by then, with corrections made by then.

    Every month has its own instant, so corrections are reduced once for each order and closing.
    """
    typed = type_cells(nullify_cells(lines.select(*SALE_COLUMNS, "ingested_at"), SALE_COLUMNS), SALES_NUMBERS, SALES_DAYS)
    landed = typed.where(F.col("sale_date").isNotNull()).groupBy(*SALE_COLUMNS).agg(F.min("ingested_at").alias("_landed"))
    known = saved(landed.withColumn("_closed", _closing(F.col("sale_date"))).where("_landed <= _closed"), "closed-sales")
    closings = known.where("order_id IS NOT NULL").select("order_id", "_closed").distinct()
    made = amendments.join(closings, "order_id").where("changed_at <= _closed")
    corrections = effective_corrections(made, "_closed").withColumn("_key", _order_at_closing()).drop("order_id", "_closed")
    # Orders are corrected by their key at the closing, and get their own id back.
    keyed = known.withColumn("_order", F.col("order_id")).withColumn("order_id", _order_at_closing())
    joined = lookup_join(keyed, corrections, "order_id", "_key", match_nulls=False)
    kept = joined.where(~F.coalesce("_deleted", F.lit(False)))
    return kept.select(
        F.col("_order").alias("order_id"), "product_id", F.coalesce("_quantity", "quantity").alias("quantity"),
        F.coalesce("_price", "price").alias("price"), "sale_date", "line_total",
    ).dropDuplicates()


def _order_at_closing() -> Column:
    return F.concat(F.date_format("_closed", "yyyy-MM-dd "), "order_id")


def _by_month(sales: DataFrame, name: str) -> DataFrame:
    total = exact_sum(revenue("line_total", "price", "quantity")).alias(name)
    return sales.where(F.col("sale_date").isNotNull()).groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(total)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, revenue as known when its books closed, revenue known now, and the difference."""
    lines = read_table(spark, tables_dir, SALES, spread=True)
    closed = _by_month(closed_sales(lines, cleaned_amendments(read_table(spark, tables_dir, AMENDMENTS))), "closed_revenue")
    final = _by_month(consolidated_sales_upsert(spark, tables_dir), "final_revenue")
    # A dated line is never blank, so the days alone say which months there are.
    days = lines.select(to_day(clean_cell("sale_date")).alias("sale_date")).where("sale_date IS NOT NULL")
    months = days.select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).distinct()
    both = months.join(closed, ["year", "month"], "left").join(final, ["year", "month"], "left").na.fill(0.0)
    return both.withColumn("restated", F.col("final_revenue") - F.col("closed_revenue"))


def _listing_sql(name: str, columns: Sequence[str]) -> str:
    cells = ", ".join(f"{sqltext.clean(c)} AS {c}" for c in columns)
    order = ", ".join(f"{c} NULLS LAST" for c in columns[1:])
    return f"""(SELECT * FROM (SELECT {cells}, t.file_id, uploaded_at FROM {name} t LEFT JOIN source_files f ON t.file_id = f.file_id)
  WHERE {columns[0]} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {columns[0]} ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, {order}) = 1)"""


_CURRENT = """superseded AS (
  SELECT file_id FROM source_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) > 1),
kept_lines AS (SELECT * FROM sale_txn WHERE file_id NOT IN (SELECT file_id FROM superseded)),
kept_cells AS (SELECT * FROM sheet_cells WHERE file_id NOT IN (SELECT file_id FROM superseded)),
"""

SALES_MART_BUILD_SQL = (
    "WITH " + _CURRENT + WORKBOOK_ROWS_CTE.replace("FROM sheet_cells", "FROM kept_cells") + ","
    + CONSOLIDATED_SALES_UPSERT_SQL.removeprefix("WITH ").replace("FROM sale_txn", "FROM kept_lines").replace(
        "FROM clean_sales s",
        "FROM (SELECT * FROM clean_sales UNION ALL SELECT order_id, product_id, quantity, price, sale_date, NULL FROM wb_rows) s",
    ).replace("SELECT DISTINCT s.order_id", ", sales AS (SELECT DISTINCT s.order_id")
    + f""")
SELECT s.*, p.product_name, p.category, p.seller_id, d.seller_name, d.region, r.manager FROM sales s
LEFT JOIN {_listing_sql(PRODUCTS, PRODUCT_COLUMNS)} p ON s.product_id = p.product_id
LEFT JOIN {_listing_sql(SELLERS, SELLER_COLUMNS)} d ON p.seller_id = d.seller_id
LEFT JOIN {_listing_sql(REGIONS, REGION_COLUMNS)} r ON d.region = r.region"""
)

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH final AS ({CONSOLIDATED_SALES_UPSERT_SQL}), {sqltext.CLEAN_SALES.strip()},
landed AS (
  SELECT order_id, product_id, quantity, price, sale_date, line_total, min(ingested_at) AS landed,
    CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL {CLOSING_DAY - 1} DAY AS TIMESTAMP) AS closed
  FROM sales_typed WHERE sale_date IS NOT NULL GROUP BY ALL),
amend AS (
  SELECT amend_id, {sqltext.clean('order_id')} AS order_id, lower({sqltext.strip('op')}) AS op,
    {sqltext.number(sqltext.clean('quantity'))} AS quantity, {sqltext.number(sqltext.clean('price'))} AS price, changed_at
  FROM txn_amendments),
eff AS (
  SELECT a.order_id, c.closed, bool_or(op = 'delete') AS deleted,
    arg_max(quantity, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND quantity IS NOT NULL) AS q,
    arg_max(price, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND price IS NOT NULL) AS p
  FROM amend a JOIN (SELECT DISTINCT order_id, closed FROM landed WHERE landed <= closed) c ON a.order_id = c.order_id AND a.changed_at <= c.closed
  WHERE op IN ('upsert', 'delete') GROUP BY ALL),
known AS (
  SELECT DISTINCT l.order_id, product_id, COALESCE(q, quantity) AS quantity, COALESCE(p, price) AS price, sale_date, line_total
  FROM landed l LEFT JOIN eff e ON l.order_id = e.order_id AND l.closed = e.closed
  WHERE landed <= l.closed AND NOT COALESCE(deleted, FALSE)),
months AS (SELECT DISTINCT year(sale_date) AS year, month(sale_date) AS month FROM clean_sales WHERE sale_date IS NOT NULL),
c AS (SELECT year(sale_date) AS year, month(sale_date) AS month, {sqltext.money_sum(sqltext.revenue())} AS v FROM known GROUP BY ALL),
f AS (SELECT year(sale_date) AS year, month(sale_date) AS month, {sqltext.money_sum(sqltext.revenue())} AS v FROM final GROUP BY ALL)
SELECT CAST(m.year AS INTEGER), CAST(m.month AS INTEGER), COALESCE(c.v, 0), COALESCE(f.v, 0), COALESCE(f.v, 0) - COALESCE(c.v, 0)
FROM months m LEFT JOIN c USING (year, month) LEFT JOIN f USING (year, month)"""
