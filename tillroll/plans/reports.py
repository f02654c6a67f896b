"""The three sales reports and their variants.

* Monthly report: per category and calendar month (years merged unless asked otherwise), sum,
  count and max of the measure, in month, sum, category order.
* Seller pivot: seller × category sums with zero-filled cells and ``All`` margins; long form for
  querying, wide form for the written report.
* Seller detail: per seller and category, sum, count and max, seller descending then sum
  descending.

The measure is the unit price by default, as the report has always summed it; ``measure="revenue"``
sums line revenue (carried total, else price × quantity) instead. Rows whose group keys are null
are left out of each report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import DAY_FORMAT, exact_sum, revenue, to_day
from tillroll.operators.aggregates import combined_stats, pivot_cells, report_stats, widen_pivot
from tillroll.operators.cleaning import quoted
from tillroll.operators.joins import JoinStep, discover_keys, enrich
from tillroll.operators.ordering import number_rows
from tillroll.plans import sqltext
from tillroll.plans.cleaned import load_clean_sources
from tillroll.session import saved


@dataclass(frozen=True)
class Roles:
    """Which columns of the enriched table play which part in the reports."""

    category: str = "category"
    seller: str = "seller_name"
    price: str = "price"
    quantity: str = "quantity"
    total: str | None = "line_total"
    date: str | None = "sale_date"
    date_format: str = DAY_FORMAT  # of a date column that holds text

    def columns(self) -> list[str]:
        return [c for c in (self.category, self.seller, self.price, self.quantity, self.total, self.date) if c]

    def check(self, df: DataFrame) -> None:
        missing = [c for c in self.columns() if c not in df.columns]
        if missing:
            raise ValueError(f"report columns missing from the data: {missing}")


def measure_column(roles: Roles, measure: str = "price") -> Column:
    if measure == "price":
        return F.col(roles.price)
    if measure == "revenue":
        total = F.col(roles.total) if roles.total else F.lit(None).cast("double")
        return revenue(total, F.col(roles.price), F.col(roles.quantity))
    raise ValueError(f"unknown measure {measure!r}: use 'price' or 'revenue'")


def _day(df: DataFrame, roles: Roles) -> Column:
    kind = df.schema[roles.date].dataType.simpleString()
    if kind == "date":
        return F.col(roles.date)
    if kind.startswith("timestamp"):
        return F.to_date(F.col(roles.date))
    return to_day(F.col(roles.date), roles.date_format)


def has_month(df: DataFrame, roles: Roles) -> bool:
    return roles.date is not None or "Month" in df.columns


def report_cells(df: DataFrame, roles: Roles, measure: str = "price") -> DataFrame:
    """Sum, count and max per seller, category, year and month: all that the three reports need.

    Columns are _s, _c, year, month, sum, count and max. Null keys are groups here, since each report
    leaves out other ones. Without a date role, an existing ``Month`` column gives the month.
    """
    year = month = F.lit(None).cast("int")
    if roles.date is not None:
        day = _day(df, roles)
        year, month = F.year(day), F.month(day)
    elif "Month" in df.columns:
        month = F.col("Month").cast("int")
    base = df.select(
        F.col(roles.seller).alias("_s"), F.col(roles.category).alias("_c"),
        year.alias("year"), month.alias("month"), measure_column(roles, measure).alias("_v"),
    )
    return base.groupBy("_s", "_c", "year", "month").agg(*report_stats(F.col("_v")))


def chain_cells(tables: Sequence[DataFrame], steps: Sequence[JoinStep], roles: Roles, measure: str = "price") -> DataFrame:
    """:func:`report_cells` of a chain of tables that is still to be joined.

    Where amounts and days are columns of the first table, its rows are summed per join key and month before they are
    joined. Many rows that share a key with many lookup rows, as those without a key do, are then not multiplied one by one.
    """
    first, *lookups = tables
    amounts = (roles.price,) if measure == "price" else (roles.price, roles.quantity, roles.total)
    own = {c for c in (*amounts, roles.date) if c}
    right = [c for table, step in zip(lookups, steps) for c in table.columns if c != step.right_key]
    if not lookups or roles.date is None or not own <= set(first.columns) or set(first.columns) & set(right):
        return report_cells(enrich(tables, steps), roles, measure)
    keys = [c for c in first.columns if c in {roles.seller, roles.category, *(s.left_key for s in steps)}]
    day = _day(first, roles)
    sums = first.groupBy(*map(quoted, keys), F.year(day).alias("_year"), F.month(day).alias("_month")).agg(
        *(c.alias(f"_{n}") for c, n in zip(report_stats(measure_column(roles, measure)), ("sum", "count", "max")))
    )
    merged = enrich([sums, *lookups], steps)
    return merged.groupBy(
        quoted(roles.seller).alias("_s"), quoted(roles.category).alias("_c"), F.col("_year").alias("year"), F.col("_month").alias("month")
    ).agg(exact_sum("_sum").alias("sum"), F.sum("_count").alias("count"), F.max("_max").alias("max"))


def monthly_from_cells(cells: DataFrame, roles: Roles, by_year: bool = False) -> DataFrame:
    keys = ["year", "month"] if by_year else ["month"]
    stats = combined_stats(cells, ["_c", *keys])
    numbered = number_rows(stats, [*map(F.col, keys), F.col("sum"), F.col("_c")])
    return numbered.select(F.col("_c").alias(roles.category), *keys, "sum", "count", "max", "row_num")


def detail_from_cells(cells: DataFrame, roles: Roles) -> DataFrame:
    stats = combined_stats(cells, ["_s", "_c"])
    numbered = number_rows(stats, [F.col("_s").desc(), F.col("sum").desc(), F.col("_c").asc()])
    return numbered.select(
        F.col("_s").alias(roles.seller), F.col("_c").alias(roles.category),
        "sum", "count", "max", "row_num",
    )


def pivot_from_cells(cells: DataFrame, roles: Roles, label: str = "All") -> tuple[DataFrame, list[str]]:
    long_form, values = pivot_cells(cells, "_s", "_c", F.col("sum"), label)
    return long_form.select(
        F.col("_s").alias(roles.seller), F.col("_c").alias(roles.category), "total"
    ), values


def monthly_report(df: DataFrame, roles: Roles, measure: str = "price", by_year: bool = False) -> DataFrame:
    """(category, [year], month, sum, count, max, row_num) in report order.

    Without a date role, an existing ``Month`` column is used; by-year grouping needs the date.
    """
    if not has_month(df, roles) or (by_year and roles.date is None):
        raise ValueError("the monthly report needs a date column or a Month column")
    return monthly_from_cells(report_cells(df, roles, measure), roles, by_year)


def seller_detail(df: DataFrame, roles: Roles, measure: str = "price") -> DataFrame:
    """(seller, category, sum, count, max, row_num): seller descending, sum descending, category."""
    return detail_from_cells(report_cells(df, roles, measure), roles)


def seller_pivot(
    df: DataFrame, roles: Roles, measure: str = "price", label: str = "All"
) -> tuple[DataFrame, list[str]]:
    """Long-form seller × category pivot with margins, and the sorted category values."""
    return pivot_from_cells(saved(report_cells(df, roles, measure), "report-cells"), roles, label)


def seller_pivot_wide(long_form: DataFrame, roles: Roles, values: list[str], label: str = "All") -> DataFrame:
    return widen_pivot(long_form, roles.seller, roles.category, values, label)


DEFAULT_ROLES = Roles()


def _sales_cells(spark: SparkSession, tables_dir: str, measure: str = "price") -> DataFrame:
    sources = load_clean_sources(spark, tables_dir)
    steps = discover_keys([(name, df.columns) for name, df in sources])
    return chain_cells([df for _, df in sources], steps, DEFAULT_ROLES, measure)


def monthly_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price sum, count and max per category and calendar month, years merged."""
    return monthly_from_cells(_sales_cells(spark, tables_dir), DEFAULT_ROLES)


def monthly_category_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report with years kept apart."""
    return monthly_from_cells(_sales_cells(spark, tables_dir), DEFAULT_ROLES, by_year=True)


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report measured on line revenue."""
    return monthly_from_cells(_sales_cells(spark, tables_dir, "revenue"), DEFAULT_ROLES)


def seller_category_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price sum, count and max per seller and category, in report order."""
    return detail_from_cells(_sales_cells(spark, tables_dir), DEFAULT_ROLES)


def seller_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller × category unit-price sums with All margins, one row per pivot cell."""
    return pivot_from_cells(saved(_sales_cells(spark, tables_dir), "report-cells"), DEFAULT_ROLES)[0]


def seller_category_pivot_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller × category pivot measured on line revenue."""
    return pivot_from_cells(saved(_sales_cells(spark, tables_dir, "revenue"), "report-cells"), DEFAULT_ROLES)[0]


def _monthly_sql(measure: str, by_year: bool) -> str:
    year = "CAST(year(sale_date) AS INTEGER) AS year, " if by_year else ""
    year_key = "year, " if by_year else ""
    return f"""WITH {sqltext.ENRICHED.strip()},
base AS (SELECT category, {year}CAST(month(sale_date) AS INTEGER) AS month, {measure} AS v
         FROM enriched WHERE category IS NOT NULL AND sale_date IS NOT NULL),
stats AS (SELECT category, {year_key}month, {sqltext.money_sum('v')} AS sum, count(v) AS count, max(v) AS max
          FROM base GROUP BY ALL)
SELECT category, {year_key}month, sum, count, max,
       CAST(row_number() OVER (ORDER BY {year_key}month, sum, category) AS INTEGER) AS row_num
FROM stats"""


MONTHLY_CATEGORY_REPORT_SQL = _monthly_sql("price", False)
MONTHLY_CATEGORY_REPORT_BY_YEAR_SQL = _monthly_sql("price", True)
MONTHLY_CATEGORY_REVENUE_SQL = _monthly_sql(sqltext.revenue(), False)

SELLER_CATEGORY_DETAIL_SQL = f"""WITH {sqltext.ENRICHED.strip()},
stats AS (SELECT seller_name, category, {sqltext.money_sum('price')} AS sum, count(price) AS count, max(price) AS max
          FROM enriched WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY seller_name DESC, sum DESC, category) AS INTEGER) AS row_num
FROM stats"""


def _pivot_sql(measure: str) -> str:
    return f"""WITH {sqltext.ENRICHED.strip()},
kept AS (SELECT seller_name, category, {measure} AS v FROM enriched
         WHERE seller_name IS NOT NULL AND category IS NOT NULL),
sellers AS (SELECT DISTINCT seller_name FROM kept),
categories AS (SELECT DISTINCT category FROM kept),
cells AS (SELECT seller_name, category, SUM(CAST(v AS DECIMAL(38,6))) AS s FROM kept GROUP BY ALL)
SELECT a.seller_name, b.category, CAST(COALESCE(c.s, 0) AS DOUBLE) AS total
FROM sellers a CROSS JOIN categories b
LEFT JOIN cells c ON c.seller_name = a.seller_name AND c.category = b.category
UNION ALL SELECT seller_name, 'All', {sqltext.money_sum('v')} FROM kept GROUP BY seller_name
UNION ALL SELECT 'All', category, {sqltext.money_sum('v')} FROM kept GROUP BY category
UNION ALL SELECT 'All', 'All', {sqltext.money_sum('v')} FROM kept HAVING count(*) > 0"""


SELLER_CATEGORY_PIVOT_SQL = _pivot_sql("price")
SELLER_CATEGORY_PIVOT_REVENUE_SQL = _pivot_sql(sqltext.revenue())
