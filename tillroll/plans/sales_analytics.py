"""Analytics over the cleaned sales table alone (no lookups joined).

Products are compared as exact text. Revenue is the carried line total when present, else
price × quantity; money is added exactly (decimal) so results do not depend on partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum, revenue
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import running_totals
from tillroll.plans import sqltext
from tillroll.plans.cleaned import cleaned_products, load_clean_sales
from tillroll.sources.tables import PRODUCTS, read_table

SALE_COLUMNS = ("order_id", "product_id", "quantity", "price", "sale_date", "line_total")
# Calendar span the daily calendar covers, inclusive.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)


def _revenue():
    return revenue("line_total", "price", "quantity")


def with_line_total(sales: DataFrame) -> DataFrame:
    return sales.withColumn("total", _revenue())


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned sale with its line total: carried total, else price × quantity."""
    return with_line_total(load_clean_sales(spark, tables_dir))


def sale_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned sale with the month and year of its sale day."""
    sales = load_clean_sales(spark, tables_dir)
    return sales.withColumn("month", F.month("sale_date")).withColumn("year", F.year("sale_date"))


def line_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose carried total differs from price × quantity by more than half a cent."""
    sales = load_clean_sales(spark, tables_dir)
    checked = sales.where(
        F.col("line_total").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    )
    expected = F.col("price") * F.col("quantity")
    return (
        checked.withColumn("expected", expected)
        .withColumn("diff", F.col("line_total") - F.col("expected"))
        .where(F.abs(F.col("diff")) > 0.005)
    )


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order references carried by two or more different cleaned sales."""
    sales = load_clean_sales(spark, tables_dir).where(F.col("order_id").isNotNull())
    return (
        sales.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("product_id").alias("products"))
        .where(F.col("versions") >= 2)
    )


def product_medians(sales: DataFrame) -> DataFrame:
    """Exact median of non-null prices per product (mean of the two middle values when even).

    Prices are first counted per (product, price), so even a product on a third of all lines
    reduces to its few distinct prices before the ordered window runs.
    """
    counted = (
        sales.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_price = Window.partitionBy("product_id").orderBy("price")
    whole = Window.partitionBy("product_id")
    ranked = counted.select(
        "product_id", "price",
        F.sum("_n").over(by_price.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_n").over(whole).alias("_total"),
    )
    low = F.floor((F.col("_total") + 1) / 2)
    high = F.floor(F.col("_total") / 2) + 1
    return ranked.groupBy("product_id").agg(
        (
            (F.min(F.when(F.col("_upto") >= low, F.col("price")))
             + F.min(F.when(F.col("_upto") >= high, F.col("price")))) / 2
        ).alias("median_price")
    )


def price_outliers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced above ten times their product's median price."""
    sales = load_clean_sales(spark, tables_dir)
    medians = product_medians(sales)
    priced = sales.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    joined = lookup_join(priced, medians, "product_id", match_nulls=False)
    return joined.where(F.col("price") > 10 * F.col("median_price"))


def product_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per non-null product id."""
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(exact_sum(_revenue()).alias("_rev"))
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The top products by revenue, ties at the boundary kept.

    The rank filter lets Spark keep only the best rows of every partition before the single
    ordered exchange, so one task never sees more than top × partitions rows.
    """
    revenues = product_revenue(load_clean_sales(spark, tables_dir))
    ranked = revenues.withColumn("rank", F.rank().over(Window.orderBy(F.col("_rev").desc())))
    return ranked.where(F.col("rank") <= top).select(
        "product_id", F.col("_rev").cast("double").alias("revenue"), F.col("rank").cast("int")
    )


def pareto_products(spark: SparkSession, tables_dir: str, share: float = 0.8) -> DataFrame:
    """The fewest top products that together make at least ``share`` of all revenue."""
    revenues = product_revenue(load_clean_sales(spark, tables_dir))
    total = revenues.agg(F.sum("_rev")).first()[0]
    ordered = running_totals(
        revenues, [F.col("_rev").desc(), F.col("product_id").asc()], "_rev", "position", "_run"
    )
    if total is None or total == 0:
        cum_share = F.lit(None).cast("double")
        before = F.lit(None).cast("double")
    else:
        cum_share = F.col("_run").cast("double") / F.lit(float(total))
        before = (F.col("_run") - F.col("_rev")).cast("double") / F.lit(float(total))
    kept = ordered.where(before < share) if total else ordered.where(F.lit(False))
    return kept.select(
        "product_id", F.col("_rev").cast("double").alias("revenue"), "position",
        cum_share.alias("cum_share"),
    )


def new_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products had their first sale in each calendar month."""
    sales = load_clean_sales(spark, tables_dir).where(
        F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    firsts = sales.groupBy("product_id").agg(F.min("sale_date").alias("_first"))
    return firsts.groupBy(
        F.year("_first").alias("year"), F.month("_first").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_products"))


def daily_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def daily_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and units per calendar day of the span, empty days at zero."""
    sales = load_clean_sales(spark, tables_dir).where(
        F.col("sale_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    )
    per_day = sales.groupBy(F.col("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(_revenue()).alias("revenue"),
        exact_sum(F.col("quantity")).alias("units"),
    )
    days = daily_calendar(spark, CALENDAR_START, CALENDAR_END)
    return days.join(F.broadcast(per_day), "day", "left").select(
        "day",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
    )


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all cleaned sales, with their row counts.

    Counts are exact: a per-product count is a map-side-combined aggregation whose output is
    bounded by the catalog, so no sketch is needed to stay within the error bound.
    """
    sales = load_clean_sales(spark, tables_dir)
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("product_id").isNotNull() & (F.col("rows") > share * total))


def dormant_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products that no cleaned sale names, ids compared as exact text."""
    products = cleaned_products(read_table(spark, tables_dir, PRODUCTS)).where(
        F.col("product_id").isNotNull()
    ).select("product_id").distinct()
    sold = load_clean_sales(spark, tables_dir).select("product_id").where(
        F.col("product_id").isNotNull()
    ).distinct()
    return products.join(sold, "product_id", "left_anti")


_C = f"WITH {sqltext.CLEAN_SALES.strip()}"
_REV = sqltext.revenue()

LINE_TOTALS_SQL = f"{_C} SELECT *, {_REV} AS total FROM clean_sales"
SALE_CALENDAR_PARTS_SQL = f"""{_C} SELECT *, CAST(month(sale_date) AS INTEGER) AS month,
  CAST(year(sale_date) AS INTEGER) AS year FROM clean_sales"""
LINE_TOTAL_RECONCILIATION_SQL = f"""{_C} SELECT *, price * quantity AS expected, line_total - price * quantity AS diff
FROM clean_sales WHERE line_total IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND abs(line_total - price * quantity) > 0.005"""
ORDER_ID_CONFLICTS_SQL = f"""{_C} SELECT order_id, count(*) AS versions, count(DISTINCT product_id) AS products
FROM clean_sales WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""
PRICE_OUTLIERS_PER_PRODUCT_SQL = f"""{_C}, medians AS (
  SELECT product_id, median(price) AS median_price FROM clean_sales
  WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id)
SELECT s.*, m.median_price FROM clean_sales s JOIN medians m ON s.product_id = m.product_id
WHERE s.price IS NOT NULL AND s.price > 10 * m.median_price"""
_PRODUCT_REVENUE = f"""product_revenue AS (
  SELECT product_id, COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
  FROM clean_sales WHERE product_id IS NOT NULL GROUP BY product_id)"""
TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_C}, {_PRODUCT_REVENUE},
ranked AS (SELECT product_id, CAST(rev AS DOUBLE) AS revenue,
           CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS rank FROM product_revenue)
SELECT * FROM ranked WHERE rank <= 100"""
PARETO_PRODUCTS_SQL = f"""{_C}, {_PRODUCT_REVENUE},
ordered AS (
  SELECT product_id, rev,
    CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS position,
    SUM(rev) OVER (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
    SUM(rev) OVER () AS total
  FROM product_revenue)
SELECT product_id, CAST(rev AS DOUBLE) AS revenue, position, CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM ordered WHERE CAST(run - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8"""
NEW_PRODUCTS_BY_MONTH_SQL = f"""{_C}, firsts AS (
  SELECT product_id, min(sale_date) AS first FROM clean_sales
  WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY product_id)
SELECT CAST(year(first) AS INTEGER) AS year, CAST(month(first) AS INTEGER) AS month, count(*) AS new_products
FROM firsts GROUP BY ALL"""
DAILY_SALES_CALENDAR_SQL = f"""{_C}, per_day AS (
  SELECT sale_date AS day, count(*) AS lines, {sqltext.money_sum(_REV)} AS revenue,
         {sqltext.money_sum('quantity')} AS units
  FROM clean_sales WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' GROUP BY sale_date),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT days.day, COALESCE(lines, 0) AS lines, COALESCE(revenue, 0.0) AS revenue, COALESCE(units, 0.0) AS units
FROM days LEFT JOIN per_day USING (day)"""
DORMANT_CATALOG_PRODUCTS_SQL = f"""{_C},{sqltext.CLEAN_LOOKUPS}
SELECT DISTINCT product_id FROM clean_products WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM clean_sales WHERE product_id IS NOT NULL)"""
APPROX_HEAVY_HITTER_PRODUCTS_SQL = f"""{_C}
SELECT product_id, count(*) AS rows FROM clean_sales WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM clean_sales)"""
