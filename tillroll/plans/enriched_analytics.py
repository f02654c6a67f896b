"""Analytics over the enriched sales chain (sales with product, seller and region columns).

Revenue is the carried line total when present, else price × quantity; sums of money are exact.
Each job aggregates first and only then applies windows, so windows run over per-group results
(sellers × days, categories × months) rather than raw lines. Previous-period values come from
range frames over a month or year index, which read the calendar-previous period without a
self-join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum, revenue
from tillroll.plans import sqltext
from tillroll.plans.cleaned import load_clean_sources
from tillroll.plans.enrichment import ENRICHED_COLUMNS, enriched_sales, load_enriched
from tillroll.session import saved

# Months the regional revenue grid covers, inclusive.
GRID_START = date(2023, 1, 1)
GRID_END = date(2026, 12, 1)
# Lower bounds of the unit-price bands; each band is closed below and open above.
PRICE_BANDS = (("0_5", 0), ("5_10", 5), ("10_25", 10), ("25_50", 25), ("50_100", 50),
               ("100_250", 100), ("250_up", 250))


def _rev() -> Column:
    return revenue("line_total", "price", "quantity")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def region_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per region and month of the span; every region × month present."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull()
    )
    per_cell = rows.groupBy(
        "region", F.trunc("sale_date", "month").alias("_month")
    ).agg(exact_sum(_rev()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    regions = per_cell.select("region").distinct()
    grid = regions.select(
        "region",
        F.explode(F.sequence(F.lit(GRID_START), F.lit(GRID_END), F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    return grid.join(per_cell, ["region", "_month"], "left").select(
        "region",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def price_band() -> Column:
    """The unit-price band of a row; null price gives null."""
    p = F.col("price")
    band = F.when(p < 0, F.lit("below_0"))
    for (name, _), (_, upper) in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        band = band.when(p < upper, F.lit(name))
    return F.when(p.isNotNull(), band.otherwise(F.lit(PRICE_BANDS[-1][0])))


def price_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per category and unit-price band."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("price").isNotNull()
    )
    return rows.groupBy("category", price_band().alias("band")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def seller_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: first and last sale day, active days and enriched rows."""
    rows = load_enriched(spark, tables_dir).where(F.col("seller_id").isNotNull())
    return rows.groupBy("seller_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count_distinct("sale_date").alias("active_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def seller_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers grouped by first active month, and how many are active k months later."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("seller_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    active = rows.select("seller_id", F.trunc("sale_date", "month").alias("_month")).distinct()
    first = active.groupBy("seller_id").agg(F.min("_month").alias("cohort"))
    spans = active.join(first, "seller_id").withColumn(
        "months_after", (_month_index(F.col("_month")) - _month_index(F.col("cohort"))).cast("int")
    )
    counts = spans.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_sellers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_after", "active_sellers", "cohort_size"
    )


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: returned lines, units and refunded revenue from negative quantities."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & (F.col("quantity") < 0)
    )
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-exact_sum(F.col("quantity"))).cast("double").alias("returned_units"),
        (-exact_sum(_rev())).cast("double").alias("refund"),
    )


def region_manager_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and manager: enriched rows, revenue and distinct active sellers."""
    rows = load_enriched(spark, tables_dir).where(F.col("region").isNotNull())
    return rows.groupBy("region", "manager").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(_rev()).alias("revenue"),
        F.count_distinct("seller_id").alias("sellers"),
    )


def region_seller_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price sums by region, seller and category with subtotals and a grand total.

    Cells are aggregated first; the rollup then adds up cells, never raw lines.
    """
    rows = load_enriched(spark, tables_dir).where(
        F.col("region").isNotNull() & F.col("seller_name").isNotNull() & F.col("category").isNotNull()
    )
    cells = rows.groupBy("region", "seller_name", "category").agg(
        exact_sum("price").alias("_s"), F.count("price").alias("_n")
    )
    rolled = cells.rollup("region", "seller_name", "category").agg(
        exact_sum("_s").alias("sum"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("count"),
        (F.grouping("region") + F.grouping("seller_name") + F.grouping("category")).cast("int").alias("level"),
    )
    return rolled.select("region", "seller_name", "category", "level", "sum", "count")


def top_sellers_per_category(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The sellers with the most revenue in each category, ties at the boundary kept."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("seller_name").isNotNull()
    )
    per_seller = rows.groupBy("category", "seller_name").agg(exact_sum(_rev()).alias("_rev"))
    ranked = per_seller.withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("_rev").desc()))
    )
    return ranked.where(F.col("rank") <= top).select(
        "category", "seller_name", F.col("_rev").cast("double").alias("revenue"),
        F.col("rank").cast("int"),
    )


def category_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: revenue, the calendar-previous month's revenue, and the change."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("sale_date").isNotNull()
    )
    monthly = rows.groupBy(
        "category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(exact_sum(_rev()).alias("_rev"))
    previous = Window.partitionBy("category").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1)
    with_prev = monthly.withColumn("_prev", F.sum("_rev").over(previous))
    return with_prev.select(
        "category", "year", "month",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        (F.col("_rev") - F.col("_prev")).cast("double").alias("change"),
    )


def category_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and year: revenue, the previous year's revenue, and growth."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("sale_date").isNotNull()
    )
    yearly = rows.groupBy("category", F.year("sale_date").alias("year")).agg(
        exact_sum(_rev()).alias("_rev")
    )
    previous = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("_prev", F.sum("_rev").over(previous))
    return with_prev.select(
        "category", "year",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        F.when(F.col("_prev") != 0, F.col("_rev").cast("double") / F.col("_prev").cast("double") - 1).alias("growth"),
    )


def seller_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and sale day: the day's revenue and the seller's cumulative revenue."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("seller_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    daily = rows.groupBy("seller_id", "sale_date").agg(exact_sum(_rev()).alias("_rev"))
    upto = Window.partitionBy("seller_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "seller_id", "sale_date",
        F.col("_rev").cast("double").alias("day_revenue"),
        F.sum("_rev").over(upto).cast("double").alias("running_revenue"),
    )


def category_share_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and category: revenue and its share of the seller's revenue."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("seller_name").isNotNull() & F.col("category").isNotNull()
    )
    cells = rows.groupBy("seller_name", "category").agg(exact_sum(_rev()).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy("seller_name"))
    return cells.select(
        "seller_name", "category",
        F.col("_rev").cast("double").alias("revenue"),
        _share(F.col("_rev"), total).alias("share"),
    )


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: distinct sellers, the top seller's revenue share and the sum of squared shares."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("seller_id").isNotNull()
    )
    cells = rows.groupBy("category", "seller_id").agg(exact_sum(_rev()).alias("_rev"))
    shares = cells.withColumn("_total", F.sum("_rev").over(Window.partitionBy("category"))).where(
        F.col("_total") != 0
    ).withColumn("_share", F.col("_rev").cast("double") / F.col("_total").cast("double"))
    return shares.groupBy("category").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.max("_share").alias("top_share"),
        F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
    )


def approx_distinct_orders_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per category (about 0.5% standard error)."""
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("order_id").isNotNull()
    )
    return rows.groupBy("category").agg(
        F.approx_count_distinct("order_id", rsd=0.005).alias("orders")
    )


def approx_price_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price per category.

    Each group keeps a mergeable quantile summary, so a hot category never holds its rows.
    """
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("price").isNotNull()
    )
    q = rows.groupBy("category").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], 10000).alias("_q")
    )
    return q.select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def sample_sales_per_category(spark: SparkSession, tables_dir: str, per_category: int = 200, seed: int = 0) -> DataFrame:
    """A uniform sample of up to ``per_category`` enriched rows from each category.

    Rows are ordered by a seeded hash of all their values (enriched rows are distinct), and the first ones per category
    are kept. How many rows a category has is counted before they are joined. It tells below which hash the wanted ones
    lie, so that joined rows are dropped where they arise, and only a few per category are sorted or moved.
    """
    (name, sales), (products_name, products), *lookups = load_clean_sources(spark, tables_dir)
    sales = saved(sales, "clean-sales")
    by_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = enriched_sales([(name, by_product), (products_name, products), *lookups])
    sizes = saved(joined.where("category IS NOT NULL").groupBy("category").agg(F.sum("_n").alias("_size")), "category-sizes")
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in ENRICHED_COLUMNS])
    expected = 4 * per_category + 100
    while True:
        share = sizes.select("category", (F.lit(expected) / F.col("_size")).alias("_share"))
        shared = products.join(F.broadcast(share), "category").select(*products.columns, "_share")
        rows = enriched_sales([(name, sales), (products_name, shared), *lookups]).where("category IS NOT NULL")
        low = saved(rows.where(key.cast("double") / 2.0**64 + 0.5 <= F.col("_share")).select(*ENRICHED_COLUMNS), "sample-candidates")
        found = low.groupBy("category").agg(F.count(F.lit(1)).alias("_found"))
        short = sizes.join(found, "category", "left").where(F.coalesce("_found", F.lit(0)) < F.least("_size", F.lit(per_category)))
        if short.isEmpty():
            break
        expected *= 10  # hashes were very uneven
    picked = low.withColumn("_pick", F.row_number().over(Window.partitionBy("category").orderBy(key)))
    return picked.where(F.col("_pick") <= per_category).select(*ENRICHED_COLUMNS)


_E = f"WITH {sqltext.ENRICHED.strip()}"
_REV = sqltext.revenue()
_MS = sqltext.money_sum

REGION_MONTH_REVENUE_SQL = f"""{_E},
cells AS (SELECT region, date_trunc('month', sale_date) AS m, {_MS(_REV)} AS revenue, count(*) AS lines
          FROM enriched WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
months AS (SELECT CAST(d AS DATE) AS m FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
grid AS (SELECT r.region, months.m FROM (SELECT DISTINCT region FROM cells) r CROSS JOIN months)
SELECT g.region, CAST(year(g.m) AS INTEGER) AS year, CAST(month(g.m) AS INTEGER) AS month,
       COALESCE(c.revenue, 0.0) AS revenue, COALESCE(c.lines, 0) AS lines
FROM grid g LEFT JOIN cells c ON c.region = g.region AND c.m = g.m"""

PRICE_BAND_HISTOGRAM_SQL = f"""{_E}
SELECT category, CASE WHEN price < 0 THEN 'below_0' WHEN price < 5 THEN '0_5' WHEN price < 10 THEN '5_10'
  WHEN price < 25 THEN '10_25' WHEN price < 50 THEN '25_50' WHEN price < 100 THEN '50_100'
  WHEN price < 250 THEN '100_250' ELSE '250_up' END AS band, count(*) AS lines
FROM enriched WHERE category IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

SELLER_ACTIVITY_SPAN_SQL = f"""{_E}
SELECT seller_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT sale_date) AS active_days, count(*) AS rows
FROM enriched WHERE seller_id IS NOT NULL GROUP BY seller_id"""

SELLER_MONTHLY_COHORTS_SQL = f"""{_E},
active AS (SELECT DISTINCT seller_id, date_trunc('month', sale_date) AS m FROM enriched
           WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (SELECT seller_id, min(m) AS cohort FROM active GROUP BY seller_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort,
       CAST((year(a.m) * 12 + month(a.m)) - (year(f.cohort) * 12 + month(f.cohort)) AS INTEGER) AS months_after,
       count(*) AS active_sellers, max(s.cohort_size) AS cohort_size
FROM active a JOIN firsts f USING (seller_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2"""

RETURNS_BY_CATEGORY_SQL = f"""{_E}
SELECT category, count(*) AS return_lines,
       -CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(38,6))), 0) AS DOUBLE) AS returned_units,
       -{_MS(_REV)} AS refund
FROM enriched WHERE category IS NOT NULL AND quantity < 0 GROUP BY category"""

REGION_MANAGER_SUMMARY_SQL = f"""{_E}
SELECT region, manager, count(*) AS rows, {_MS(_REV)} AS revenue, count(DISTINCT seller_id) AS sellers
FROM enriched WHERE region IS NOT NULL GROUP BY region, manager"""

REGION_SELLER_CATEGORY_ROLLUP_SQL = f"""{_E}
SELECT region, seller_name, category,
       CAST(grouping(region) + grouping(seller_name) + grouping(category) AS INTEGER) AS level,
       {_MS('price')} AS sum, count(price) AS count
FROM enriched WHERE region IS NOT NULL AND seller_name IS NOT NULL AND category IS NOT NULL
GROUP BY ROLLUP (region, seller_name, category)"""

TOP_SELLERS_PER_CATEGORY_SQL = f"""{_E},
per AS (SELECT category, seller_name, COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev FROM enriched
        WHERE category IS NOT NULL AND seller_name IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY rev DESC) AS rk FROM per)
SELECT category, seller_name, CAST(rev AS DOUBLE) AS revenue, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 5"""

CATEGORY_MONTH_OVER_MONTH_SQL = f"""{_E},
m AS (SELECT category, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
      COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
      FROM enriched WHERE category IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT a.category, a.year, a.month, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CAST(a.rev - b.rev AS DOUBLE) AS change
FROM m a LEFT JOIN m b ON b.category = a.category AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""

CATEGORY_YEAR_OVER_YEAR_SQL = f"""{_E},
y AS (SELECT category, CAST(year(sale_date) AS INTEGER) AS year,
      COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
      FROM enriched WHERE category IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT a.category, a.year, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON b.category = a.category AND b.year = a.year - 1"""

SELLER_RUNNING_REVENUE_SQL = f"""{_E},
d AS (SELECT seller_id, sale_date, COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
      FROM enriched WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT seller_id, sale_date, CAST(rev AS DOUBLE) AS day_revenue,
       CAST(SUM(rev) OVER (PARTITION BY seller_id ORDER BY sale_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_revenue
FROM d"""

CATEGORY_SHARE_BY_SELLER_SQL = f"""{_E},
c AS (SELECT seller_name, category, COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
      FROM enriched WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT seller_name, category, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY seller_name) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY seller_name) AS DOUBLE) END AS share
FROM c"""

SELLER_CONCENTRATION_SQL = f"""{_E},
c AS (SELECT category, seller_id, COALESCE(SUM(CAST({_REV} AS DECIMAL(38,6))), 0) AS rev
      FROM enriched WHERE category IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY category) AS DOUBLE) AS share,
             SUM(rev) OVER (PARTITION BY category) AS total FROM c)
SELECT category, count(*) AS sellers, max(share) AS top_share, sum(share * share) AS hhi
FROM s WHERE total <> 0 GROUP BY category"""


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and year, the revenue change from the year before as price, volume and range effects.

    Each product's year is laid beside its year before; a product sold in both with positive units has a price and a
    volume effect, any other changes the range.
    """
    rows = load_enriched(spark, tables_dir).withColumn("_r", _rev())
    rows = rows.dropna(subset=["category", "product_id", "sale_date", "quantity", "_r"])
    keys = ["category", "product_id", "year"]
    sums = saved(rows.groupBy("category", "product_id", F.year("sale_date").alias("year")).agg(
        exact_sum("quantity").alias("u"), exact_sum("_r").alias("r")), "product-years")
    zero = F.lit(0.0)
    now = sums.select(*keys, "u", "r", zero.alias("u0"), zero.alias("r0"), F.lit(True).alias("now"))
    before = sums.select("category", "product_id", (F.col("year") + 1).alias("year"), zero.alias("u"), zero.alias("r"),
                         F.col("u").alias("u0"), F.col("r").alias("r0"), F.lit(False).alias("now"))
    pairs = now.union(before).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("u", "r", "u0", "r0")), F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before")
    )
    u, r, u0, r0 = (F.col(c) for c in ("u", "r", "u0", "r0"))
    both = (u > 0) & (u0 > 0)
    effects = pairs.groupBy("category", "year").agg(
        exact_sum(r - r0).alias("change"),
        exact_sum(F.when(both, (u - u0) * (r0 / u0))).alias("volume_effect"),
        exact_sum(F.when(both, (r / u - r0 / u0) * u)).alias("price_effect"),
        exact_sum(F.when(~both, r - r0)).alias("range_effect"),
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
    )
    return effects.where("now AND before").select("category", "year", "change", "volume_effect", "price_effect", "range_effect")


REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {sqltext.ENRICHED.strip()},
sums AS (
  SELECT category, product_id, year(sale_date) AS y, {sqltext.money_sum('quantity')} AS u, {sqltext.money_sum(sqltext.revenue())} AS r FROM enriched
  WHERE category IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL AND {sqltext.revenue()} IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT COALESCE(a.category, b.category) AS category, COALESCE(a.y, b.y + 1) AS y,
    COALESCE(a.u, 0) AS u, COALESCE(a.r, 0) AS r, COALESCE(b.u, 0) AS u0, COALESCE(b.r, 0) AS r0
  FROM sums a FULL JOIN sums b ON a.category = b.category AND a.product_id = b.product_id AND a.y = b.y + 1)
SELECT category, CAST(y AS INTEGER), sum(r - r0), COALESCE(sum((u - u0) * r0 / u0) FILTER (WHERE u > 0 AND u0 > 0), 0),
  COALESCE(sum((r / u - r0 / u0) * u) FILTER (WHERE u > 0 AND u0 > 0), 0), COALESCE(sum(r - r0) FILTER (WHERE NOT (u > 0 AND u0 > 0)), 0)
FROM pairs WHERE (category, y) IN (SELECT (category, y) FROM sums) AND (category, y - 1) IN (SELECT (category, y) FROM sums) GROUP BY category, y"""
