"""How the price total of each upload becomes its part of the reports.

Totals change on the way: sales that were landed before count once, sales without a seller or category are left out,
and repeated lookup rows multiply others. Each distinct sale is charged to the file that landed it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum
from tillroll.operators.cleaning import nullify_cells, type_cells
from tillroll.operators.joins import lookup_join
from tillroll.plans import sqltext
from tillroll.plans.cleaned import SALES_DAYS, SALES_NUMBERS, cleaned_products, cleaned_regions, cleaned_sellers
from tillroll.session import saved
from tillroll.sources.tables import PRODUCTS, REGIONS, SALES, SALES_TEXT_COLUMNS, SELLERS, read_table

TOTALS = ("landed", "repeats", "unreported", "multiplied", "reported")


def reported_copies(products: DataFrame, sellers: DataFrame, regions: DataFrame) -> DataFrame:
    """(product_id, copies): how often the reports count a sale of each product that they count at all.

    Takes the cleaned lookups. Repeats are counted, not joined, so that no listing multiplies rows here.
    """
    managers = regions.groupBy("region").agg(F.count(F.lit(1)).alias("_managers"))
    placed = lookup_join(sellers.where("seller_name IS NOT NULL"), managers, "region")
    listings = placed.groupBy("seller_id").agg(F.sum(F.coalesce("_managers", F.lit(1))).alias("copies"))
    sold = lookup_join(products.where("category IS NOT NULL"), listings, "seller_id")
    return sold.where("copies IS NOT NULL").groupBy("product_id").agg(F.sum("copies").alias("copies"))


def trace_totals(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """Per file of the landed ``lines``, its price total and each step to what the reports hold of it.

    reported = landed - repeats - unreported + multiplied. Lines that equal each other in file_id and line_no
    are copies of one line, and count once.
    """
    single = lines.dropDuplicates(["file_id", "line_no"]).select("file_id", *SALES_TEXT_COLUMNS)
    typed = type_cells(nullify_cells(single, SALES_TEXT_COLUMNS), SALES_NUMBERS, SALES_DAYS)
    # Copies of a sale within a file are reduced to their number first; the rest needs far fewer rows.
    values = saved(typed.groupBy("file_id", *SALES_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("lines")), "landed-values")
    first = values.groupBy(*SALES_TEXT_COLUMNS).agg(F.min("file_id").alias("file_id"))
    counted = lookup_join(first, copies, "product_id")

    price, n = F.col("price"), F.coalesce("copies", F.lit(0))
    nothing = F.lit(0.0)
    total = price * F.col("lines")
    landed = values.select("file_id", total.alias("landed"), total.alias("repeats"), *(nothing.alias(t) for t in TOTALS[2:]))
    kept = counted.select(
        "file_id", nothing.alias("landed"), (-price).alias("repeats"), F.when(n == 0, price).alias("unreported"),
        F.when(n > 1, price * (n - 1)).alias("multiplied"), (price * n).alias("reported"),
    )
    return landed.unionByName(kept).groupBy("file_id").agg(*(exact_sum(t).alias(t) for t in TOTALS))


def report_total_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain for every upload how its price total becomes its part of the reports."""
    products, sellers, regions = (read_table(spark, tables_dir, t) for t in (PRODUCTS, SELLERS, REGIONS))
    copies = saved(reported_copies(cleaned_products(products), cleaned_sellers(sellers), cleaned_regions(regions)), "reported-copies")
    return trace_totals(read_table(spark, tables_dir, SALES, spread=True), copies)


_SALE = ", ".join(SALES_TEXT_COLUMNS)
_TOTAL = "CAST(COALESCE(SUM(CAST({} AS DECIMAL(38,6))){}, 0) AS DOUBLE)"

REPORT_TOTAL_TRACE_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()},{sqltext.CLEAN_LOOKUPS},
copies AS (
  SELECT p.product_id, count(*) AS n FROM clean_products p
  JOIN clean_sellers d ON p.seller_id IS NOT DISTINCT FROM d.seller_id
  LEFT JOIN clean_regions r ON d.region IS NOT DISTINCT FROM r.region
  WHERE category IS NOT NULL AND seller_name IS NOT NULL GROUP BY p.product_id),
lines AS (SELECT DISTINCT file_id, line_no, {_SALE} FROM sales_typed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_SALE} ORDER BY file_id, line_no) > 1 AS again FROM lines),
traced AS (SELECT l.*, COALESCE(n, 0) AS n FROM ranked l LEFT JOIN copies c ON l.product_id IS NOT DISTINCT FROM c.product_id)
SELECT file_id, {_TOTAL.format('price', '')} AS landed, {_TOTAL.format('price', ' FILTER (WHERE again)')} AS repeats,
  {_TOTAL.format('price', ' FILTER (WHERE NOT again AND n = 0)')} AS unreported,
  {_TOTAL.format('price * (n - 1)', ' FILTER (WHERE NOT again AND n > 1)')} AS multiplied,
  {_TOTAL.format('price * n', ' FILTER (WHERE NOT again)')} AS reported
FROM traced GROUP BY file_id"""
