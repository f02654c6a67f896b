"""Finding what to repair in the lookups before sales are joined to them, and what a repair is worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum, fold_key, revenue
from tillroll.operators.cleaning import nullify_cells
from tillroll.operators.joins import lookup_join
from tillroll.plans import sqltext
from tillroll.plans.cleaned import SELLER_COLUMNS, cleaned_products, load_clean_sales
from tillroll.session import saved, ship_package
from tillroll.sources.tables import MANIFEST, PRODUCTS, SELLERS, read_table


def _loose(c: str) -> Column:
    """Key under which ids that differ only in case, Unicode form or white space are one."""
    return F.replace(fold_key(c), F.lit(" "), F.lit(""))


def single_loose_matches(ids: DataFrame, known: DataFrame, found: str) -> DataFrame:
    """Add ``found``: the only value of ``known`` that matches the first column of ``ids`` loosely, else null.

    ``known`` has one column. Keys are built once for each distinct value.
    """
    ship_package(ids.sparkSession)
    given, value = ids.columns[0], known.columns[0]
    candidates = known.where(F.col(value).isNotNull()).distinct().groupBy(_loose(value).alias("_loose"))
    single = candidates.agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias(found)).where("_n = 1").drop("_n")
    return lookup_join(ids.withColumn("_loose", _loose(given)), saved(single, "loose-keys"), "_loose", match_nulls=False).drop("_loose")


def product_totals(sales: DataFrame) -> DataFrame:
    """(product_id, sales, revenue), sales without a product included."""
    total = exact_sum(revenue("line_total", "price", "quantity"))
    return sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"), total.alias("revenue"))


def product_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids in sales that no catalog product has, with the one they stand for and what a repair would recover."""
    known = saved(cleaned_products(read_table(spark, tables_dir, PRODUCTS)).select("product_id").distinct(), "catalog-ids")
    unmatched = product_totals(load_clean_sales(spark, tables_dir)).where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    return single_loose_matches(unmatched, known, "catalog_id").select("product_id", "catalog_id", "sales", "revenue")


def seller_region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers listed with several regions: when each version was last uploaded, and the sales it would receive."""
    rows = nullify_cells(read_table(spark, tables_dir, SELLERS).select("file_id", *SELLER_COLUMNS), SELLER_COLUMNS)
    files = read_table(spark, tables_dir, MANIFEST).select("file_id", "uploaded_at")
    dated = lookup_join(rows.where(F.col("seller_id").isNotNull()), files, "file_id", match_nulls=False)
    versions = saved(dated.groupBy("seller_id", "region").agg(F.max("uploaded_at").alias("last_listed")), "seller-versions")
    several = versions.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("seller_id")
    # Sales are summed by product before the catalog, which may list a product for several sellers, multiplies them.
    listed = cleaned_products(read_table(spark, tables_dir, PRODUCTS)).select("product_id", "seller_id")
    sold = product_totals(load_clean_sales(spark, tables_dir)).withColumnRenamed("product_id", "_sold")
    received = listed.join(sold, F.col("product_id").eqNullSafe(F.col("_sold"))).groupBy("seller_id").agg(
        F.sum("sales").alias("sales"), exact_sum("revenue").alias("revenue")
    )
    return versions.join(several, "seller_id").join(received, "seller_id", "left").select(
        "seller_id", "region", "last_listed", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


PRODUCT_KEY_REPAIR_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()}, {sqltext.CLEAN_LOOKUPS},
known AS (SELECT DISTINCT product_id AS id, regexp_replace(lower(nfc_normalize(product_id)), '\\s', '', 'g') AS loose FROM clean_products WHERE product_id IS NOT NULL),
single AS (SELECT loose, min(id) AS id FROM known GROUP BY loose HAVING count(*) = 1)
SELECT s.product_id, any_value(k.id), count(*), {sqltext.money_sum(sqltext.revenue())}
FROM clean_sales s LEFT JOIN single k ON regexp_replace(lower(nfc_normalize(s.product_id)), '\\s', '', 'g') = k.loose
WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT id FROM known) GROUP BY s.product_id"""

SELLER_REGION_HISTORY_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()}, {sqltext.CLEAN_LOOKUPS},
versions AS (
  SELECT {sqltext.clean('seller_id')} AS seller_id, {sqltext.clean('region')} AS region, max(uploaded_at) AS last_listed
  FROM seller_directory LEFT JOIN source_files USING (file_id) GROUP BY 1, 2),
received AS (
  SELECT p.seller_id, count(*) AS sales, {sqltext.money_sum(sqltext.revenue('s'))} AS revenue
  FROM clean_sales s JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id GROUP BY p.seller_id)
SELECT v.seller_id, region, last_listed, COALESCE(sales, 0), COALESCE(revenue, 0) FROM versions v LEFT JOIN received r ON v.seller_id = r.seller_id
WHERE v.seller_id IN (SELECT seller_id FROM versions WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)"""
