"""Master-data jobs over the cleaned catalog and seller directory.

Category labels that differ only in case, Unicode form or spacing are grouped under a fold key
(NFC, case-folded, inner white space collapsed) and mapped to one canonical spelling. Seller ids
that probably name one seller (same folded name, or listed for the same product) are resolved
into clusters by connected components. The fold key needs Unicode normalisation, which Spark SQL
lacks, so it runs as an Arrow-batched pandas UDF over the distinct labels only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import WHITESPACE_CODE_POINTS, fold_key
from tillroll.operators.graph import connected_components
from tillroll.plans import sqltext
from tillroll.plans.cleaned import cleaned_products, cleaned_sellers
from tillroll.session import ship_package
from tillroll.sources.tables import PRODUCTS, SELLERS, read_table


def _null_as_value_count(c: str):
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def seller_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ids listed more than once, with their numbers of distinct names and regions."""
    sellers = cleaned_sellers(read_table(spark, tables_dir, SELLERS)).where(
        F.col("seller_id").isNotNull()
    )
    return (
        sellers.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            _null_as_value_count("seller_name").cast("bigint").alias("names"),
            _null_as_value_count("region").cast("bigint").alias("regions"),
        )
        .where(F.col("versions") >= 2)
    )


def category_usage(products: DataFrame) -> DataFrame:
    """Per distinct category text: its fold key and the distinct products carrying it."""
    ship_package(products.sparkSession)
    used = products.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_distinct("product_id").alias("products")
    )
    return used.withColumn("fold_key", fold_key("category"))


def label_variants(products: DataFrame) -> DataFrame:
    usage = category_usage(products)
    spellings = F.count(F.lit(1)).over(Window.partitionBy("fold_key"))
    return usage.withColumn("_n", spellings).where(F.col("_n") >= 2).select(
        "fold_key", "category", "products"
    )


def canonical_labels(products: DataFrame) -> DataFrame:
    """Each category text with the spelling most products use among its variants."""
    usage = category_usage(products)
    best = Window.partitionBy("fold_key").orderBy(F.col("products").desc(), F.col("category").asc())
    return usage.withColumn(
        "canonical", F.first("category").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).select("category", "canonical")


def category_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category texts sharing a fold key with another text, with their product counts."""
    return label_variants(cleaned_products(read_table(spark, tables_dir, PRODUCTS)))


def canonical_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category text mapped to its canonical spelling."""
    return canonical_labels(cleaned_products(read_table(spark, tables_dir, PRODUCTS)))


def seller_clusters(sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Connected components of seller ids linked by folded name or by a shared product."""
    ship_package(sellers.sparkSession)
    named = sellers.where(F.col("seller_id").isNotNull() & F.col("seller_name").isNotNull())
    names = named.select("seller_name").distinct().withColumn("_fold", fold_key("seller_name"))
    by_name = named.join(names, "seller_name").select("seller_id", "_fold")
    name_anchor = by_name.groupBy("_fold").agg(F.min("seller_id").alias("_anchor"))
    name_edges = by_name.join(name_anchor, "_fold").select(
        F.col("seller_id").alias("src"), F.col("_anchor").alias("dst")
    )
    listed = products.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
    product_anchor = listed.groupBy("product_id").agg(F.min("seller_id").alias("_anchor"))
    product_edges = listed.join(product_anchor, "product_id").select(
        F.col("seller_id").alias("src"), F.col("_anchor").alias("dst")
    )
    nodes = (
        sellers.select(F.col("seller_id").alias("id"))
        .unionByName(products.select(F.col("seller_id").alias("id")))
        .where(F.col("id").isNotNull())
    )
    components = connected_components(nodes, name_edges.unionByName(product_edges))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("seller_id"), F.col("component").alias("cluster_id"), "size"
    )


def seller_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ids grouped into probable real sellers, with each cluster's least id and size."""
    sellers = cleaned_sellers(read_table(spark, tables_dir, SELLERS))
    products = cleaned_products(read_table(spark, tables_dir, PRODUCTS))
    return seller_clusters(sellers, products)


_WS_CLASS = "[" + "".join(f"\\x{{{c:x}}}" for c in WHITESPACE_CODE_POINTS) + "]+"
_FOLD_SQL = f"regexp_replace(lower(nfc_normalize(category)), '{_WS_CLASS}', ' ', 'g')"
_L = f"WITH {sqltext.CLEAN_LOOKUPS.strip()}"

SELLER_RECORD_CONFLICTS_SQL = f"""{_L}
SELECT seller_id, count(*) AS versions,
  count(DISTINCT seller_name) + max(CASE WHEN seller_name IS NULL THEN 1 ELSE 0 END) AS names,
  count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS regions
FROM clean_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 2"""

_USAGE_SQL = f"""usage AS (
  SELECT category, count(DISTINCT product_id) AS products, {_FOLD_SQL} AS fold_key
  FROM clean_products WHERE category IS NOT NULL GROUP BY category)"""

CATEGORY_LABEL_VARIANTS_SQL = f"""{_L}, {_USAGE_SQL}
SELECT fold_key, category, products FROM (
  SELECT *, count(*) OVER (PARTITION BY fold_key) AS n FROM usage) WHERE n >= 2"""

CANONICAL_CATEGORIES_SQL = f"""{_L}, {_USAGE_SQL}
SELECT category, first(category) OVER (PARTITION BY fold_key ORDER BY products DESC, category
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS canonical FROM usage"""
