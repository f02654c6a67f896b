"""Enriching cleaned sales with products, sellers and regions, and auditing that chain.

The chain is sales → products (product_id) → sellers (seller_id) → regions (region). Keys are
discovered from the column names neighbours share; a pair sharing none stops the job before any
join. Lookups are joined by :func:`tillroll.operators.joins.lookup_join`: broadcast when proven
small, otherwise a salted shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import discover_keys, enrich, suffixed_names
from tillroll.plans import sqltext
from tillroll.plans.cleaned import load_clean_sources
from tillroll.sources.tables import PRODUCTS, REGIONS, SALES, SELLERS, read_table

ENRICHED_COLUMNS = (
    "order_id", "product_id", "quantity", "price", "sale_date", "line_total",
    "product_name", "category", "seller_id", "seller_name", "region", "manager",
)


def enriched_sales(sources: Sequence[tuple[str, DataFrame]], keys=None) -> DataFrame:
    """Left-join the first source through the others, on discovered or given keys."""
    steps = discover_keys([(name, df.columns) for name, df in sources], keys)
    return enrich([df for _, df in sources], steps)


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_sales(load_clean_sources(spark, tables_dir))


def enrich_sales_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned sale with its product, seller and region columns; unmatched sales kept."""
    return load_enriched(spark, tables_dir).select(*ENRICHED_COLUMNS)


# What the sources are called in reports on the chain.
SHORT_NAMES = {SALES: "sales", PRODUCTS: "products", SELLERS: "sellers", REGIONS: "regions"}


def discover_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join key of each neighbouring pair of cleaned sources."""
    sources = load_clean_sources(spark, tables_dir)
    steps = discover_keys([(name, df.columns) for name, df in sources])
    rows = [
        (i + 1, SHORT_NAMES[sources[i][0]], SHORT_NAMES[sources[i + 1][0]], step.left_key)
        for i, step in enumerate(steps)
    ]
    return spark.createDataFrame(
        rows, "pair int, left_source string, right_source string, key_column string"
    )


def join_column_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output columns of the landed sales left-joined to the landed catalog on product_id."""
    left = read_table(spark, tables_dir, SALES)
    right = read_table(spark, tables_dir, PRODUCTS)
    left_out, right_out = suffixed_names(left.columns, right.columns, "product_id", "product_id")
    rows = [(i + 1, n, "left") for i, n in enumerate(left_out)] + [
        (len(left_out) + i + 1, n, "right") for i, n in enumerate(right_out)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, source string")


def _marked_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain with one marker per lookup telling whether a lookup row matched."""
    sources = load_clean_sources(spark, tables_dir)
    marked = [sources[0]] + [
        (name, df.withColumn(f"_hit_{i}", F.lit(True))) for i, (name, df) in enumerate(sources[1:])
    ]
    return enriched_sales(marked)


def unmatched_sales_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows that found no product, no seller or no region along the chain."""
    chain = _marked_chain(spark, tables_dir)
    stages = [
        ("product", "product_id", F.col("_hit_0").isNull()),
        ("seller", "seller_id", F.col("_hit_0").isNotNull() & F.col("_hit_1").isNull()),
        ("region", "region", F.col("_hit_1").isNotNull() & F.col("_hit_2").isNull()),
    ]
    aggs = []
    for stage, key, miss in stages:
        aggs += [
            F.count_if(miss).alias(f"{stage}_rows"),
            (
                F.count_distinct(F.when(miss, F.col(key)))
                + F.max(F.when(miss & F.col(key).isNull(), 1).otherwise(0))
            ).alias(f"{stage}_keys"),
        ]
    counts = chain.agg(*aggs)
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(stage).alias("stage"),
                        F.col(f"{stage}_rows").cast("bigint").alias("rows"),
                        F.coalesce(F.col(f"{stage}_keys"), F.lit(0)).cast("bigint").alias("keys"),
                    )
                    for stage, _, _ in stages
                ]
            )
        ).alias("s")
    ).select("s.*")


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys listed more than once, and how many fact rows each multiplies."""
    (_, sales), (_, products), (_, sellers), (_, regions) = load_clean_sources(spark, tables_dir)
    steps = discover_keys([("sales", sales.columns), ("products", products.columns),
                           ("sellers", sellers.columns), ("regions", regions.columns)])
    after_products = enrich([sales, products], steps[:1])
    after_sellers = enrich([after_products, sellers], steps[1:2])
    checks = [
        ("product_catalog", products, sales, steps[0].left_key),
        ("seller_directory", sellers, after_products, steps[1].left_key),
        ("region_managers", regions, after_sellers, steps[2].left_key),
    ]
    parts = []
    for lookup_name, lookup, fact, key in checks:
        copies = (
            lookup.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
        )
        reaching = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.join(reaching, copies["key_value"].eqNullSafe(reaching["_k"]), "left").select(
                F.lit(lookup_name).alias("lookup"),
                F.col("key_value").cast("string").alias("key_value"),
                F.col("copies").cast("bigint"),
                F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ENRICH_SALES_CHAIN_SQL = f"WITH {sqltext.ENRICHED.strip()} SELECT * FROM enriched"

UNMATCHED_SALES_AUDIT_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()},{sqltext.CLEAN_LOOKUPS},
chain AS (
  SELECT s.product_id, p.seller_id, d.region,
         p.hit AS p_hit, d.hit AS d_hit, r.hit AS r_hit
  FROM clean_sales s
  LEFT JOIN (SELECT *, TRUE AS hit FROM clean_products) p ON s.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN (SELECT *, TRUE AS hit FROM clean_sellers) d ON p.seller_id IS NOT DISTINCT FROM d.seller_id
  LEFT JOIN (SELECT *, TRUE AS hit FROM clean_regions) r ON d.region IS NOT DISTINCT FROM r.region
)
SELECT 'product' AS stage, count(*) FILTER (WHERE p_hit IS NULL) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM chain WHERE p_hit IS NULL)) AS keys FROM chain
UNION ALL
SELECT 'seller', count(*) FILTER (WHERE p_hit AND d_hit IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM chain WHERE p_hit AND d_hit IS NULL)) FROM chain
UNION ALL
SELECT 'region', count(*) FILTER (WHERE d_hit AND r_hit IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT region FROM chain WHERE d_hit AND r_hit IS NULL)) FROM chain
"""

JOIN_FANOUT_AUDIT_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()},{sqltext.CLEAN_LOOKUPS},
after_products AS (
  SELECT s.*, p.seller_id FROM clean_sales s
  LEFT JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
),
after_sellers AS (
  SELECT a.*, d.region FROM after_products a
  LEFT JOIN clean_sellers d ON a.seller_id IS NOT DISTINCT FROM d.seller_id
),
dups AS (
  SELECT 'product_catalog' AS lookup, product_id AS key_value, count(*) AS copies FROM clean_products GROUP BY 2 HAVING count(*) >= 2
  UNION ALL
  SELECT 'seller_directory', seller_id, count(*) FROM clean_sellers GROUP BY 2 HAVING count(*) >= 2
  UNION ALL
  SELECT 'region_managers', region, count(*) FROM clean_regions GROUP BY 2 HAVING count(*) >= 2
)
SELECT d.lookup, d.key_value, d.copies,
  CASE d.lookup
    WHEN 'product_catalog' THEN (SELECT count(*) FROM clean_sales s WHERE s.product_id IS NOT DISTINCT FROM d.key_value)
    WHEN 'seller_directory' THEN (SELECT count(*) FROM after_products a WHERE a.seller_id IS NOT DISTINCT FROM d.key_value)
    ELSE (SELECT count(*) FROM after_sellers a WHERE a.region IS NOT DISTINCT FROM d.key_value)
  END AS fact_rows
FROM dups d
"""
