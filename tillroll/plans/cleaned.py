"""Cleaning jobs for each landed source: sales lines, product catalog, seller directory, regions.

Each job trims text cells, turns null tokens into nulls, types numbers and days where the source
has them, drops blank rows and keeps one row per distinct value. Landing bookkeeping (file ids,
line numbers, landing times) is not part of the cleaned value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_table
from tillroll.plans import sqltext
from tillroll.sources.tables import (
    PRODUCTS,
    REGIONS,
    SALES,
    SALES_TEXT_COLUMNS,
    SELLERS,
    read_table,
)

SALES_NUMBERS = ("quantity", "price", "line_total")
SALES_DAYS = ("sale_date",)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "seller_id")
SELLER_COLUMNS = ("seller_id", "seller_name", "region")
REGION_COLUMNS = ("region", "manager")


def cleaned_sales(sale_txn: DataFrame) -> DataFrame:
    """Distinct typed sales: order_id, product_id, quantity, price, sale_date, line_total."""
    return clean_table(sale_txn, SALES_TEXT_COLUMNS, numbers=SALES_NUMBERS, days=SALES_DAYS)


def cleaned_products(product_catalog: DataFrame) -> DataFrame:
    return clean_table(product_catalog, PRODUCT_COLUMNS)


def cleaned_sellers(seller_directory: DataFrame) -> DataFrame:
    return clean_table(seller_directory, SELLER_COLUMNS)


def cleaned_regions(region_managers: DataFrame) -> DataFrame:
    return clean_table(region_managers, REGION_COLUMNS)


def load_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_sales(read_table(spark, tables_dir, SALES, spread=True))


def load_clean_sources(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    """The chain of cleaned sources in join order: sales, products, sellers, regions."""
    return [
        (SALES, cleaned_sales(read_table(spark, tables_dir, SALES, spread=True))),
        (PRODUCTS, cleaned_products(read_table(spark, tables_dir, PRODUCTS))),
        (SELLERS, cleaned_sellers(read_table(spark, tables_dir, SELLERS))),
        (REGIONS, cleaned_regions(read_table(spark, tables_dir, REGIONS))),
    ]


def clean_sale_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed, de-duplicated sales lines."""
    return load_clean_sales(spark, tables_dir)


def clean_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog rows; a product listed with two categories keeps both rows."""
    return cleaned_products(read_table(spark, tables_dir, PRODUCTS))


def clean_seller_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned seller rows; a seller listed with two regions keeps both rows."""
    return cleaned_sellers(read_table(spark, tables_dir, SELLERS))


def clean_region_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned region lookup rows."""
    return cleaned_regions(read_table(spark, tables_dir, REGIONS))


CLEAN_SALE_TXN_SQL = f"WITH {sqltext.CLEAN_SALES.strip()} SELECT * FROM clean_sales"
CLEAN_PRODUCT_CATALOG_SQL = f"WITH {sqltext.CLEAN_LOOKUPS.strip()} SELECT * FROM clean_products"
CLEAN_SELLER_DIRECTORY_SQL = f"WITH {sqltext.CLEAN_LOOKUPS.strip()} SELECT * FROM clean_sellers"
CLEAN_REGION_MANAGERS_SQL = f"WITH {sqltext.CLEAN_LOOKUPS.strip()} SELECT * FROM clean_regions"
