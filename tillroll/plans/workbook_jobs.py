"""Jobs that read sales from uploaded workbooks or write reports as workbooks."""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.cleaned import (
    cleaned_products,
    cleaned_regions,
    cleaned_sellers,
    load_clean_sales,
)
from tillroll.plans.enrichment import enriched_sales, load_enriched
from tillroll.plans.report_job import REPORT_ROLES
from tillroll.plans.reports import seller_detail
from tillroll.session import fresh_folder, ship_package
from tillroll.sources import workbook
from tillroll.sources.tables import PRODUCTS, REGIONS, SALES, SELLERS, read_table
from tillroll.plans import sqltext
from tillroll.plans.reports import SELLER_CATEGORY_DETAIL_SQL
from tillroll.sources.workbook import WORKBOOK_ROWS_CTE, workbook_ingest


def all_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales from CSV uploads and workbook uploads together."""
    csv_sales = load_clean_sales(spark, tables_dir)
    book_sales = workbook_ingest(spark, tables_dir).select(
        "order_id", "product_id", "quantity", "price", "sale_date",
        F.lit(None).cast("double").alias("line_total"),
    )
    return csv_sales.unionByName(book_sales).dropDuplicates()


def all_channel_seller_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller detail report over CSV and workbook sales together."""
    chain = [
        (SALES, all_channel_sales(spark, tables_dir)),
        (PRODUCTS, cleaned_products(read_table(spark, tables_dir, PRODUCTS))),
        (SELLERS, cleaned_sellers(read_table(spark, tables_dir, SELLERS))),
        (REGIONS, cleaned_regions(read_table(spark, tables_dir, REGIONS))),
    ]
    return seller_detail(enriched_sales(chain), REPORT_ROLES)


def _file_name(seller: str) -> str:
    safe = re.sub(r"[^0-9A-Za-z._-]+", "_", seller)[:80]
    digest = hashlib.sha256(seller.encode()).hexdigest()[:12]
    return f"{safe}-{digest}.xlsx"


def export_workbooks_per_seller(detail: DataFrame, root: str) -> DataFrame:
    """One workbook per seller of the detail report, written by executors, one task per seller.

    Returns (seller_name, data_rows, price_sum) per workbook. A seller whose rows do not fit one
    worksheet fails the job rather than being split.
    """
    header = ["seller_name", "category", "sum", "count", "max"]
    ship_package(detail.sparkSession)

    def write_seller(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_num", kind="mergesort")
        seller = pdf["seller_name"].iloc[0]
        rows = [[None if pd.isna(v) else v for v in r] for r in pdf[header].itertuples(index=False)]
        workbook.write_file(f"{root}/{_file_name(seller)}", workbook.xlsx_bytes(header, rows))
        return pd.DataFrame(
            {"seller_name": [seller], "data_rows": [len(rows)], "price_sum": [math.fsum(pdf["sum"])]}
        )

    return detail.groupBy("seller_name").applyInPandas(
        write_seller, "seller_name string, data_rows long, price_sum double"
    )


def workbook_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller detail report written as one workbook per seller, with what each holds."""
    detail = seller_detail(load_enriched(spark, tables_dir), REPORT_ROLES)
    return export_workbooks_per_seller(detail, fresh_folder(spark, "seller-workbooks"))


ALL_CHANNEL_SELLER_DETAIL_SQL = f"""WITH {sqltext.CLEAN_SALES.strip()}, {sqltext.CLEAN_LOOKUPS}, {WORKBOOK_ROWS_CTE},
all_sales AS (
  SELECT DISTINCT * FROM (
    SELECT order_id, product_id, quantity, price, sale_date, line_total FROM clean_sales
    UNION ALL
    SELECT order_id, product_id, quantity, price, sale_date, CAST(NULL AS DOUBLE) FROM wb_rows)),
enriched AS (
  SELECT s.price, p.category, d.seller_name
  FROM all_sales s
  LEFT JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN clean_sellers d ON p.seller_id IS NOT DISTINCT FROM d.seller_id
  LEFT JOIN clean_regions r ON d.region IS NOT DISTINCT FROM r.region),
stats AS (SELECT seller_name, category, {sqltext.money_sum('price')} AS sum, count(price) AS count, max(price) AS max
          FROM enriched WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY seller_name DESC, sum DESC, category) AS INTEGER) AS row_num FROM stats"""

WORKBOOK_REPORT_EXPORT_SQL = f"""SELECT seller_name, count(*) AS data_rows, sum(sum) AS price_sum
FROM ({SELLER_CATEGORY_DETAIL_SQL}) GROUP BY seller_name"""
