"""Reading the landed tables.

Landed tables are stored as Parquet, one dataset per table under a common folder. Reads are lazy;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "sale_txn"
PRODUCTS = "product_catalog"
SELLERS = "seller_directory"
REGIONS = "region_managers"
MANIFEST = "source_files"
SHEET_CELLS = "sheet_cells"
AMENDMENTS = "txn_amendments"

# Text columns of the landed sales lines, in file order.
SALES_TEXT_COLUMNS = ("order_id", "product_id", "quantity", "price", "sale_date", "line_total")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One landed table, read lazily.

    With ``spread``, a scan that would leave most of the cluster's cores idle (a large table landed as
    one unsplittable file) is redistributed round-robin so the per-row cleaning runs on every core.
    Any other scan is left alone, since a shuffle of the whole table costs more than a few idle cores.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() <= cores // 4:
            df = df.repartition(cores)
    return df
