"""Corrections to the consolidated sales: amendments, point-in-time views and re-uploaded files.

Amendments are reduced to one effective correction per order (any delete; the latest numeric
quantity; the latest numeric price; "latest" by changed_at, then amend_id). That reduction is an
associative aggregate, so the outcome never depends on the order in which corrections arrive, and
applying the same corrections twice changes nothing. The per-order corrections are then joined to
the sales as a lookup (broadcast when proven small, salted otherwise).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import clean_cell, strip_cell, to_number
from tillroll.operators.joins import lookup_join
from tillroll.plans import sqltext
from tillroll.plans.cleaned import cleaned_sales, load_clean_sales
from tillroll.session import stable_folder
from tillroll.sources.tables import AMENDMENTS, MANIFEST, SALES, read_table, table_path
from tillroll.sources.versions import Versions, files_fingerprint

SALE_COLUMNS = ("order_id", "product_id", "quantity", "price", "sale_date", "line_total")
# Instant of the point-in-time view of the consolidated sales.
AS_OF = datetime(2025, 7, 1, 0, 0, 0)


def cleaned_amendments(amendments: DataFrame) -> DataFrame:
    """Amendments with cleaned cells: order id, lower-cased op, typed quantity and price."""
    return amendments.select(
        "amend_id",
        clean_cell("order_id").alias("order_id"),
        F.lower(strip_cell("op")).alias("op"),
        to_number(clean_cell("quantity")).alias("quantity"),
        to_number(clean_cell("price")).alias("price"),
        "changed_at",
    )


def _latest(value: str) -> Column:
    candidate = F.when(
        (F.col("op") == "upsert") & F.col(value).isNotNull(),
        F.struct("changed_at", "amend_id", F.col(value).alias("v")),
    )
    return F.max(candidate)["v"]


def effective_corrections(amendments: DataFrame, *others: str) -> DataFrame:
    """One row per corrected order: whether it is deleted, and its latest quantity and price.

    With ``others``, one row per order and value of these columns.
    """
    relevant = amendments.where(F.col("op").isin("upsert", "delete") & F.col("order_id").isNotNull())
    return relevant.groupBy("order_id", *others).agg(
        F.max(F.col("op") == "delete").alias("_deleted"),
        _latest("quantity").alias("_quantity"),
        _latest("price").alias("_price"),
    )


def apply_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deleted orders lose their rows; corrected orders take the new quantity and price."""
    joined = lookup_join(sales, corrections, "order_id", match_nulls=False)
    kept = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return kept.select(
        "order_id", "product_id",
        F.coalesce("_quantity", "quantity").alias("quantity"),
        F.coalesce("_price", "price").alias("price"),
        "sale_date", "line_total",
    ).dropDuplicates()


def corrected_sales(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    amendments = cleaned_amendments(read_table(spark, tables_dir, AMENDMENTS))
    if as_of is not None:
        amendments = amendments.where(F.col("changed_at") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return apply_corrections(load_clean_sales(spark, tables_dir), effective_corrections(amendments))


def stored(spark: SparkSession, tables_dir: str, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A consolidated table that is kept between runs and replaced in one step when an input has changed."""
    tables = Versions(spark, stable_folder(spark, "consolidated", tables_dir))
    mark = files_fingerprint(spark, *(table_path(tables_dir, i) for i in inputs))
    return tables.table(name) if tables.done(name, mark) else tables.publish_table(name, mark, build())


def consolidated_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales table, brought up to date with every correction; the same ones again change nothing."""
    return stored(spark, tables_dir, "sales", (SALES, AMENDMENTS), lambda: corrected_sales(spark, tables_dir))


def amendments_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sales as they stood at the as-of instant."""
    return corrected_sales(spark, tables_dir, AS_OF)


def superseded_uploads(manifest: DataFrame) -> DataFrame:
    """File ids replaced by a later upload of the same path (ties: the larger file id wins)."""
    latest_first = Window.partitionBy("path").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    return (
        manifest.select("file_id", "path", "uploaded_at")
        .withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") > 1)
        .select("file_id")
    )


def latest_upload_lines(sales_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed lines minus those of superseded uploads; lines of unlisted files are kept."""
    return sales_lines.join(superseded_uploads(manifest), "file_id", "left_anti")


def incremental_file_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales of the latest upload of each file path; a new upload replaces the lines of earlier ones."""
    lines = read_table(spark, tables_dir, SALES, spread=True)
    manifest = read_table(spark, tables_dir, MANIFEST)
    return stored(spark, tables_dir, "latest_uploads", (SALES, MANIFEST), lambda: cleaned_sales(latest_upload_lines(lines, manifest)))


def _corrections_sql(as_of: str | None) -> str:
    window = f"AND changed_at <= TIMESTAMP '{as_of}'" if as_of else ""
    return f"""WITH {sqltext.CLEAN_SALES.strip()},
amend AS (
  SELECT amend_id, {sqltext.clean('order_id')} AS order_id, lower({sqltext.strip('op')}) AS op,
         {sqltext.number(sqltext.clean('quantity'))} AS quantity, {sqltext.number(sqltext.clean('price'))} AS price,
         changed_at
  FROM txn_amendments),
relevant AS (SELECT * FROM amend WHERE op IN ('upsert', 'delete') AND order_id IS NOT NULL {window}),
eff AS (
  SELECT order_id, bool_or(op = 'delete') AS deleted,
    arg_max(quantity, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND quantity IS NOT NULL) AS q,
    arg_max(price, (changed_at, amend_id)) FILTER (WHERE op = 'upsert' AND price IS NOT NULL) AS p
  FROM relevant GROUP BY order_id)
SELECT DISTINCT s.order_id, s.product_id, COALESCE(e.q, s.quantity) AS quantity, COALESCE(e.p, s.price) AS price,
       s.sale_date, s.line_total
FROM clean_sales s LEFT JOIN eff e ON s.order_id = e.order_id
WHERE NOT COALESCE(e.deleted, FALSE)"""


CONSOLIDATED_SALES_UPSERT_SQL = _corrections_sql(None)
AMENDMENTS_AS_OF_SQL = _corrections_sql("2025-07-01 00:00:00")

INCREMENTAL_FILE_MERGE_SQL = f"""WITH superseded AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) AS rk
    FROM source_files) WHERE rk > 1),
kept_lines AS (SELECT * FROM sale_txn WHERE file_id NOT IN (SELECT file_id FROM superseded)),
{sqltext.CLEAN_SALES.strip().replace('FROM sale_txn', 'FROM kept_lines')}
SELECT * FROM clean_sales"""
