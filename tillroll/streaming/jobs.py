"""Structured Streaming versions of the ingest, report and correction jobs.

Landed sales lines (and corrections) are read as a file stream. Every job keeps its progress and
state in a checkpoint folder, so a stopped job resumes where it was without loss or double
counting. Aggregates are order-independent (counts, exact sums, min/max of ordered structs), so
the final table does not depend on the order in which lines arrive. Give a job the folder of its
state to have it go on from there; without one it starts afresh.

Stateful aggregations run in update mode and write each batch's changed rows to an idempotent
changelog (:mod:`tillroll.streaming.changelog`); the ingest job appends de-duplicated rows to a
Parquet table through the exactly-once file sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import clean_cell, exact_sum, revenue, strip_cell, to_day, to_number
from tillroll.operators.joins import fits_broadcast
from tillroll.operators.ordering import number_rows
from tillroll.plans.cleaned import (
    cleaned_products,
    cleaned_regions,
    cleaned_sellers,
    load_clean_sales,
)
from tillroll.plans.corrections import apply_corrections
from tillroll.session import fresh_folder
from tillroll.sources.tables import (
    AMENDMENTS,
    PRODUCTS,
    REGIONS,
    SALES,
    SALES_TEXT_COLUMNS,
    SELLERS,
    read_table,
    table_path,
)
from tillroll.streaming.changelog import changelog_writer, latest_rows, run_to_end

SALE_COLUMNS = list(SALES_TEXT_COLUMNS)
# A line counts for the daily totals only if it lands within this many days of its sale day.
DAILY_LATENESS_DAYS = 3


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """A landed table, one file or a folder of many, read as a file stream with its stored schema."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # Only a path with a pattern may name a single file, so the last letter is given as one.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def typed_stream(lines: DataFrame) -> DataFrame:
    """Landed lines cleaned and typed like the batch cleaning, bookkeeping columns kept."""
    return lines.select(
        "file_id", "line_no", "ingested_at",
        clean_cell("order_id").alias("order_id"),
        clean_cell("product_id").alias("product_id"),
        to_number(clean_cell("quantity")).alias("quantity"),
        to_number(clean_cell("price")).alias("price"),
        to_day(clean_cell("sale_date")).alias("sale_date"),
        to_number(clean_cell("line_total")).alias("line_total"),
    )


def _filled() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in SALE_COLUMNS])


def ingest_sales(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append new distinct cleaned sales to ``table``; sales already appended are dropped."""
    fresh = typed_stream(lines).where(_filled()).dropDuplicates(SALE_COLUMNS).select(*SALE_COLUMNS)
    run_to_end(fresh.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def stream_ingest_sales(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The consolidated sales table after the whole landed stream has been ingested."""
    root = state or fresh_folder(spark, "stream-ingest")
    ingest_sales(table_stream(spark, tables_dir, SALES), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def daily_totals(lines: DataFrame, changelog: str, checkpoint: str) -> None:
    """Lines and revenue per sale day, skipping lines that land too long after the sale."""
    typed = typed_stream(lines).where(_filled() & F.col("sale_date").isNotNull())
    due = F.col("sale_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {DAILY_LATENESS_DAYS} DAYS")
    on_time = typed.where(F.col("ingested_at") <= due)
    totals = on_time.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(revenue("line_total", "price", "quantity")).alias("revenue"),
    )
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog)), checkpoint)


def stream_daily_sales(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Daily lines and revenue after the whole stream, late lines left out."""
    root = state or fresh_folder(spark, "stream-daily")
    daily_totals(table_stream(spark, tables_dir, SALES), f"{root}/changelog", f"{root}/checkpoint")
    return latest_rows(spark, f"{root}/changelog", ["sale_date"])


def hourly_product_counts(lines: DataFrame, changelog: str, checkpoint: str) -> None:
    """Lines and units per product per landing hour."""
    typed = typed_stream(lines).where(F.col("product_id").isNotNull())
    # Landing times have no zone, so the hour is cut without passing through the session's.
    hour = F.col("ingested_at").cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ingested_at"))
    counts = typed.groupBy(
        hour.alias("window_start"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity").alias("units"),
    )
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog)), checkpoint)


def stream_product_hourly_counts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Lines and units per product and landing hour after the whole stream."""
    root = state or fresh_folder(spark, "stream-hourly")
    hourly_product_counts(table_stream(spark, tables_dir, SALES), f"{root}/changelog", f"{root}/checkpoint")
    return latest_rows(spark, f"{root}/changelog", ["window_start", "product_id"]).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "product_id", "lines", "units"
    )


def first_arrivals(lines: DataFrame, changelog: str, checkpoint: str) -> None:
    """The earliest landed version of each order reference (landing time, file, line)."""
    typed = typed_stream(lines).where(F.col("order_id").isNotNull())
    first = typed.groupBy("order_id").agg(
        F.min(F.struct("ingested_at", "file_id", "line_no", *SALE_COLUMNS[1:])).alias("_first")
    )
    run_to_end(first.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog)), checkpoint)


def stream_first_order_arrival(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Each order reference's first landed version after the whole stream."""
    root = state or fresh_folder(spark, "stream-first-order")
    first_arrivals(table_stream(spark, tables_dir, SALES), f"{root}/changelog", f"{root}/checkpoint")
    latest = latest_rows(spark, f"{root}/changelog", ["order_id"])
    return latest.select(
        "order_id", *[F.col(f"_first.{c}").alias(c) for c in SALE_COLUMNS[1:]],
        F.col("_first.ingested_at").alias("ingested_at"),
    )


def _static_lookup_join(stream: DataFrame, lookup: DataFrame, key: str, small: bool) -> DataFrame:
    right = lookup.withColumnRenamed(key, "_rk")
    right = F.broadcast(right) if small else right
    return stream.join(right, stream[key].eqNullSafe(right["_rk"]), "left").drop("_rk")


def monthly_report_stream(spark: SparkSession, tables_dir: str, lines: DataFrame, changelog: str, checkpoint: str) -> None:
    """The monthly category statistics kept up to date from streamed lines and static lookups."""
    products = cleaned_products(read_table(spark, tables_dir, PRODUCTS))
    sellers = cleaned_sellers(read_table(spark, tables_dir, SELLERS))
    regions = cleaned_regions(read_table(spark, tables_dir, REGIONS))
    small = fits_broadcast([products, sellers, regions])
    sales = typed_stream(lines).where(_filled()).dropDuplicates(SALE_COLUMNS).select(*SALE_COLUMNS)
    enriched = _static_lookup_join(sales, products, "product_id", small[0])
    enriched = _static_lookup_join(enriched, sellers, "seller_id", small[1])
    enriched = _static_lookup_join(enriched, regions, "region", small[2])
    kept = enriched.where(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
    stats = kept.groupBy("category", F.month("sale_date").alias("month")).agg(
        exact_sum("price").alias("_sum"),
        F.count("price").alias("count"),
        F.max("price").alias("max"),
    )
    run_to_end(stats.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog)), checkpoint)


def stream_monthly_category_report(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The monthly category report after the whole stream, in report order."""
    root = state or fresh_folder(spark, "stream-monthly")
    monthly_report_stream(spark, tables_dir, table_stream(spark, tables_dir, SALES), f"{root}/changelog", f"{root}/checkpoint")
    latest = latest_rows(spark, f"{root}/changelog", ["category", "month"]).select(
        "category", "month", F.col("_sum").alias("sum"), "count", "max"
    )
    return number_rows(latest, [F.col("month"), F.col("sum"), F.col("category")])


def amendment_corrections(amendments: DataFrame, changelog: str, checkpoint: str) -> None:
    """Per order, the effective correction over every amendment seen so far."""
    cleaned = amendments.select(
        "amend_id",
        clean_cell("order_id").alias("order_id"),
        F.lower(strip_cell("op")).alias("op"),
        to_number(clean_cell("quantity")).alias("quantity"),
        to_number(clean_cell("price")).alias("price"),
        "changed_at",
    ).where(F.col("op").isin("upsert", "delete") & F.col("order_id").isNotNull())

    def latest(value: str) -> Column:
        return F.max(
            F.when(
                (F.col("op") == "upsert") & F.col(value).isNotNull(),
                F.struct("changed_at", "amend_id", F.col(value).alias("v")),
            )
        )

    effective = cleaned.groupBy("order_id").agg(
        F.max(F.col("op") == "delete").alias("_deleted"),
        latest("quantity").alias("_q"),
        latest("price").alias("_p"),
    )
    run_to_end(effective.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog)), checkpoint)


def stream_amendment_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The consolidated sales after every streamed correction has been merged."""
    root = state or fresh_folder(spark, "stream-amendments")
    amendment_corrections(table_stream(spark, tables_dir, AMENDMENTS), f"{root}/changelog", f"{root}/checkpoint")
    corrections = latest_rows(spark, f"{root}/changelog", ["order_id"]).select(
        "order_id", "_deleted", F.col("_q.v").alias("_quantity"), F.col("_p.v").alias("_price")
    )
    return apply_corrections(load_clean_sales(spark, tables_dir), corrections)


def _stream_sql():
    from tillroll.plans import sqltext

    filled = """NOT (order_id IS NULL AND product_id IS NULL AND quantity IS NULL AND price IS NULL
                 AND sale_date IS NULL AND line_total IS NULL)"""
    daily = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT sale_date, count(*) AS lines, {sqltext.money_sum(sqltext.revenue())} AS revenue
FROM sales_typed WHERE {filled} AND sale_date IS NOT NULL
  AND ingested_at <= CAST(sale_date AS TIMESTAMP) + INTERVAL {DAILY_LATENESS_DAYS} DAY
GROUP BY sale_date"""
    hourly = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT date_trunc('hour', ingested_at) AS window_start, product_id, count(*) AS lines,
       {sqltext.money_sum('quantity')} AS units
FROM sales_typed WHERE product_id IS NOT NULL GROUP BY ALL"""
    first = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT order_id, f.product_id, f.quantity, f.price, f.sale_date, f.line_total, f.ingested_at FROM (
  SELECT order_id, arg_min(struct_pack(product_id, quantity, price, sale_date, line_total, ingested_at),
                           (ingested_at, file_id, line_no, product_id, quantity, price, sale_date, line_total)) AS f
  FROM sales_typed WHERE order_id IS NOT NULL GROUP BY order_id)"""
    return daily, hourly, first


STREAM_DAILY_SALES_SQL, STREAM_PRODUCT_HOURLY_COUNTS_SQL, STREAM_FIRST_ORDER_ARRIVAL_SQL = _stream_sql()
