"""Jobs that start from CSV files: loading uploads with broken records, and all reports from one folder per source."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import number_rows
from tillroll.plans.cleaned import cleaned_products, cleaned_sales
from tillroll.plans.report_job import MONTHLY, file_sources, read_report, run_report_job
from tillroll.plans.reports import Roles
from tillroll.sources.files import csv_records, loaded, set_apart
from tillroll.sources.versions import Versions, files_fingerprint


def _ingest(spark: SparkSession, paths: str | Sequence[str], root: str, name: str, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    tables = Versions(spark, root)
    mark = files_fingerprint(spark, *([paths] if isinstance(paths, str) else paths))
    records = csv_records(spark, paths, multi_line=True, name=name)
    tables.publish_table("broken_records", mark, set_apart(records))
    return tables.publish_table(name, mark, clean(loaded(records)))


def ingest_sales_files(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Load sales files into the table ``sales`` under ``root``: cleaned, typed and one row per distinct sale.

    Files have the columns of the landed sales lines, in any order. A record with too few fields gets nulls for
    the rest. One with too many is not loaded; its file and raw text go to the table ``broken_records``.
    Loading the same files again changes nothing.
    """
    return _ingest(spark, paths, root, "sales", cleaned_sales)


def ingest_catalog_files(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Load catalog files of any spreadsheet program into the table ``products`` under ``root``, as sales are loaded."""
    return _ingest(spark, paths, root, "products", cleaned_products)


def monthly_report_of_folders(
    spark: SparkSession, folders: Mapping[str, str], roles: Roles, typed: Collection[str], root: str
) -> DataFrame:
    """Make all reports from CSV files and return the monthly one as it was written, rows numbered in its order.

    ``folders`` names each source's files, in the order in which sources are joined; ``typed`` names the
    columns that aren't text.
    """
    sources = file_sources(spark, folders, roles.date_format, typed, multi_line=True)
    run_report_job(spark, sources, roles, root)
    schema = "category string, month int, sum double, count bigint, max double"
    written = read_report(spark, Versions(spark, root).path(MONTHLY), schema)
    return number_rows(written, [F.col("month"), F.col("sum"), F.col("category")])
