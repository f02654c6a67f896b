"""Audits of the landed sales lines before and during cleaning.

These jobs look at every landed line, repeats included: how cells trim, which become null, which
cannot be typed, which lines are blank or duplicates, and how late lines land. Every job is a
projection plus at most a couple of aggregations keyed by column, file or line, so no group is
ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import (
    DECIMAL_NUMERAL,
    INTEGER_NUMERAL,
    clean_cell,
    day_fails,
    number_fails,
    strip_cell,
)
from tillroll.operators.cleaning import type_cells
from tillroll.plans import sqltext
from tillroll.plans.cleaned import SALES_DAYS, SALES_NUMBERS
from tillroll.sources.tables import SALES, SALES_TEXT_COLUMNS, read_table

# Order in which failing columns are named in a quarantine reason.
TYPED_COLUMNS_ORDER = ("quantity", "price", "sale_date", "line_total")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES, spread=True)


def _stack(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows)).alias("s")


def trimmed_lines(landed: DataFrame) -> DataFrame:
    """Every landed line with its six text cells stripped of outer white space."""
    return landed.select(
        "file_id", "line_no", *[strip_cell(c).alias(c) for c in SALES_TEXT_COLUMNS]
    )


def cleaned_lines(landed: DataFrame) -> DataFrame:
    """Every landed line with its text cells stripped and null tokens turned to null."""
    return landed.select(
        "file_id", "line_no", "ingested_at", *[clean_cell(c).alias(c) for c in SALES_TEXT_COLUMNS]
    )


def _any_filled() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in SALES_TEXT_COLUMNS])


def failure_reason() -> Column:
    """Comma-separated names of cleaned cells that hold text which cannot be typed."""
    checks = {
        "quantity": number_fails("quantity"),
        "price": number_fails("price"),
        "sale_date": day_fails("sale_date"),
        "line_total": number_fails("line_total"),
    }
    return F.concat_ws(",", *[F.when(checks[c], F.lit(c)) for c in TYPED_COLUMNS_ORDER])


def trim_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with outer white space stripped from each text cell; nothing else changes."""
    return trimmed_lines(_landed(spark, tables_dir))


def blank_row_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines, cleaned but untyped, that keep at least one filled cell."""
    return cleaned_lines(_landed(spark, tables_dir)).where(_any_filled()).drop("ingested_at")


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column: cells already null, and cells turned null by the null-token rule."""
    landed = _landed(spark, tables_dir)
    aggs = []
    for c in SALES_TEXT_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}_raw"),
            F.count_if(F.col(c).isNotNull() & clean_cell(c).isNull()).alias(f"{c}_token"),
        ]
    counts = landed.agg(*aggs)
    return counts.select(
        _stack([
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_raw").cast("bigint").alias("raw_nulls"),
                F.col(f"{c}_token").cast("bigint").alias("token_nulls"),
            )
            for c in SALES_TEXT_COLUMNS
        ])
    ).select("s.*")


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type a schema-less reader would give each column, from all its cleaned values."""
    cells = cleaned_lines(_landed(spark, tables_dir))
    aggs = []
    for c in SALES_TEXT_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}_n"),
            F.count_if(v.rlike(INTEGER_NUMERAL)).alias(f"{c}_int"),
            F.count_if(v.rlike(DECIMAL_NUMERAL)).alias(f"{c}_dec"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"{c}_bool"),
        ]
    counts = cells.agg(*aggs)

    def kind(c: str) -> Column:
        n = F.col(f"{c}_n")
        return (
            F.when(n == 0, "double")
            .when(F.col(f"{c}_int") == n, "bigint")
            .when(F.col(f"{c}_dec") == n, "double")
            .when(F.col(f"{c}_bool") == n, "boolean")
            .otherwise("string")
        )

    return counts.select(
        _stack([F.struct(F.lit(c).alias("column_name"), kind(c).alias("inferred_type")) for c in SALES_TEXT_COLUMNS])
    ).select("s.*")


def typed_lines(landed: DataFrame) -> DataFrame:
    """Every landed line, cleaned and typed, with its file, line number and landing time."""
    return type_cells(cleaned_lines(landed), SALES_NUMBERS, SALES_DAYS)


def duplicate_sales_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed sales that occur on two or more landed lines, with copies and files."""
    typed = typed_lines(_landed(spark, tables_dir)).where(_any_filled())
    return (
        typed.groupBy(*SALES_TEXT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("files"))
        .where(F.col("copies") >= 2)
    )


def quarantined_lines(landed: DataFrame) -> DataFrame:
    """Landed lines, raw cells kept, that hold a cell which cannot be typed, with the reason."""
    cells = landed.select(
        "*", *[clean_cell(c).alias(f"_c_{c}") for c in TYPED_COLUMNS_ORDER]
    )
    reason = F.concat_ws(
        ",",
        *[
            F.when(
                day_fails(f"_c_{c}") if c == "sale_date" else number_fails(f"_c_{c}"), F.lit(c)
            )
            for c in TYPED_COLUMNS_ORDER
        ],
    )
    return (
        cells.withColumn("reason", reason)
        .where(F.col("reason") != "")
        .drop(*[f"_c_{c}" for c in TYPED_COLUMNS_ORDER])
    )


def quarantine_bad_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed line with an untypable number or date cell, naming those columns."""
    bad = quarantined_lines(_landed(spark, tables_dir))
    return bad.select("file_id", "line_no", "reason").dropDuplicates(["file_id", "line_no"])


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, blank, untypable, duplicates of earlier lines, and kept."""
    landed = _landed(spark, tables_dir)
    lines = _line_flags(landed)
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("bad").alias("bad_lines"),
        F.count_if(~F.col("blank")).alias("_filled"),
    )
    firsts = (
        lines.where(~F.col("blank"))
        .groupBy(*SALES_TEXT_COLUMNS)
        .agg(F.min(F.struct("file_id", "line_no")).alias("_first"))
        .groupBy(F.col("_first.file_id").alias("file_id"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    audit = per_file.join(firsts, "file_id", "left").withColumn(
        "duplicate_lines", F.col("_filled") - F.coalesce(F.col("_firsts"), F.lit(0))
    )
    return audit.select(
        "file_id",
        F.col("lines").cast("bigint"),
        F.col("blank_lines").cast("bigint"),
        F.col("bad_lines").cast("bigint"),
        F.col("duplicate_lines").cast("bigint"),
        (F.col("lines") - F.col("blank_lines") - F.col("duplicate_lines")).cast("bigint").alias("kept_lines"),
    )


def _line_flags(landed: DataFrame) -> DataFrame:
    """One row per distinct landed line: typed value, blank flag and untypable flag.

    Rows equal in (file_id, line_no) are copies of one line, so one of them stands for it.
    """
    cells = cleaned_lines(landed).dropDuplicates(["file_id", "line_no"])
    flagged = cells.select(
        "file_id", "line_no", *SALES_TEXT_COLUMNS,
        (~_any_filled()).alias("blank"),
        (failure_reason() != "").alias("bad"),
    )
    return type_cells(flagged, SALES_NUMBERS, SALES_DAYS)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month: landed lines, lines landing over 30 days after the sale day, and share."""
    typed = typed_lines(_landed(spark, tables_dir)).where(F.col("sale_date").isNotNull())
    due = F.col("sale_date").cast("timestamp_ntz") + F.expr("INTERVAL 30 DAYS")
    return (
        typed.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("ingested_at") > due).alias("late_lines"),
        )
        .select(
            "year", "month", F.col("lines").cast("bigint"), F.col("late_lines").cast("bigint"),
            (F.col("late_lines") / F.col("lines")).alias("late_share"),
        )
    )


TRIM_TEXT_CELLS_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"{sqltext.strip(c)} AS {c}" for c in SALES_TEXT_COLUMNS
) + " FROM sale_txn"

BLANK_ROW_FILTER_SQL = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT file_id, line_no, order_id, product_id, quantity, price, sale_date, line_total FROM sales_cells
WHERE NOT (order_id IS NULL AND product_id IS NULL AND quantity IS NULL AND price IS NULL
           AND sale_date IS NULL AND line_total IS NULL)"""

NULL_TOKEN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({sqltext.clean(c)}) IS NULL) AS token_nulls FROM sale_txn"
    for c in SALES_TEXT_COLUMNS
)

INFER_COLUMN_TYPES_SQL = f"WITH {sqltext.SALES_CELLS.strip()} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CASE
      WHEN count({c}) = 0 THEN 'double'
      WHEN count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+')) = count({c}) THEN 'bigint'
      WHEN count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')) = count({c}) THEN 'double'
      WHEN count(*) FILTER (WHERE lower({c}) IN ('true', 'false')) = count({c}) THEN 'boolean'
      ELSE 'string' END AS inferred_type FROM sales_cells"""
    for c in SALES_TEXT_COLUMNS
)

DUPLICATE_SALES_GROUPS_SQL = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT order_id, product_id, quantity, price, sale_date, line_total,
       count(*) AS copies, count(DISTINCT file_id) AS files
FROM sales_typed
WHERE NOT (order_id IS NULL AND product_id IS NULL AND quantity IS NULL AND price IS NULL
           AND sale_date IS NULL AND line_total IS NULL)
GROUP BY ALL HAVING count(*) >= 2"""

_FAILS = {
    "quantity": "quantity IS NOT NULL AND NOT regexp_full_match(quantity, '[+-]?[0-9]+(\\.[0-9]+)?')",
    "price": "price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?[0-9]+(\\.[0-9]+)?')",
    "sale_date": f"sale_date IS NOT NULL AND ({sqltext.day('sale_date')}) IS NULL",
    "line_total": "line_total IS NOT NULL AND NOT regexp_full_match(line_total, '[+-]?[0-9]+(\\.[0-9]+)?')",
}
_REASON_SQL = "concat_ws(',', " + ", ".join(
    f"CASE WHEN {_FAILS[c]} THEN '{c}' END" for c in TYPED_COLUMNS_ORDER
) + ")"

QUARANTINE_BAD_SALES_SQL = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT DISTINCT file_id, line_no, {_REASON_SQL} AS reason FROM sales_cells
WHERE {_REASON_SQL} <> ''"""

FILE_LOAD_AUDIT_SQL = f"""WITH {sqltext.SALES_CELLS.strip()},
lines AS (
  SELECT DISTINCT c.file_id, c.line_no,
    (c.order_id IS NULL AND c.product_id IS NULL AND c.quantity IS NULL AND c.price IS NULL
     AND c.sale_date IS NULL AND c.line_total IS NULL) AS blank,
    {_REASON_SQL} <> '' AS bad
  FROM sales_cells c
),
typed AS (SELECT DISTINCT file_id, line_no, order_id, product_id, quantity, price, sale_date, line_total FROM sales_typed),
flagged AS (SELECT l.*, t.order_id, t.product_id, t.quantity, t.price, t.sale_date, t.line_total
            FROM lines l JOIN typed t USING (file_id, line_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id, quantity, price, sale_date, line_total
                               ORDER BY file_id, line_no) AS rn
  FROM flagged WHERE NOT blank
)
SELECT l.file_id, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE bad) AS bad_lines,
       COALESCE(max(d.dups), 0) AS duplicate_lines,
       count(*) - count(*) FILTER (WHERE blank) - COALESCE(max(d.dups), 0) AS kept_lines
FROM lines l
LEFT JOIN (SELECT file_id, count(*) AS dups FROM ranked WHERE rn > 1 GROUP BY file_id) d USING (file_id)
GROUP BY l.file_id"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE ingested_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late_lines,
       count(*) FILTER (WHERE ingested_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 30 DAY) / count(*) AS late_share
FROM sales_typed WHERE sale_date IS NOT NULL GROUP BY ALL"""
