"""Recovering number and date cells that the plain cleaning can't read.

People write prices with currency signs and decimal commas, and dates day first or with a time. A cell that the
cleaning reads is never touched. Of the others, those that a rule fits are repaired and listed, and the rest are null
in the sales table and kept in quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import ISO_DAY, WHITESPACE, WHITESPACE_CODE_POINTS, clean_cell, day_fails, number_fails, to_day, to_number
from tillroll.operators.cleaning import distinct_filled, nullify_cells, type_cells
from tillroll.plans import sqltext
from tillroll.plans.cleaned import SALES_DAYS, SALES_NUMBERS
from tillroll.plans.corrections import stored
from tillroll.sources.tables import SALES, SALES_TEXT_COLUMNS, read_table

CURRENCY_SIGNS = "$€£"
# A currency sign before the number, after its leading sign if it has one; and one behind the number.
SIGN_BEFORE = f"^([+-]?)[{CURRENCY_SIGNS}][{WHITESPACE}]*"
SIGN_BEHIND = f"[{WHITESPACE}]*[{CURRENCY_SIGNS}]$"
# The only comma or point of a number, with one or two digits behind it.
DECIMAL_COMMA = "^([^,.]*),([0-9]{1,2})$"
DAY_FIRST = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
DAY_WITH_TIME = "^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def plain_numeral(c: Column) -> Column:
    """The text of a cleaned number cell; one that is no numeral loses one currency sign and its decimal comma."""
    before = F.regexp_replace(c, SIGN_BEFORE, "$1")
    bare = F.when(before != c, before).otherwise(F.regexp_replace(c, SIGN_BEHIND, ""))
    return F.when(number_fails(c), F.regexp_replace(bare, DECIMAL_COMMA, "$1.$2")).otherwise(c)


def plain_day(c: Column) -> Column:
    """The text of a cleaned day cell, as yyyy-MM-dd if it is written dd/MM/yyyy or followed by a time."""
    return F.when(~c.rlike(ISO_DAY), F.regexp_replace(F.regexp_replace(c, DAY_FIRST, "$3-$2-$1"), DAY_WITH_TIME, "$1")).otherwise(c)


def repaired_number(c: Column) -> Column:
    """A cleaned cell as a number, read without one currency sign and with a decimal comma where it has them."""
    return to_number(plain_numeral(c))


def repaired_day(c: Column) -> Column:
    """A cleaned cell as a day, also if it is written dd/MM/yyyy or followed by a time."""
    return to_day(plain_day(c))


def repaired_sales(lines: DataFrame) -> DataFrame:
    """Distinct sales of the landed lines, unreadable cells repaired where possible and null elsewhere."""
    plain = {c: plain_numeral(F.col(c)) for c in SALES_NUMBERS} | {c: plain_day(F.col(c)) for c in SALES_DAYS}
    # Texts are made plain before they are typed, so that each repair is written and worked out once.
    return distinct_filled(type_cells(nullify_cells(lines.select(*SALES_TEXT_COLUMNS)).withColumns(plain), SALES_NUMBERS, SALES_DAYS))


def unread_cells(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, column, raw, repaired): every cell that the plain cleaning can't read.

    ``repaired`` is the value found for it, as text, or null.
    """
    def cell(name: str) -> Column:
        cleaned = F.col(f"_{name}")
        fails = day_fails(cleaned) if name in SALES_DAYS else number_fails(cleaned)
        return F.when(fails, F.struct(F.lit(name).alias("column"), F.col(name).alias("raw"), cleaned.alias("_cleaned")))

    names = (*SALES_NUMBERS, *SALES_DAYS)
    cleaned = lines.select("file_id", "line_no", *names, *(clean_cell(c).alias(f"_{c}") for c in names))
    cells = cleaned.select("file_id", "line_no", F.explode(F.array_compact(F.array(*map(cell, names)))).alias("cell"))
    day, number = repaired_day(F.col("cell._cleaned")).cast("string"), repaired_number(F.col("cell._cleaned")).cast("string")
    repaired = F.when(F.col("cell.column").isin(*SALES_DAYS), day).otherwise(number)
    return cells.select("file_id", "line_no", "cell.column", "cell.raw", repaired.alias("repaired")).distinct()


def repaired_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the repaired sales, and beside them the tables ``repaired_cells`` and ``unreadable_cells``.

    Both are parts of ``unread_cells``, which is stored first so that the lines are searched only once for them.
    """
    lines = read_table(spark, tables_dir, SALES, spread=True)
    unread = stored(spark, tables_dir, "unread_cells", (SALES,), lambda: unread_cells(lines))
    stored(spark, tables_dir, "repaired_cells", (SALES,), lambda: unread.where("repaired IS NOT NULL"))
    stored(spark, tables_dir, "unreadable_cells", (SALES,), lambda: unread.where("repaired IS NULL").drop("repaired"))
    return stored(spark, tables_dir, "repaired_sales", (SALES,), lambda: repaired_sales(lines))


def _number_sql(c: str) -> str:
    space = "[" + "".join(f"\\x{{{p:x}}}" for p in WHITESPACE_CODE_POINTS) + "]*"
    bare = f"""CASE WHEN regexp_matches({c}, '^[+-]?[{CURRENCY_SIGNS}]') THEN regexp_replace({c}, '^([+-]?)[{CURRENCY_SIGNS}]{space}', '\\1')
      ELSE regexp_replace({c}, '{space}[{CURRENCY_SIGNS}]$', '') END"""
    pointed = f"regexp_replace({bare}, '^([^,.]*),([0-9]{{1,2}})$', '\\1.\\2')"
    return f"COALESCE({sqltext.number(c)}, (SELECT {sqltext.number('v')} FROM (SELECT {pointed} AS v)))"


_DAY_SQL = f"""COALESCE({sqltext.day('sale_date')},
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND right(sale_date, 4) <> '0000'
      THEN TRY_CAST(right(sale_date, 4) || '-' || sale_date[4:5] || '-' || sale_date[1:2] AS DATE) END,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      AND left(sale_date, 4) <> '0000' THEN TRY_CAST(left(sale_date, 10) AS DATE) END)"""

REPAIRED_SALES_BUILD_SQL = f"""WITH {sqltext.SALES_CELLS.strip()}
SELECT DISTINCT * FROM (
  SELECT order_id, product_id, {_number_sql('quantity')} AS quantity, {_number_sql('price')} AS price,
    {_DAY_SQL} AS sale_date, {_number_sql('line_total')} AS line_total
  FROM sales_cells) s
WHERE NOT (order_id IS NULL AND product_id IS NULL AND quantity IS NULL AND price IS NULL AND sale_date IS NULL AND line_total IS NULL)"""
