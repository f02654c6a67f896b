"""Building blocks of the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL over the landed tables, registered as
views under their own names. Tests run it in DuckDB and compare it with the Spark job. These
helpers spell the cleaning rules of :mod:`tillroll.functions.text` in DuckDB's dialect.
"""

from __future__ import annotations

from tillroll.functions.text import NULL_TOKENS, WHITESPACE_CODE_POINTS

WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS) + ")"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    return f"CASE WHEN {strip(x)} IN ({TOKENS}) THEN NULL ELSE {strip(x)} END"


def number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END"


def day(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left({x}, 4) <> '0000' "
        f"THEN TRY_CAST({x} AS DATE) END"
    )


def money_sum(x: str) -> str:
    return f"CAST(COALESCE(SUM(CAST({x} AS DECIMAL(38,6))), 0) AS DOUBLE)"


def revenue(t: str = "") -> str:
    p = f"{t}." if t else ""
    return f"COALESCE({p}line_total, {p}price * {p}quantity)"


SALES_CELLS = f"""
sales_cells AS (
  SELECT file_id, line_no, ingested_at,
         {clean('order_id')} AS order_id, {clean('product_id')} AS product_id,
         {clean('quantity')} AS quantity, {clean('price')} AS price,
         {clean('sale_date')} AS sale_date, {clean('line_total')} AS line_total
  FROM sale_txn
),
sales_typed AS (
  SELECT file_id, line_no, ingested_at, order_id, product_id,
         {number('quantity')} AS quantity, {number('price')} AS price,
         {day('sale_date')} AS sale_date, {number('line_total')} AS line_total
  FROM sales_cells
)"""

CLEAN_SALES = f"""{SALES_CELLS},
clean_sales AS (
  SELECT DISTINCT order_id, product_id, quantity, price, sale_date, line_total
  FROM sales_typed
  WHERE NOT (order_id IS NULL AND product_id IS NULL AND quantity IS NULL AND price IS NULL
             AND sale_date IS NULL AND line_total IS NULL)
)"""

CLEAN_LOOKUPS = f"""
clean_products AS (
  SELECT DISTINCT * FROM (
    SELECT {clean('product_id')} AS product_id, {clean('product_name')} AS product_name,
           {clean('category')} AS category, {clean('seller_id')} AS seller_id
    FROM product_catalog)
  WHERE NOT (product_id IS NULL AND product_name IS NULL AND category IS NULL AND seller_id IS NULL)
),
clean_sellers AS (
  SELECT DISTINCT * FROM (
    SELECT {clean('seller_id')} AS seller_id, {clean('seller_name')} AS seller_name,
           {clean('region')} AS region
    FROM seller_directory)
  WHERE NOT (seller_id IS NULL AND seller_name IS NULL AND region IS NULL)
),
clean_regions AS (
  SELECT DISTINCT * FROM (
    SELECT {clean('region')} AS region, {clean('manager')} AS manager FROM region_managers)
  WHERE NOT (region IS NULL AND manager IS NULL)
)"""

ENRICHED = f"""{CLEAN_SALES},{CLEAN_LOOKUPS},
enriched AS (
  SELECT s.order_id, s.product_id, s.quantity, s.price, s.sale_date, s.line_total,
         p.product_name, p.category, p.seller_id, d.seller_name, d.region, r.manager
  FROM clean_sales s
  LEFT JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN clean_sellers d ON p.seller_id IS NOT DISTINCT FROM d.seller_id
  LEFT JOIN clean_regions r ON d.region IS NOT DISTINCT FROM r.region
)"""

ENRICHED_SELECT = f"WITH {ENRICHED.strip()} SELECT * FROM enriched"
