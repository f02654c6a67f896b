"""Sales without a product id match every product without one; reports on them don't join these pairs row by row."""

from __future__ import annotations

import tempfile
from pathlib import Path

from tests.conftest import assert_same_rows
from tillroll.operators.joins import JoinStep, enrich
from tillroll.plans import enriched_analytics
from tillroll.plans.reports import Roles, chain_cells, report_cells


def test_summed_chain_equals_the_joined_one(spark):
    sales = spark.range(300).selectExpr(  # made-up sales, two thirds of them without a product id
        "IF(id % 3 = 0, concat('P', id % 7), NULL) AS product_id", "id / 4 AS price", "1.0D AS quantity",
        "CAST(NULL AS DOUBLE) AS line_total", "date_add(DATE '2025-01-01', CAST(id AS INT)) AS sale_date",
    )
    products = spark.range(40).selectExpr("IF(id < 5, concat('P', id), NULL) AS product_id", "concat('C', id % 3) AS category", "concat('S', id % 4) AS seller_name")
    steps = [JoinStep("product_id", "product_id")]
    for measure in ("price", "revenue"):
        cells = chain_cells([sales, products], steps, Roles(), measure)
        assert "_count" in cells._jdf.queryExecution().analyzed().toString()  # sums are what is joined
        assert_same_rows(cells.collect(), report_cells(enrich([sales, products], steps), Roles(), measure).collect())


def test_samples_are_whole_where_many_rows_match_many(spark):
    folder = Path(tempfile.mkdtemp(prefix="samples-"))
    tables = {  # made-up tables: 60 sales and 50 products without an id give 3,000 rows
        "sale_txn": spark.range(61).selectExpr(
            "concat('O', id) AS order_id", "IF(id = 60, 'P1', NULL) AS product_id", "'1' AS quantity", "'2' AS price", "'2025-01-02' AS sale_date", "'2' AS line_total"),
        "product_catalog": spark.range(51).selectExpr(
            "IF(id = 50, 'P1', NULL) AS product_id", "concat('N', id) AS product_name", "IF(id = 50, 'Rare', 'Usual') AS category", "'S1' AS seller_id"),
        "seller_directory": spark.sql("SELECT 'S1' AS seller_id, 'Kim' AS seller_name, 'R' AS region"),
        "region_managers": spark.sql("SELECT 'R' AS region, 'Lee' AS manager"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    sample = enriched_analytics.sample_sales_per_category(spark, str(folder))
    assert {r.category: r["count"] for r in sample.groupBy("category").count().collect()} == {"Usual": 200, "Rare": 1}
    assert sample.distinct().count() == 201
