"""Operators on small rows built here, odd rows included (nulls, padding, tokens, repeats)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import WHITESPACE, clean_cell, exact_sum, to_day, to_number
from tillroll.operators.aggregates import pivot_cells
from tillroll.operators.cleaning import clean_table
from tillroll.operators.joins import discover_keys, enrich, lookup_join
from tillroll.operators.ordering import number_rows, running_totals
from tillroll.plans.cell_repairs import repaired_sales, unread_cells
from tillroll.plans.cleaned import cleaned_sales


def test_cell_cleaning_rules(spark):
    rows = [
        (" 12.5　",), ("\t",), ("NA",), (" null ",), ("12,50",), ("$1",), ("007",), (None,),
        ("2025-02-30",), ("2025-01-05",), ("+3",), ("-0.50",),
    ]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(
        clean_cell("v").alias("c"), to_number(clean_cell("v")).alias("n"), to_day(clean_cell("v")).alias("d")
    ).collect()
    assert [r["c"] for r in got] == [
        "12.5", None, None, None, "12,50", "$1", "007", None, "2025-02-30", "2025-01-05", "+3", "-0.50",
    ]
    assert [r["n"] for r in got] == [12.5, None, None, None, None, None, 7.0, None, None, None, 3.0, -0.5]
    assert [str(r["d"]) if r["d"] else None for r in got][8:10] == [None, "2025-01-05"]


def test_all_29_whitespace_characters_are_stripped(spark):
    padded = WHITESPACE + "x y" + WHITESPACE
    got = spark.createDataFrame([(padded,)], "v string").select(clean_cell("v")).first()[0]
    assert got == "x y"


def test_clean_table_drops_blank_and_duplicate_rows(spark):
    # Made-up rows: a padded duplicate, a 10.0 versus 10.00 duplicate and a blank row.
    rows = [
        ("A1", "K1", "2", "10.00"), ("A1", " K1 ", "2", "10.0"), (" ", "NA", None, "n/a"),
        ("A2", None, "1", "x"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").toDF(" order_id ", "sku", "qty", "price")
    cleaned = clean_table(df, numbers=["qty", "price"]).collect()
    assert sorted(tuple(r) for r in cleaned) == [("A1", "K1", 2.0, 10.0), ("A2", None, 1.0, None)]


def test_clean_table_rejects_names_equal_after_folding(spark):
    df = spark.createDataFrame([("a", "b")], "`Price` string, `price ` string")
    with pytest.raises(ValueError):
        clean_table(df)


def _chain(spark):
    # Made-up sales and a catalog with a null key and a repeated key.
    sales = spark.createDataFrame(
        [("A1", "K1", 10.0), ("A2", None, 9.0), ("A3", "K9", 7.0), ("A4", "K2", 1.0)],
        "order_id string, sku string, price double",
    )
    items = spark.createDataFrame(
        [("K1", "Tools", "Kim"), (None, "Misc", "Lee"), ("K2", "Books", "Kim"), ("K2", "Toys", "Max")],
        "sku string, category string, seller string",
    )
    return sales, items


def test_lookup_join_matches_nulls_keeps_unmatched_and_multiplies(spark):
    sales, items = _chain(spark)
    got = sorted(tuple(r) for r in lookup_join(sales, items, "sku").collect())
    assert got == [
        ("A1", "K1", 10.0, "Tools", "Kim"),
        ("A2", None, 9.0, "Misc", "Lee"),
        ("A3", "K9", 7.0, None, None),
        ("A4", "K2", 1.0, "Books", "Kim"),
        ("A4", "K2", 1.0, "Toys", "Max"),
    ]


def test_salted_shuffle_join_equals_broadcast_join(spark):
    sales, items = _chain(spark)
    hot = sales.unionByName(
        spark.range(300).select(
            F.concat(F.lit("H"), F.col("id").cast("string")).alias("order_id"),
            F.lit("K2").alias("sku"), (F.col("id") * 1.0).alias("price"),
        )
    )
    broadcast = lookup_join(hot, items, "sku")
    salted = lookup_join(hot, items, "sku", broadcast=False, rows_per_task=50)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, broadcast.collect()))


def test_key_discovery_errors_name_the_pair(spark):
    with pytest.raises(ValueError, match="share no column"):
        discover_keys([("a", ["x"]), ("b", ["y"])])
    with pytest.raises(ValueError, match="several"):
        discover_keys([("a", ["x", "y"]), ("b", ["y", "x"])])
    assert discover_keys([("a", ["x"])]) == []


def test_join_suffixes_and_suffixed_key_lookup(spark):
    left = spark.createDataFrame([("k", "n1")], "key string, note string")
    right = spark.createDataFrame([("k", "n2", "r")], "key string, note string, extra string")
    joined = enrich([left, right], discover_keys([("l", ["key", "note"]), ("r", ["key", "note", "extra"])], ["key"]))
    assert joined.columns == ["key", "note_x", "note_y", "extra"]


def test_pivot_cells_zero_fill_and_margins(spark):
    rows = [("Kim", "Tools", 10.0), ("Kim", "Books", 2.0), ("Lee", "Tools", None), ("Max", None, 5.0)]
    df = spark.createDataFrame(rows, "seller string, category string, price double")
    long_form, values = pivot_cells(df, "seller", "category", F.col("price"))
    got = {(r[0], r[1]): r[2] for r in long_form.collect()}
    assert values == ["Books", "Tools"]
    assert got == {
        ("Kim", "Books"): 2.0, ("Kim", "Tools"): 10.0, ("Lee", "Books"): 0.0, ("Lee", "Tools"): 0.0,
        ("Kim", "All"): 12.0, ("Lee", "All"): 0.0, ("All", "Books"): 2.0, ("All", "Tools"): 10.0,
        ("All", "All"): 12.0,
    }


def test_pivot_rejects_the_margin_label(spark):
    df = spark.createDataFrame([("All", "Tools", 1.0)], "seller string, category string, price double")
    with pytest.raises(Exception):
        pivot_cells(df, "seller", "category", F.col("price"))


def test_number_rows_and_running_totals_match_brute_force(spark):
    values = [(f"p{i:03d}", float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(values, "product string, revenue double").repartition(7)
    order = [F.col("revenue").desc(), F.col("product").asc()]
    numbered = {r["product"]: r["row_num"] for r in number_rows(df, order).collect()}
    expected = sorted(values, key=lambda v: (-v[1], v[0]))
    assert numbered == {p: i + 1 for i, (p, _) in enumerate(expected)}
    money = df.withColumn("revenue", F.col("revenue").cast("decimal(38,6)"))
    running = {r["product"]: float(r["run"]) for r in running_totals(money, order, "revenue", "pos", "run").collect()}
    total = 0.0
    for p, v in expected:
        total += v
        assert running[p] == total


def test_sums_keep_small_and_large_amounts(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "x double").agg(exact_sum("x")).first()[0]

    assert total(*[0.1] * 10) == 1.0
    assert total(*[0.0000004] * 3) == pytest.approx(0.0000012)
    assert total(1e33, 2.5) == pytest.approx(1e33)
    assert total(None) == 0.0


def test_rows_without_a_key_stay_in_a_shuffle_join(spark):
    sales, items = _chain(spark)
    found = lookup_join(sales, items, "sku", match_nulls=False, broadcast=False, rows_per_task=1)
    assert sorted((r.order_id, r.category) for r in found.collect() if r.order_id != "A4") == [("A1", "Tools"), ("A2", None), ("A3", None)]


def test_text_keys_do_not_join_numbers(spark):
    numbers = spark.createDataFrame([(7, "x")], "sku int, name string")
    with pytest.raises(ValueError, match="text on one side"):
        lookup_join(_chain(spark)[0], numbers, "sku")


def test_a_suffixed_key_is_taken_from_the_table_joined_last(spark):
    fact = spark.createDataFrame([("p1", "old")], "product string, seller string")
    products = spark.createDataFrame([("p1", "new")], "product string, seller string")
    sellers = spark.createDataFrame([("old", "Ana"), ("new", "Bea")], "seller string, name string")
    steps = discover_keys([("f", fact.columns), ("p", products.columns), ("s", sellers.columns)], ["product", "seller"])
    assert enrich([fact, products, sellers], steps).first()["name"] == "Bea"


@pytest.mark.parametrize("job", [cleaned_sales, repaired_sales, unread_cells])
def test_the_code_of_a_pass_over_all_sales_is_compiled(spark, capsys, job):
    """Java never compiles a method of more than 8,000 bytes, and running one takes many times longer."""
    schema = "file_id long, line_no long, order_id string, product_id string, quantity string, price string, sale_date string, line_total string"
    lines = spark.createDataFrame([(1, 1, "O1", "P1", "2", "1,50", "2025-01-02", None)], schema)  # a made-up sale
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # plans are otherwise generated only as they run
    try:
        job(lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
