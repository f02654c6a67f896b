"""Learned models: held-out quality of the classifier and the shape of the other models' output."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.models import learned
from tillroll.plans.catalog import canonical_labels
from tillroll.plans.cleaned import cleaned_products, load_clean_sales
from tillroll.sources.tables import read_table


def test_classifier_reaches_seventy_percent_on_held_out_products(spark, mid_dir):
    predictions = learned.category_classifier(spark, mid_dir).cache()
    products = cleaned_products(read_table(spark, mid_dir, "product_catalog"))
    truth = (
        products.where(F.col("category").isNotNull())
        .join(canonical_labels(products), "category")
        .select("product_id", "canonical")
    )
    assert learned.held_out_accuracy(predictions, truth) >= 0.7
    assert predictions.where(F.col("predicted_category").isNull()).count() == 0
    held = predictions.where(~F.col("to_predict")).select("product_id").collect()
    assert all(r[0].endswith("7") for r in held)


def test_forecast_has_three_months_per_category(spark, mid_dir):
    forecast = learned.monthly_revenue_forecast(spark, mid_dir)
    per_category = forecast.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per_category and all(r["n"] == 3 for r in per_category)
    assert forecast.where(F.col("forecast_revenue") < 0).count() == 0


def test_segments_cover_every_seller_with_few_segments(spark, mid_dir):
    segments = learned.seller_segments(spark, mid_dir)
    rows = segments.collect()
    assert len({r["seller_id"] for r in rows}) == len(rows)
    assert len({r["segment"] for r in rows}) <= learned.SEGMENTS


def test_every_sale_is_in_the_anomaly_result(spark, mid_dir):
    scores = learned.price_anomaly_model(spark, mid_dir)
    assert scores.count() == load_clean_sales(spark, mid_dir).count()
    assert scores.where(F.col("anomaly_score").isNull() != F.col("price").isNull()).count() == 0
    assert scores.where("anomaly_score < 0 or expected_price is null").count() == 0


def test_forecast_months_are_the_same_for_all_categories(spark, mid_dir):
    months = learned.monthly_revenue_forecast(spark, mid_dir).groupBy("step").agg(F.count_distinct("month").alias("n"))
    assert [r["n"] for r in months.collect()] == [1, 1, 1]
