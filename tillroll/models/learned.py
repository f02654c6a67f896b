"""Learned models over the consolidated sales, trained and applied with Spark ML.

* Category classifier: product-name words (hashed term frequencies, IDF) → naive Bayes over the
  canonical category labels; predicts categories for catalog products that have none.
* Revenue forecast: per category, an ordinary least-squares trend over monthly revenue, fitted
  with closed-form aggregates (one pass, any number of categories), projected three months ahead.
* Seller segments: k-means over standardised seller features (size, activity, category mix).
* Price anomalies: a linear model of log price from the product's median price, quantity,
  month and return flag; each sale is scored by its residual in units of the residual spread.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum, revenue
from tillroll.operators.joins import lookup_join
from tillroll.plans.catalog import canonical_labels
from tillroll.plans.cleaned import cleaned_products, load_clean_sales, load_clean_sources
from tillroll.plans.enrichment import enriched_sales, load_enriched
from tillroll.plans.sales_analytics import product_medians
from tillroll.session import fresh_folder, saved, ship_package
from tillroll.sources.tables import PRODUCTS, read_table

# Stands for prices at or below zero, which have no logarithm.
LEAST_PRICE = 0.01
HORIZON_MONTHS = 3
SEGMENTS = 4
SEED = 7


def held_out(product_id) -> F.Column:
    """Products kept away from training to measure quality: ids ending in 7."""
    return F.col(product_id).endswith("7")


def name_text(df: DataFrame) -> DataFrame:
    """Text the classifier reads: the product name, its leading noun weighted three times.

    Catalog names start with the kind of product; adjectives and model codes follow and carry
    little about the category, so the first word is repeated to outweigh them.
    """
    first = F.split(F.trim(F.col("product_name")), r"\s+")[0]
    return df.withColumn("_text", F.concat_ws(" ", first, first, first, F.col("product_name")))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted canonical category for uncategorised products and for held-out products."""
    products = cleaned_products(read_table(spark, tables_dir, PRODUCTS))
    ship_package(spark)
    canonical = canonical_labels(products)
    labelled = (
        products.where(
            F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("category").isNotNull()
        )
        .join(canonical, "category")
        .select("product_id", "product_name", F.col("canonical").alias("label_text"))
    )
    training = labelled.where(~held_out("product_id"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(training)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5),
    ])
    model = pipeline.fit(name_text(indexer.transform(training)))
    folder = fresh_folder(spark, "category-classifier")
    indexer.write().overwrite().save(f"{folder}/labels")
    model.write().overwrite().save(f"{folder}/model")
    labels = indexer.labelsArray[0]

    named = products.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    uncategorised = (
        named.groupBy("product_id")
        .agg(F.max(F.col("category").isNotNull()).alias("_has"), F.min("product_name").alias("product_name"))
        .where(~F.col("_has"))
        .select("product_id", "product_name", F.lit(True).alias("to_predict"))
    )
    check = (
        labelled.where(held_out("product_id"))
        .groupBy("product_id").agg(F.min("product_name").alias("product_name"))
        .select("product_id", "product_name", F.lit(False).alias("to_predict"))
    )
    scored = model.transform(name_text(uncategorised.unionByName(check)))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return decoded.select("product_id", "to_predict", "predicted_category")


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of revenue per category from a least-squares trend over its history.

    The months follow the last month with sales of any category.
    """
    rows = load_enriched(spark, tables_dir).where(
        F.col("category").isNotNull() & F.col("sale_date").isNotNull()
    )
    monthly = rows.groupBy("category", F.trunc("sale_date", "month").alias("month")).agg(
        exact_sum(revenue("line_total", "price", "quantity")).alias("y")
    ).withColumn("t", (F.year("month") * 12 + F.month("month")).cast("double"))
    fit = monthly.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"), F.var_pop("t").alias("vt"),
    )
    latest = rows.agg(F.max(F.year("sale_date") * 12 + F.month("sale_date")).cast("double")).first()[0] or 0.0
    slope = F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(F.lit(0.0))
    ahead = fit.select(
        "category", "n", "mt", "my", slope.alias("slope"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS))).alias("step"),
    )
    t = F.lit(latest) + F.col("step")
    forecast = F.greatest(F.lit(0.0), F.col("my") + F.col("slope") * (t - F.col("mt")))
    index = t.cast("int") - 1
    return ahead.select(
        "category",
        F.make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "step",
        forecast.alias("forecast_revenue"),
        F.col("n").alias("history_months"),
    )


def seller_segments(spark: SparkSession, tables_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Sellers clustered by size, activity and category mix."""
    (name, sales), *lookups = load_clean_sources(spark, tables_dir)
    # Summed before joining: sales and products without an id all match each other.
    days = sales.groupBy("product_id", "sale_date").agg(
        exact_sum(revenue("line_total", "price", "quantity")).alias("_revenue"), F.count(F.lit(1)).alias("_rows")
    )
    joined = enriched_sales([(name, days), *lookups]).where(F.col("seller_id").isNotNull())
    rows = saved(
        joined.groupBy("seller_id", "category", "sale_date").agg(exact_sum("_revenue").alias("revenue"), F.sum("_rows").alias("rows")),
        "seller-days",
    )
    totals = rows.groupBy("seller_id").agg(
        exact_sum("revenue").alias("revenue"), F.sum("rows").alias("rows"), F.count_distinct("sale_date").alias("active_days")
    )
    categories = [
        r[0] for r in rows.where(F.col("category").isNotNull()).select("category").distinct()
        .orderBy("category").collect()
    ]
    mix = (
        rows.where(F.col("category").isNotNull())
        .groupBy("seller_id").pivot("category", categories)
        .agg(exact_sum("revenue"))
    )
    mix = mix.toDF("seller_id", *[f"_m{i}" for i in range(len(categories))])
    features = totals.join(mix, "seller_id", "left").fillna(0.0)
    shares = [
        F.when(F.col("revenue") != 0, F.col(f"_m{i}") / F.col("revenue")).otherwise(0.0).alias(f"_s{i}")
        for i in range(len(categories))
    ]
    table = saved(features.select(
        "seller_id", "revenue", "rows", "active_days",
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("_lr"),
        F.log1p("rows").alias("_ln"), F.log1p("active_days").alias("_la"), *shares,
    ), "seller-features")
    inputs = ["_lr", "_ln", "_la"] + [f"_s{i}" for i in range(len(categories))]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(table)
    return model.transform(table).select(
        "seller_id", F.col("segment").cast("int"), "revenue", "rows", "active_days"
    )


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale scored by how far its price departs from what the model expects.

    The model learns from sales with a price above zero. A price at or below zero is scored like
    LEAST_PRICE; a sale without a price has an expected price but no score. Where a product has no usual
    price, the typical price of all sales stands in.
    """
    sales = saved(load_clean_sales(spark, tables_dir), "clean-sales")
    medians = saved(product_medians(sales).where(F.col("median_price") > 0), "median-prices")
    typical = sales.where("price > 0").agg(F.avg(F.log("price"))).first()[0] or 0.0
    data = lookup_join(sales, medians, "product_id", match_nulls=False).select(
        "*",
        F.log(F.greatest("price", F.when(F.col("price").isNotNull(), F.lit(LEAST_PRICE)))).alias("label"),
        F.coalesce(F.log("median_price"), F.lit(typical)).alias("_lm"),
        F.col("median_price").isNull().cast("double").alias("_new"),
        F.log1p(F.abs(F.coalesce("quantity", F.lit(0.0)))).alias("_lq"),
        F.coalesce((F.col("quantity") < 0).cast("double"), F.lit(0.0)).alias("_ret"),
        F.coalesce(F.month("sale_date"), F.lit(0)).cast("double").alias("_mon"),
    )
    assembler = VectorAssembler(inputCols=["_lm", "_new", "_lq", "_ret", "_mon"], outputCol="features")
    pipeline = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label")])
    model = pipeline.fit(data.where("price > 0"))
    spread = max(model.stages[-1].summary.rootMeanSquaredError, 1e-9)
    scored = model.transform(data)
    return scored.select(
        "order_id", "product_id", "quantity", "price", "sale_date", "line_total",
        F.exp("prediction").alias("expected_price"),
        (F.abs(F.col("label") - F.col("prediction")) / F.lit(spread)).alias("anomaly_score"),
    )


def held_out_accuracy(predictions: DataFrame, truth: DataFrame) -> float:
    """Share of held-out products whose prediction is one of their true canonical labels."""
    checked = predictions.where(~F.col("to_predict")).join(truth, "product_id")
    hits = checked.groupBy("product_id").agg(
        F.max(F.col("predicted_category") == F.col("canonical")).alias("hit")
    )
    share = hits.agg(F.avg(F.col("hit").cast("double"))).first()[0]
    return math.nan if share is None else float(share)
