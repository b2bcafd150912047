"""Models over the shop tables, built with Spark MLlib.

Features are computed with DataFrame aggregates (distributed, partial
aggregation), and models are fitted and applied with MLlib estimators, so
training and scoring scale out with the cluster:

* fraud scoring: gradient-boosted trees on order and basket features,
  trained on orders already marked as suspected fraud, saved and reloaded;
* customer segments: k-means on recency, frequency and spend;
* recommendations: implicit-feedback matrix factorisation (ALS);
* demand forecast: a per-product level with weekly pattern and sale-day
  lift, from daily unit sales.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_status
from tillroll.operators.lineage import materialise
from tillroll.operators.sequences import dense_ids
from tillroll.plans.customers import customer_recency_frequency_monetary
from tillroll.sources.tables import ShopTables

# --- Fraud scoring -----------------------------------------------------------

FRAUD_STATUS = "SUSPECTED_FRAUD"
FRAUD_CUTOFF = "2023-07-01"

FRAUD_FEATURES = [
    "lines", "distinct_products", "total", "units", "max_quantity",
    "max_price", "mean_price", "mismatched_lines", "returned_lines",
    "null_lines", "copies", "unknown_customer", "hour", "weekday",
    "midnight", "customer_orders",
]

# Orders that one training task reads again and again while trees grow.
ORDERS_PER_TASK = 500_000

def _cents(money: str) -> Column:
    """An amount in whole cents, as a double: sums are exact up to 90 trillion
    and take a fraction of the time that decimal sums take."""
    return F.rint(F.col(money).cast("double") * 100)


def basket_features(items: DataFrame) -> DataFrame:
    """One row per order id with lines: sizes, amounts and oddities.

    Lines are dealt out by order once; products are then counted where the
    order's lines are, without a shuffle by order and product."""
    lines = items.select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product"),
        F.col("order_item_quantity").alias("quantity"),
        _cents("order_item_subtotal").alias("subtotal"),
        _cents("order_item_product_price").alias("price"),
        (F.col("order_item_subtotal") != F.col("order_item_quantity")
         * F.col("order_item_product_price")).alias("mismatched"))
    return lines.repartition("order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product").alias("distinct_products"),
        (F.sum("subtotal") / 100).alias("total"),
        F.sum("quantity").cast("double").alias("units"),
        F.max("quantity").cast("double").alias("max_quantity"),
        (F.max("price") / 100).alias("max_price"),
        (F.avg("price") / 100).alias("mean_price"),
        F.count_if("mismatched").alias("mismatched_lines"),
        F.count_if(F.col("quantity") < 0).alias("returned_lines"),
        F.count_if(F.col("quantity").isNull() | F.col("subtotal").isNull())
        .alias("null_lines"))


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct order id: basket and order features (never the
    status), its first order date and its fraud label."""
    # Grouping after the shuffle spares a first pass that merges next to nothing.
    orders = orders.repartition("order_id")
    header = orders.groupBy("order_id").agg(
        F.min("order_date").alias("first_date"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("order_customer_id").isNull().cast("int"))
        .alias("unknown_customer"),
        F.first("order_customer_id", ignorenulls=True).alias("customer_id"),
        F.coalesce(F.max((clean_status("order_status") == FRAUD_STATUS)
                         .cast("int")), F.lit(0)).alias("label"))
    per_customer = (orders.where(F.col("order_customer_id").isNotNull())
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count_distinct("order_id")
                         .alias("customer_orders")))
    feats = (header.join(basket_features(items), "order_id", "left")
             .join(per_customer, "customer_id", "left")
             .withColumn("hour", F.hour("first_date"))
             .withColumn("weekday", F.dayofweek("first_date"))
             .withColumn("midnight",
                         ((F.hour("first_date") == 0)
                          & (F.minute("first_date") == 0)
                          & (F.second("first_date") == 0)).cast("int")))
    return feats.fillna(0, subset=FRAUD_FEATURES).withColumn(
        "label", F.col("label").cast("double"))


def train_fraud_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit gradient-boosted trees on labelled order features.

    Every level of every tree is a pass over all orders, as slow as its
    slowest task. The orders are therefore assembled once and kept on disk
    while trees grow; more than one task's worth is dealt out evenly, in a
    multiple of the cluster's cores. Dealt orders are sorted because boosting
    pairs each order with its error by position, which must hold when a lost
    part is computed again."""
    assembler = VectorAssembler(inputCols=FRAUD_FEATURES,
                                outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features",
                        maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    examples = assembler.transform(features).select(
        "order_id", "features", "label")
    count = features.count()
    if count > ORDERS_PER_TASK:
        cores = features.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(count / (cores * ORDERS_PER_TASK))
        examples = (examples.repartition(cores * waves)
                    .sortWithinPartitions("order_id"))
    examples = examples.persist(StorageLevel.DISK_ONLY)
    try:
        return PipelineModel(stages=[assembler, gbt.fit(examples)])
    finally:
        examples.unpersist()


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of fraud for each order row of ``features``."""
    return model.transform(features).select(
        "order_id",
        vector_to_array("probability")[1].alias("fraud_score"))


def fraud_order_classifier(orders: DataFrame, items: DataFrame,
                           model_path: str,
                           cutoff: str = FRAUD_CUTOFF) -> DataFrame:
    """Train on orders first placed before ``cutoff``, save the model to
    ``model_path``, reload it and score every order first placed on or after
    the cutoff. Later orders can be scored with :func:`score_orders` and
    ``PipelineModel.load(model_path)`` without retraining."""
    feats = materialise(order_features(orders, items))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = feats.where(F.col("first_date") < cut)
    later = feats.where(F.col("first_date") >= cut)
    train_fraud_model(train).write().overwrite().save(model_path)
    return score_orders(PipelineModel.load(model_path), later)


def fraud_order_classifier_from(spark: SparkSession, base: str) -> DataFrame:
    from tillroll.session import work_path
    t = ShopTables(spark, base)
    return fraud_order_classifier(t.orders, t.items,
                                  work_path(spark, "fraud_model"))


# --- Customer segments ------------------------------------------------------

def customer_segments(orders: DataFrame, items: DataFrame, k: int = 4,
                      as_of: str = "2024-01-01", seed: int = 11
                      ) -> DataFrame:
    """Cluster customers by recency, frequency and spend with k-means.

    Frequency and spend are log-scaled (both are heavy-tailed), all three
    features are standardised, and the segment is the nearest centre. Customers
    without any dated order or known amount form segment ``k``."""
    rfm = materialise(customer_recency_frequency_monetary(orders, items,
                                                          as_of))
    known = F.col("recency_days").isNotNull() & F.col("monetary").isNotNull()
    feats = rfm.where(known).select(
        "*", F.col("recency_days").cast("double").alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0)))
        .alias("__m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="features",
                       withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features",
               predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).unionByName(
        rfm.where(~known).withColumn("segment", F.lit(k)),
        allowMissingColumns=True).select(
        "customer_id", F.col("segment").cast("int"), "recency_days",
        "frequency", "monetary")


def customer_segments_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return customer_segments(t.orders, t.items)


# --- Recommendations ---------------------------------------------------------

def purchase_strength(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Implicit feedback: units each known customer bought of each product
    over settled orders (returns and NULL quantities ignored)."""
    settled = orders.where(F.col("order_status").isin("COMPLETE", "CLOSED")
                           & F.col("order_customer_id").isNotNull()
                           ).select("order_id", "order_customer_id")
    lines = items.where(F.col("order_item_quantity") > 0).select(
        F.col("order_item_order_id").alias("order_id"),
        "order_item_product_id", "order_item_quantity")
    return (settled.join(lines, "order_id")
            .groupBy(F.col("order_customer_id").alias("customer_id"),
                     F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum("order_item_quantity").cast("float")
                 .alias("strength")))


def product_recommendations(orders: DataFrame, items: DataFrame, k: int = 5,
                            rank: int = 16, seed: int = 3) -> DataFrame:
    """Top ``k`` products for every buying customer by implicit-feedback ALS.

    ALS keys are 32-bit, so customers and products are numbered densely for it
    and ids may be of any size."""
    strength = materialise(purchase_strength(orders, items))
    users = materialise(dense_ids(strength, "customer_id", "user"))
    products = materialise(dense_ids(strength, "product_id", "item"))
    ratings = strength.join(users, "customer_id").join(
        products, "product_id").select(F.col("user").cast("int"),
                                       F.col("item").cast("int"), "strength")
    als = ALS(userCol="user", itemCol="item", ratingCol="strength",
              implicitPrefs=True, rank=rank, maxIter=10, regParam=0.05,
              alpha=10.0, coldStartStrategy="drop", seed=seed)
    recs = als.fit(ratings).recommendForAllUsers(k)
    ranked = recs.select(
        "user", F.posexplode("recommendations").alias("__pos", "__rec")).select(
        "user", F.col("__rec.item").alias("item"),
        F.col("__rec.rating").cast("double").alias("score"),
        (F.col("__pos") + 1).cast("int").alias("recommendation_rank"))
    return ranked.join(users, "user").join(products, "item").select(
        "customer_id", "product_id", "score", "recommendation_rank")


def product_recommendations_from(spark: SparkSession, base: str
                                 ) -> DataFrame:
    t = ShopTables(spark, base)
    return product_recommendations(t.orders, t.items)


# --- Demand forecast -----------------------------------------------------------

def daily_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold per product and calendar day over settled, dated orders."""
    settled = orders.where(F.col("order_status").isin("COMPLETE", "CLOSED")
                           & F.col("order_date").isNotNull()).select(
        "order_id", F.to_date("order_date").alias("day"))
    return (settled.join(items.select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        "order_item_quantity"), "order_id")
        .groupBy("product_id", "day")
        .agg(F.sum("order_item_quantity").cast("double").alias("units")))


def _signature(day: str):
    """Calendar signature of a day: month, weekday and week of the month, so
    an event such as "the fourth Friday of November" is recognised again."""
    return [F.month(day).alias("month"), F.dayofweek(day).alias("weekday"),
            F.ceil(F.dayofmonth(day) / 7).cast("int").alias("week_of_month")]


def sale_days(units: DataFrame, lift: float = 3.0) -> DataFrame:
    """Days whose total units reach ``lift`` times the median daily total,
    with their calendar signature. The median is one number fetched from a
    bounded sketch aggregate."""
    totals = units.groupBy("day").agg(F.sum("units").alias("total"))
    median = totals.agg(F.percentile_approx("total", 0.5)).first()[0]
    if median is None:
        return totals.where(F.lit(False)).select("day", *_signature("day"))
    return (totals.where(F.col("total") >= F.lit(float(median) * lift))
            .select("day", *_signature("day")))


def product_demand_forecast(orders: DataFrame, items: DataFrame,
                            horizon_days: int = 28, level_days: int = 56,
                            share_days: int = 364,
                            smoothing: float = 20.0) -> DataFrame:
    """Daily unit forecast for each product for ``horizon_days`` after the
    last sales day.

    forecast = level x weekday factor x sale-day lift, where the level is
    the shop's mean daily units over the last ``level_days`` ordinary days
    times the product's share of units over the last ``share_days`` days
    (a product's own recent days are too few to be reliable), the weekday
    factor is the product's
    weekday pattern shrunk towards the shop-wide pattern, and the lift is
    the shop-wide ratio of sale-day to ordinary-day units, applied to future
    days that share a past sale day's calendar signature. Sale days are left
    out of the level. Only a few numbers (last day, median, lift and the
    list of sale days) reach the Spark driver; each product's forecast days
    are generated next to its level, without any join."""
    units = materialise(daily_units(orders, items))
    last_day = units.agg(F.max("day")).first()[0]
    if last_day is None:
        return units.where(F.lit(False)).select(
            "product_id", F.col("day").alias("forecast_date"), "units")
    last = F.lit(last_day).cast("date")
    special = sale_days(units)
    # Sale days are few (a handful per year): their dates are fetched so
    # the level can leave them out; the lift accounts for them instead.
    sale_dates = [r["day"] for r in special.select("day").collect()]
    window_start = last_day - dt.timedelta(days=level_days)
    in_window = sum(1 for d in sale_dates if window_start < d <= last_day)
    ordinary_days = float(max(level_days - in_window, 1))
    ordinary = units.where(~F.col("day").isin(sale_dates))
    # Top-down level: the shop's recent daily volume (many sales, little
    # noise) split by each product's long-run share of units.
    recent_total = (ordinary.where(F.col("day") > F.date_sub(last,
                                                             level_days))
                    .agg(F.sum("units")).first()[0] or 0.0)
    shop_level = float(recent_total) / ordinary_days
    share_from = F.date_sub(last, share_days)
    shares = (ordinary.where(F.col("day") > share_from)
              .groupBy("product_id").agg(F.sum("units").alias("pu")))
    share_total = float(shares.agg(F.sum("pu")).first()[0] or 1.0)
    # A sold product without recent sales is expected to sell nothing.
    level = (units.select("product_id").distinct()
             .join(shares, "product_id", "left").select(
        "product_id",
        (F.coalesce("pu", F.lit(0.0)) / F.lit(share_total)
         * F.lit(shop_level)).alias("level")))
    wd = units.withColumn("weekday", F.dayofweek("day"))
    shop_wd = (wd.groupBy("weekday").agg(F.sum("units").alias("u"))
               .withColumn("shop_factor", F.col("u") * 7.0
                           / F.sum("u").over(Window.partitionBy()))
               .select("weekday", "shop_factor"))
    prod_total = wd.groupBy("product_id").agg(F.sum("units").alias("pt"))
    prod_wd = (wd.groupBy("product_id", "weekday")
               .agg(F.sum("units").alias("pu"))
               .join(prod_total, "product_id")
               .join(shop_wd, "weekday")
               .select("product_id", "weekday",
                       ((F.col("pu") * 7.0
                         + smoothing * F.col("shop_factor"))
                        / (F.col("pt") + smoothing))
                       .alias("weekday_factor")))
    totals = units.groupBy("day").agg(F.sum("units").alias("total"))
    lift = (totals.join(special.select("day", F.lit(1).alias("sale")),
                        "day", "left")
            .agg(F.avg(F.when(F.col("sale") == 1, F.col("total")))
                 / F.avg(F.when(F.col("sale").isNull(), F.col("total"))))
            .first()[0]) or 1.0
    signatures = special.select(
        "month", "weekday", "week_of_month").distinct().withColumn(
        "sale", F.lit(1))
    days = F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))
    future = level.select("product_id", "level",
                          F.explode(days).alias("forecast_date"))
    future = future.select("*", *_signature("forecast_date"))
    return (future.join(signatures, ["month", "weekday", "week_of_month"],
                        "left")
            .join(prod_wd, ["product_id", "weekday"], "left")
            .select("product_id", "forecast_date",
                    (F.col("level")
                     * F.coalesce("weekday_factor", F.lit(1.0))
                     * F.when(F.col("sale") == 1, F.lit(float(lift)))
                     .otherwise(F.lit(1.0))).alias("units")))


def product_demand_forecast_from(spark: SparkSession, base: str
                                 ) -> DataFrame:
    t = ShopTables(spark, base)
    return product_demand_forecast(t.orders, t.items)

