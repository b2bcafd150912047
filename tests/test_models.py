"""Models judged on held-out data or against brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll.plans import loyalty, models
from tillroll.plans.customers import customer_recency_frequency_monetary
from tillroll.sources.tables import SCHEMAS, ShopTables

from tests.test_plans import plan


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return ShopTables(spark, f"{data_root}/sf0.01")


def test_fraud_scores_rank_held_out_orders(spark, shop):
    path = tempfile.mkdtemp(prefix="tillroll-model-") + "/fraud"
    scores = models.fraud_order_classifier(shop.orders, shop.items, path)
    labels = models.order_features(shop.orders, shop.items).select(
        "order_id", "label", "first_date")
    scored = scores.join(labels, "order_id")
    # Only orders first placed on or after the cut-off are scored.
    assert scored.where(F.col("first_date") < "2023-07-01").count() == 0
    assert scored.where((F.col("fraud_score") < 0)
                        | (F.col("fraud_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol="label").evaluate(scored)
    assert auc >= 0.75
    # The saved model scores new orders without retraining.
    from pyspark.ml import PipelineModel
    again = models.score_orders(PipelineModel.load(path),
                                models.order_features(shop.orders,
                                                      shop.items))
    assert again.count() == labels.count()


def test_order_features_shuffle_lines_by_order_alone(spark):
    """Products are counted without a second shuffle by order and product."""
    orders = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 2), 5, " suspected_fraud"),
         (1, dt.datetime(2023, 1, 2), 5, "PENDING"),
         (2, dt.datetime(2023, 1, 3, 9, 30), None, None)],
        SCHEMAS["shop_orders"])
    items = spark.createDataFrame(
        [(1, 1, 7, 2, Decimal("20.10"), Decimal("10.05")),
         (2, 1, 7, -1, Decimal("-10.05"), Decimal("10.05")),
         (3, 1, 8, 3, Decimal("1.00"), Decimal("0.07")),
         (4, 1, None, None, None, None)],
        SCHEMAS["order_items"])
    feats = models.order_features(orders, items)
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan(feats))
    assert keys and all("," not in k for k in keys)
    one, two = feats.orderBy("order_id").collect()
    assert [one[c] for c in models.FRAUD_FEATURES] == [
        4, 2, 11.05, 4, 3, 10.05, pytest.approx(20.17 / 3), 1, 1, 1,
        2, 0, 0, 2, 1, 1]
    assert [two[c] for c in models.FRAUD_FEATURES] == [
        0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 9, 3, 0, 0]
    assert (one["label"], two["label"]) == (1.0, 0.0)


def test_many_training_orders_are_dealt_out_evenly(shop, monkeypatch):
    dealt = []
    fit = models.GBTClassifier.fit

    def watched(self, examples):
        dealt.extend(r["count"] for r in examples.groupBy(
            F.spark_partition_id()).count().collect())
        return fit(self, examples)

    monkeypatch.setattr(models.GBTClassifier, "fit", watched)
    monkeypatch.setattr(models, "ORDERS_PER_TASK", 1000)
    feats = models.order_features(shop.orders, shop.items).cache()
    model = models.train_fraud_model(feats)
    cores = feats.sparkSession.sparkContext.defaultParallelism
    assert len(dealt) % cores == 0 and max(dealt) <= 1.1 * min(dealt)
    assert sum(dealt) == feats.count()
    scored = models.score_orders(model, feats).join(
        feats.select("order_id", "label"), "order_id")
    assert BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score",
        labelCol="label").evaluate(scored) >= 0.75


def test_segments_assign_each_customer_its_nearest_centre(shop):
    seg = models.customer_segments(shop.orders, shop.items, k=4)
    rfm = customer_recency_frequency_monetary(shop.orders, shop.items)
    assert seg.count() == rfm.where(F.col("recency_days").isNotNull()).count()
    pdf = seg.toPandas()
    feats = pdf.assign(r=pdf.recency_days.astype(float),
                       f=pdf.frequency.astype(float).map(math.log1p),
                       m=pdf.monetary.astype(float).clip(lower=0).map(math.log1p))
    z = (feats[["r", "f", "m"]] - feats[["r", "f", "m"]].mean()) / \
        feats[["r", "f", "m"]].std()
    centres = z.groupby(pdf.segment).mean()
    dist = ((z.values[:, None, :] - centres.values[None, :, :]) ** 2).sum(-1)
    nearest = centres.index.values[dist.argmin(1)]
    # Lloyd's algorithm ends with (almost) every point at its nearest centre.
    assert (nearest == pdf.segment.values).mean() > 0.97
    assert pdf.segment.nunique() == 4


def test_recommendations_find_held_out_purchases(spark, shop):
    """Trained without each customer's last settled order, the model must find
    that order's products more often than random picks. Ids are moved beyond
    32 bits on the way."""
    far = 2 ** 40
    orders = shop.orders.where("order_date is not null").withColumn(
        "order_customer_id", F.col("order_customer_id") + far)
    settled = orders.where("order_status in ('COMPLETE', 'CLOSED')")
    last = settled.groupBy("order_customer_id").agg(
        F.max_by("order_id", "order_date").alias("order_id"),
        F.count_distinct("order_id").alias("n")).where("n > 1")
    past = orders.join(last, "order_id", "left_anti")
    held_out = models.purchase_strength(
        orders.join(last.select("order_id"), "order_id", "left_semi"),
        shop.items).select("customer_id", "product_id").cache()
    recs = models.product_recommendations(past, shop.items, k=10).cache()
    assert recs.where(F.col("customer_id") < far).count() == 0
    assert recs.groupBy("customer_id").count().where("count > 10").count() == 0
    known = held_out.join(recs.select("customer_id").distinct(), "customer_id")
    hits = known.join(recs, ["customer_id", "product_id"]).count()
    n_products = models.purchase_strength(past, shop.items).select(
        "product_id").distinct().count()
    assert hits > 1.2 * known.count() * 10 / n_products


def test_customers_without_amounts_have_their_own_segment(shop):
    first = shop.orders.where("order_customer_id is not null").first()
    items = shop.items.withColumn("order_item_subtotal", F.when(
        F.col("order_item_order_id") != first["order_id"],
        F.col("order_item_subtotal")))
    orders = shop.orders.where(
        (F.col("order_customer_id") != first["order_customer_id"])
        | (F.col("order_id") == first["order_id"])).withColumn(
        "order_status", F.lit("COMPLETE"))
    seg = models.customer_segments(orders, items, k=3)
    assert [r["customer_id"] for r in seg.where("segment = 3").collect()] == [
        first["order_customer_id"]]


def test_forecast_beats_naive_forecasts_on_held_out_weeks(spark, shop):
    """Forecast four held-out weeks from the history before them.

    The forecast estimates expected units, so it is scored by squared error
    against two naive forecasts -- the product's average over the whole
    history and over its last four weeks -- and by weekly absolute error
    against the latter."""
    cut = "2023-12-04"
    past = shop.orders.where(F.col("order_date") < cut)
    fc = models.product_demand_forecast(past, shop.items, horizon_days=28)
    assert fc.count() == fc.select("product_id").distinct().count() * 28
    history = models.daily_units(past, shop.items)
    actual = (models.daily_units(shop.orders, shop.items)
              .where(F.col("day") >= cut)
              .withColumnRenamed("day", "forecast_date"))
    flat = history.groupBy("product_id").agg(
        (F.sum("units") / F.lit(float(history.select("day").distinct()
                                      .count()))).alias("flat"))
    recent = (history.where(F.col("day") >= F.date_sub(
        F.lit(cut).cast("date"), 28))
        .groupBy("product_id").agg((F.sum("units") / 28.0).alias("recent")))
    scored = (fc.alias("f").join(actual.alias("a"),
                                 ["product_id", "forecast_date"], "left")
              .select("product_id", "forecast_date",
                      F.col("f.units").alias("pred"),
                      F.coalesce(F.col("a.units"), F.lit(0.0)).alias("act"))
              .join(flat, "product_id", "left")
              .join(recent, "product_id", "left").fillna(0.0))
    rmse = scored.agg(*[F.sqrt(F.avg((F.col(c) - F.col("act")) ** 2)).alias(c)
                        for c in ("pred", "flat", "recent")]).first()
    assert rmse["pred"] < rmse["flat"]
    assert rmse["pred"] < rmse["recent"]
    week = F.floor(F.datediff("forecast_date", F.lit(cut).cast("date")) / 7)
    weekly = scored.groupBy("product_id", week.alias("w")).agg(
        *[F.sum(c).alias(c) for c in ("pred", "recent", "act")])
    wape = weekly.agg(*[(F.sum(F.abs(F.col(c) - F.col("act")))
                         / F.sum("act")).alias(c)
                        for c in ("pred", "recent")]).first()
    assert wape["pred"] < wape["recent"]


def test_repeat_scores_rank_customers_and_ignore_later_orders(spark, shop):
    path = tempfile.mkdtemp(prefix="tillroll-model-") + "/repeat"
    scores = loyalty.repeat_purchase_prediction(
        shop.orders, shop.items, shop.customers, path)
    earlier = shop.orders.where("order_date < '2023-10-01'")
    again = shop.orders.where("order_date >= '2023-10-01' and "
                              "order_date < '2024-01-01'").select(
        F.col("order_customer_id").alias("customer_id"),
        F.lit(1.0).alias("label")).distinct()
    judged = scores.join(again, "customer_id", "left").fillna(0.0, ["label"])
    assert judged.count() == earlier.where(
        "order_customer_id is not null").select("order_customer_id"
                                                ).distinct().count()
    assert BinaryClassificationEvaluator(
        rawPredictionCol="repeat_score").evaluate(judged) >= 0.7
    without = dict(loyalty.repeat_purchase_prediction(
        earlier, shop.items, shop.customers, path + "-earlier").collect())
    for customer, score in scores.collect():
        assert 0 <= score <= 1
        assert math.isclose(score, without[customer], abs_tol=1e-6)
