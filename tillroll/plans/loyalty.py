"""How likely each customer is to order again in the coming quarter.

The model learns from earlier quarters: at the start of each, customers looked
as they look today, and what they did next is known. One pass over the orders
describes all customers at all these dates. Only orders before the day of scoring
are ever read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import is_settled
from tillroll.operators.joins import items_per_order
from tillroll.operators.lineage import materialise
from tillroll.session import work_path
from tillroll.sources.tables import ShopTables

MONTHS_AHEAD = 3
PAST_QUARTERS = 3
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["orders", *(f"orders_{d}" for d in RECENT_DAYS), "recency",
            "tenure", "pace", "spent", "settled_share", "account_days"]


def purchase_histories(orders: DataFrame, items: DataFrame,
                       customers: DataFrame, as_of: str,
                       past_quarters: int = PAST_QUARTERS) -> DataFrame:
    """One row for each customer and quarter start ``day`` with an order before
    it: the features at that time and ``label``, 1.0 if an order followed within
    three months. ``day`` is ``as_of`` and the quarters before; at ``as_of`` the
    label is not known and stays 0.0."""
    today = F.lit(as_of).cast("date")
    starts = F.array(*(F.add_months(today, -MONTHS_AHEAD * k)
                       for k in range(past_quarters + 1)))
    placed = (orders.where(F.col("order_customer_id").isNotNull()
                           & (F.col("order_date") < today.cast("timestamp_ntz")))
              .groupBy(F.col("order_customer_id").alias("customer_id"),
                       "order_id")
              .agg(F.to_date(F.min("order_date")).alias("placed"),
                   F.max(is_settled("order_status").cast("int"))
                   .alias("settled")))
    amounts = items_per_order(items, F.sum("order_item_subtotal")
                              .cast("double").alias("amount"))
    seen = (placed.join(amounts, "order_id", "left")
            .withColumn("day", F.explode(starts))
            .withColumn("age", F.datediff("day", "placed")))
    before = F.col("age") > 0
    follows = ~before & (F.col("placed") < F.add_months("day", MONTHS_AHEAD))
    history = seen.groupBy("customer_id", "day").agg(
        F.count_if(before).alias("n"),
        *(F.log1p(F.count_if(before & (F.col("age") <= d))).alias(f"orders_{d}")
          for d in RECENT_DAYS),
        F.min(F.when(before, F.col("age"))).alias("last"),
        F.max(F.when(before, F.col("age"))).alias("first"),
        F.sum(F.when(before, F.col("amount"))).alias("amount"),
        F.avg(F.when(before, F.col("settled"))).alias("settled_share"),
        F.coalesce(F.max(follows.cast("double")), F.lit(0.0)).alias("label"))
    accounts = customers.select("customer_id", "created_at")
    known = F.greatest(F.datediff("day", F.to_date("created_at")), F.lit(0))
    return (history.where(F.col("n") > 0).join(accounts, "customer_id", "left")
            .select("customer_id", "day", "label",
                    F.log1p("n").alias("orders"),
                    *(f"orders_{d}" for d in RECENT_DAYS),
                    F.log1p("last").alias("recency"),
                    F.log1p("first").alias("tenure"),
                    F.log(F.col("n") / (F.col("first") + 30)).alias("pace"),
                    F.log1p(F.greatest("amount", F.lit(0.0))).alias("spent"),
                    F.coalesce("settled_share", F.lit(0.0))
                    .alias("settled_share"),
                    F.log1p(F.coalesce(known, F.lit(0))).alias("account_days"))
            .fillna(0.0, FEATURES))


def train_repeat_model(histories: DataFrame) -> PipelineModel:
    """Fit a logistic regression on histories whose label is known."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(histories)


def score_customers(model: PipelineModel, histories: DataFrame) -> DataFrame:
    """customer_id and repeat_score, the probability of another order."""
    return model.transform(histories).select(
        "customer_id", vector_to_array("probability")[1].alias("repeat_score"))


def repeat_purchase_prediction(orders: DataFrame, items: DataFrame,
                               customers: DataFrame, model_path: str,
                               as_of: str = "2023-10-01") -> DataFrame:
    """Score every customer with an order before ``as_of``. The model is kept at
    ``model_path``; load it to score others with :func:`score_customers`."""
    histories = materialise(purchase_histories(orders, items, customers, as_of))
    today = F.col("day") == F.lit(as_of).cast("date")
    train_repeat_model(histories.where(~today)).save(model_path)
    return score_customers(PipelineModel.load(model_path),
                           histories.where(today))


def repeat_purchase_prediction_from(spark: SparkSession, base: str
                                    ) -> DataFrame:
    t = ShopTables(spark, base)
    return repeat_purchase_prediction(t.orders, t.items, t.customers,
                                      work_path(spark, "repeat-model"))
