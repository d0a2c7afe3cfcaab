"""Which new orders will arrive after their estimate, learned from delivered ones.

A logistic regression over hashed features: Spark trains it on all delivered
orders, however many there are, and new places need no list of known ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import date_of, day_diff

# Categories are counted one by one, measures by size.
CATEGORIES = ("days_allowed", "weekday", "month", "customer_state", "customer_region",
              "seller_state", "same_state")
MEASURES = ("days", "lines", "sellers", "price", "freight")
_HASHED_FEATURES = 1 << 14
_PENALTY = 0.1  # keeps rare categories, such as regions with few orders, from deciding much


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame,
                   sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed, and its two delivery dates.

    Of several sellers, the one of the dearest line counts. Orders without lines,
    customer or estimate lack the features that these would give.
    """
    dearest = F.max_by("seller_id", F.struct("price", "seller_id"))
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), dearest.alias("seller_id"))
    lines = lines.join(sellers.select("seller_id", F.upper("seller_state").alias("seller_state")),
                       "seller_id", "left")
    places = customers.select("customer_id", F.upper("customer_state").alias("customer_state"),
                              F.substring(F.lpad("customer_zip_code_prefix", 5, "0"), 1, 2).alias("customer_region"))
    placed, days = F.col("order_purchase_timestamp"), day_diff("order_purchase_timestamp",
                                                               "order_estimated_delivery_date")
    return orders.join(lines, "order_id", "left").join(places, "customer_id", "left").select(
        "order_id", placed.alias("placed"), F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("estimated"),
        "customer_state", "customer_region", "seller_state",
        (F.col("seller_state") == F.col("customer_state")).cast("string").alias("same_state"),
        days.cast("string").alias("days_allowed"), F.dayofweek(placed).cast("string").alias("weekday"),
        F.month(placed).cast("string").alias("month"), days.cast("double").alias("days"),
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in MEASURES[1:]])


def is_late() -> Column:
    """Whether an order came on a later date than estimated; NULL if either date is missing."""
    return date_of("delivered") > date_of("estimated")


def fit_risk(features: DataFrame, before: dt.datetime) -> PipelineModel | None:
    """Learn from orders placed and delivered before a time; None if there are none.

    ``before`` is shop wall time, like the orders' dates.
    """
    until = F.lit(before).cast("timestamp_ntz")
    known = features.where((F.col("placed") < until) & (F.col("delivered") < until)) \
        .withColumn("late", is_late().cast("double")).where("late is not null")
    if known.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=[*CATEGORIES, *MEASURES], outputCol="features",
                           numFeatures=_HASHED_FEATURES)
    learner = LogisticRegression(labelCol="late", regParam=_PENALTY, maxIter=50)
    return PipelineModel([hasher, learner.fit(hasher.transform(known))])


def late_risk(features: DataFrame, model: PipelineModel | None, since: dt.datetime) -> DataFrame:
    """The risk, from 0 to 1, of every order placed at or after a time: order_id, late_risk, was_late.

    Without a model every order has the risk 0.5. Nothing that happens after
    the purchase is among the features.
    """
    new = features.where(F.col("placed") >= F.lit(since).cast("timestamp_ntz"))
    risk = F.lit(0.5)
    if model is not None:
        new, risk = model.transform(new), vector_to_array("probability")[1]
    return new.select("order_id", risk.alias("late_risk"), is_late().alias("was_late"))
