"""How likely each person is to order in the next days.

A logistic regression learns from the past alone: persons as they were ``horizon`` days ago, and who of them has
ordered since. It then scores persons as they are now. Measures are weekly rates, so that a longer history does not
by itself raise a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.functions.hashing import HASH32, tag_id
from loghaven.operators.facts import ADD_CART, FAVORITE, SUBMIT_ORDER
from loghaven.operators.graph import checkpoint

#: Weekly events as a signed-in member, orders, active days and shopping steps; and whether the person ever signed in.
MEASURES = ("member_events", "orders", "active_days", "shopping_steps", "is_member")
MEMBER_UID = "^u[0-9]+$"


def daily_activity(events: DataFrame) -> DataFrame:
    """``guid, dt, member_events, shopping_steps`` for each person's active days."""
    return events.groupBy("guid", "dt").agg(
        F.count(F.when(F.col("uid").rlike(MEMBER_UID), 1)).alias("member_events"),
        F.count(F.when(F.col("eventid").isin(FAVORITE, ADD_CART, SUBMIT_ORDER), 1)).alias("shopping_steps"))


def daily_orders(order_events: DataFrame, mapping: DataFrame, key: str = HASH32) -> DataFrame:
    """``guid, dt, orders``: the orders that each person opened a day. An order opens with its earliest event."""
    opened = (order_events.groupBy("order_id").agg(F.min("event_time").alias("at"), F.min("user_id").alias("user_id"))
              .select(F.to_date("at").alias("dt"), tag_id(F.concat(F.lit("u"), F.col("user_id").cast("string")), key).alias("tag_id")))
    return (opened.groupBy("tag_id", "dt").agg(F.count(F.lit(1)).alias("orders")).join(mapping.select("tag_id", "guid"), "tag_id")
            .groupBy("guid", "dt").agg(F.sum("orders").alias("orders")))


def person_measures(activity: DataFrame, orders: DataFrame, first: dt.date, day: dt.date) -> DataFrame:
    """``guid`` and :data:`MEASURES` of every person active from ``first`` to ``day``, from these days alone."""
    known = F.col("dt") <= F.lit(day)
    own = activity.where(known).groupBy("guid").agg(
        F.sum("member_events").alias("member_events"), F.count(F.lit(1)).alias("active_days"), F.sum("shopping_steps").alias("shopping_steps"))
    bought = orders.where(known).groupBy("guid").agg(F.sum("orders").alias("orders"))
    weeks = ((day - first).days + 1) / 7
    rates = [F.log1p(F.coalesce(m, F.lit(0)) / weeks).alias(m) for m in MEASURES[:-1]]
    return own.join(bought, "guid", "left").select("guid", *rates, (F.col("member_events") > 0).cast("double").alias("is_member"))


def with_outcome(persons: DataFrame, orders: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """``persons`` with ``ordered``: whether each opened an order in the ``horizon`` days after ``day``."""
    after = F.col("dt").between(F.lit(day + dt.timedelta(1)), F.lit(day + dt.timedelta(horizon)))
    buyers = orders.where(after).select("guid", F.lit(True).alias("ordered")).distinct()
    return persons.join(buyers, "guid", "left").withColumn("ordered", F.coalesce("ordered", F.lit(False)))


def purchase_propensity(events: DataFrame, order_events: DataFrame, mapping: DataFrame, day: dt.date, model_path: str,
                        horizon: int = 3) -> DataFrame:
    """``guid, score, ordered`` for every person with events up to ``day``: the estimated probability of an order in
    the ``horizon`` days after it, and whether one came.

    ``mapping`` is the snapshot of ``day``, and ``events`` (``guid, dt, uid, eventid``) carry its guids. Rows after
    ``day`` change ``ordered`` only. The model is stored at ``model_path``, a new folder. It needs events from more than ``horizon`` days.
    """
    activity = checkpoint(daily_activity(events.where(F.col("dt") <= F.lit(day))), "activity")
    orders = checkpoint(daily_orders(order_events, mapping), "orders")
    first, past = activity.agg(F.min("dt")).first()[0], day - dt.timedelta(horizon)
    if first is None or first > past:
        raise ValueError(f"no events up to {past} to learn from")
    lessons = with_outcome(person_measures(activity, orders, first, past), orders, past, horizon)
    regression = LogisticRegression(featuresCol="measures", labelCol="label", regParam=0.003)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(MEASURES), outputCol="measures"), regression]).fit(
        checkpoint(lessons.withColumn("label", F.col("ordered").cast("double")), "lessons"))
    model.write().save(model_path)
    scored = PipelineModel.load(model_path).transform(with_outcome(person_measures(activity, orders, first, day), orders, day, horizon))
    return scored.select("guid", vector_to_array("probability")[1].alias("score"), "ordered")
