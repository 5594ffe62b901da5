"""The topic layer: one cumulative row per person, kept up to date day by day.

Layout under ``root``::

    activity/dt=YYYY-MM-DD/   that log day's events, counted per person and event day
    persons/dt=YYYY-MM-DD/    the topic table as of that day

A new day adds its activity, and the table is derived from the activity of all days. That is far
smaller than the events, which are never read again. Activity keeps the guids of the day on which it
was written; the current mapping brings persons who merged since then together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.functions.timecols import local_day
from loghaven.operators.identity import current_guid
from loghaven.sources import sinks
from loghaven.sources.storage import path_exists

ACTIVITY = "guid bigint, event_day date, events bigint, dt date"
#: Days of the recent window, the day of the table included.
RECENT_DAYS = 7


def store_activity(spark: SparkSession, events: DataFrame, root: str, days: Iterable) -> None:
    """Count the events of log days ``days`` (``dt, guid, timestamp``) into the activity layer. A day that
    is already there is replaced, also by no rows."""
    days, path = list(days), f"{root.rstrip('/')}/activity"
    activity = (events.where(F.col("dt").isin([F.lit(d) for d in days]))
                .groupBy("dt", "guid", local_day(F.col("timestamp")).alias("event_day"))
                .agg(F.count(F.lit(1)).alias("events")))
    if path_exists(spark, path):
        for day in days:
            sinks.write_day_partition(activity.where(F.col("dt") == F.lit(day)), path, day)
    else:
        sinks.write_day_partitions(activity, path)


def person_topics(activity: DataFrame, mapping: DataFrame, orders: DataFrame, day) -> DataFrame:
    """One row per person with events, as of log day ``day``: first and last event day, active days,
    events, events of the last :data:`RECENT_DAYS` days, and paid orders with their amount.

    ``orders`` has one row per order line (see ``facts.order_lines``). An order counts once it was paid,
    whatever happened to it later.
    """
    recent = F.col("event_day").between(F.date_sub(F.lit(day), RECENT_DAYS - 1), F.lit(day))
    per_day = current_guid(activity, mapping).groupBy("guid", "event_day").agg(F.sum("events").alias("events"))
    persons = per_day.groupBy("guid").agg(
        F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day"),
        F.count("event_day").alias("active_days"), F.sum(F.when(recent, F.col("events")).otherwise(0)).alias("events_7d"),
        F.sum("events").alias("events"))
    paid = (orders.where("paid_at is not null and guid is not null")
            .groupBy("guid", "order_id").agg(F.sum(F.coalesce("amount_fen", F.lit(0))).alias("fen"))
            .groupBy("guid").agg(F.count(F.lit(1)).alias("orders"), F.sum("fen").alias("paid_fen")))
    none = F.lit(0).cast("bigint")
    return persons.join(paid, "guid", "left").select(
        "guid", "first_day", "last_day", "active_days", "events", "events_7d",
        F.coalesce("orders", none).alias("orders"), F.coalesce("paid_fen", none).alias("paid_fen"))


def update_person_topics(spark: SparkSession, root: str, events: DataFrame, mapping: DataFrame,
                         orders: DataFrame, days: Iterable) -> DataFrame:
    """Add log days ``days`` and write the topic table as of the last of them; returns that table.

    ``mapping`` is the snapshot of that last day. Adding days one by one ends with the same table as
    adding them in one call.
    """
    days, root = sorted(days), root.rstrip("/")
    store_activity(spark, events, root, days)
    activity = spark.read.option("basePath", f"{root}/activity").schema(ACTIVITY).parquet(f"{root}/activity")
    table = person_topics(activity.where(F.col("dt") <= F.lit(days[-1])).drop("dt"), mapping, orders, days[-1])
    sinks.write_day_partition(table, f"{root}/persons", days[-1])
    return spark.read.parquet(f"{root}/persons/dt={days[-1].isoformat()}")
