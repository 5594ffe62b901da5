"""Per-person profile tags for segmentation, over processed events of all channels.

The profile is built in two grouped aggregations. Each event is spread into a few
``(kind, value)`` facts (its day, session, channel, province, device, operating system
and app version); the first aggregation counts each fact per stored guid with map-side
combining, so a bot's millions of events become one partial row per fact and task.
Stored guids are then re-keyed to the person's current guid (persons merge over time)
on these pre-aggregated rows, and the second aggregation folds the facts of each
person into one row of measures and rule-based tags.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaven.functions.text import not_blank
from loghaven.functions.timecols import local_day
from loghaven.operators.identity import current_guid
from loghaven.schemas import UNKNOWN

# Bands of events per active day, highest first: (band, lowest rate).
ACTIVITY_BANDS = (("heavy", 20.0), ("regular", 5.0), ("light", 0.0))
# A person first seen within this many days of the as-of day is "new"; one not seen
# within it is "dormant".
RECENT_DAYS = 7


def _fact(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))


def _known(c: str) -> Column:
    return F.when(not_blank(c), F.col(c))


def profile_facts(events: DataFrame) -> DataFrame:
    """``(guid, kind, value, n, last_ts)`` per stored guid and fact; ``timestamp`` must
    be epoch seconds."""
    day = local_day(F.col("timestamp"))
    province = F.when(F.col("province") != F.lit(UNKNOWN), F.col("province"))
    facts = F.array(
        _fact("day", day), _fact("session", _known("sessionId")), _fact("channel", F.col("channel")),
        _fact("province", province), _fact("device", _known("deviceId")),
        _fact("os", _known("osName")), _fact("app_version", _known("appVer")))
    spread = events.select("guid", "timestamp", F.inline(facts)).where(F.col("value").isNotNull())
    return spread.groupBy("guid", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_ts"))


def _most_frequent(kind: str) -> Column:
    """The value of ``kind`` with the most events; ties go to the smallest value."""
    is_kind = F.col("kind") == kind
    return F.min_by(F.when(is_kind, F.col("value")),
                    F.when(is_kind, F.struct((-F.col("n")).alias("neg"), F.col("value"))))


def _count_of(kind: str) -> Column:
    return F.count(F.when(F.col("kind") == kind, 1))


def profile_tags(events: DataFrame, mapping: DataFrame, as_of,
                 bands=ACTIVITY_BANDS, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per person (current guid in ``mapping``) with activity measures, main
    channel, province and operating system, latest app version, and tags:
    ``activity_band``, ``lifecycle`` (new, active or dormant as of ``as_of``),
    ``multi_device`` and ``omni_channel``."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    facts = current_guid(profile_facts(events), mapping)
    facts = facts.groupBy("guid", "kind", "value").agg(
        F.sum("n").alias("n"), F.max("last_ts").alias("last_ts"))
    is_day = F.col("kind") == "day"
    is_app = F.col("kind") == "app_version"
    person = facts.groupBy("guid").agg(
        F.sum(F.when(is_day, F.col("n"))).cast("bigint").alias("events"),
        _count_of("day").alias("active_days"),
        F.min(F.when(is_day, F.col("value"))).cast("date").alias("first_day"),
        F.max(F.when(is_day, F.col("value"))).cast("date").alias("last_day"),
        _count_of("session").alias("sessions"),
        _count_of("channel").alias("channels"),
        _count_of("device").alias("devices"),
        _most_frequent("channel").alias("main_channel"),
        _most_frequent("province").alias("main_province"),
        _most_frequent("os").alias("main_os"),
        F.max_by(F.when(is_app, F.col("value")),
                 F.when(is_app, F.struct("last_ts", "value"))).alias("app_version"))
    rate = F.col("events") / F.col("active_days")
    band = None
    for name, low in bands:
        band = F.when(rate >= low, name) if band is None else band.when(rate >= low, name)
    as_of_day = F.lit(as_of.isoformat()).cast("date")
    recent = F.date_sub(as_of_day, recent_days - 1)
    lifecycle = (F.when(F.col("first_day") >= recent, "new")
                 .when(F.col("last_day") < recent, "dormant")
                 .otherwise("active"))
    return person.select(
        "guid", "events", "active_days", "sessions", "first_day", "last_day",
        F.round(rate, 2).alias("events_per_day"), "channels", "devices",
        F.coalesce("main_channel", F.lit(UNKNOWN)).alias("main_channel"),
        F.coalesce("main_province", F.lit(UNKNOWN)).alias("main_province"),
        "main_os", "app_version",
        band.alias("activity_band"), lifecycle.alias("lifecycle"),
        (F.col("devices") > 1).alias("multi_device"), (F.col("channels") > 1).alias("omni_channel"))


def retention_cohorts(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Weekly retention: persons (current guids) grouped by the week (starting Monday,
    local time) of their first event; per cohort and number of weeks since, the persons
    active that week, the cohort size and their share."""
    week = F.date_trunc("week", local_day(F.col("timestamp")).cast("timestamp")).cast("date")
    active = events.select("guid", week.alias("week")).distinct()
    active = current_guid(active, mapping).distinct()
    first = active.groupBy("guid").agg(F.min("week").alias("cohort_week"))
    since = F.floor(F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    counts = (active.join(first, "guid")
              .groupBy("cohort_week", since.alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_persons")))
    sizes = counts.where(F.col("weeks_since") == 0).select(
        "cohort_week", F.col("active_persons").alias("cohort_persons"))
    return (counts.join(sizes, "cohort_week")
            .select("cohort_week", "weeks_since", "active_persons", "cohort_persons",
                    (F.col("active_persons") / F.col("cohort_persons")).alias("retained_share")))
