"""Quality, activity and identity reports over parsed lines, events and snapshots.

Every report is a grouped aggregation with map-side combining, so a hot key (one bot
device, one placeholder identifier) costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghaven.functions.hashing import HASH32, tag_id
from loghaven.functions.text import not_blank
from loghaven.operators.graph import checkpoint
from loghaven.schemas import UNKNOWN


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Line occurrences per (dt, channel, reason); valid lines count as ``valid``."""
    reason = F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("reason")
    return classified.groupBy("dt", "channel", reason).agg(F.count(F.lit(1)).alias("lines"))


def quarantine(classified: DataFrame) -> DataFrame:
    """The rejected lines with their reason."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("dt", "channel", "line", "reject_reason"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once within a day and channel, compared exactly."""
    return (lines.groupBy("dt", "channel", "line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(stamped: DataFrame) -> DataFrame:
    """Line occurrences per (dt, channel, days between folder day and event day)."""
    late = F.datediff(F.col("dt"), F.col("event_day")).cast("int").alias("days_late")
    return stamped.groupBy("dt", "channel", late).agg(F.count(F.lit(1)).alias("lines"))


def unknown_area_rate(enriched: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Events, events without a matched area and their share per (dt, channel)."""
    out = enriched.groupBy("dt", "channel").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("province") == unknown, 1)).alias("unknown"))
    return out.withColumn("rate", F.col("unknown").cast("double") / F.col("events").cast("double"))


def events_by_province(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("province").agg(F.count(F.lit(1)).alias("events"))


def daily_active_guids(events: DataFrame) -> DataFrame:
    """Distinct guids and events per (dt, channel), plus channel ``all`` per day."""
    per_channel = events.groupBy("dt", "channel").agg(
        F.count_distinct("guid").alias("active_guids"), F.count(F.lit(1)).alias("events"))
    overall = events.groupBy("dt").agg(
        F.lit("all").alias("channel"),
        F.count_distinct("guid").alias("active_guids"), F.count(F.lit(1)).alias("events"))
    return per_channel.unionByName(overall)


def top_active_guids(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` guids with the most events (ties to the smaller guid) with their
    distinct non-blank devices. Only the top rows reach one task (a bounded top-k)."""
    per = events.groupBy("guid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(not_blank("deviceId"), F.col("deviceId"))).alias("devices"))
    top = per.orderBy(F.col("events").desc(), F.col("guid").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("guid").asc())
    return top.select(F.row_number().over(w).alias("rank"), "guid", "events", "devices")


def province_daily_snapshot(events: DataFrame) -> DataFrame:
    """Events and distinct guids per (dt, province), and the distinct guids seen in the
    province on any day up to dt."""
    daily = events.groupBy("dt", "province").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("guid").alias("guids"))
    # A guid counts from its first day in the province onward.
    first_seen = events.groupBy("province", "guid").agg(F.min("dt").alias("first_dt"))
    new_per_day = first_seen.groupBy("province", F.col("first_dt").alias("dt")).agg(
        F.count(F.lit(1)).alias("new_guids"))
    days = daily.select("dt", "province")
    cumulative = (days.join(new_per_day.withColumnRenamed("dt", "nd"), "province")
                  .where(F.col("nd") <= F.col("dt"))
                  .groupBy("dt", "province").agg(F.sum("new_guids").alias("cumulative_guids")))
    return (daily.join(cumulative, ["dt", "province"], "left")
            .select("dt", "province", "events", "guids",
                    F.coalesce("cumulative_guids", F.lit(0)).cast("bigint").alias("cumulative_guids")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (guid, sessionId): events, first and last second, duration, distinct
    pages and channels."""
    page = F.col("event").getItem("pageid")
    return (events.groupBy("guid", "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count_distinct(page).alias("pages"), F.count_distinct("channel").alias("channels"))
        .withColumn("duration_sec", F.col("end_ts") - F.col("start_ts"))
        .select("guid", "sessionId", "events", "start_ts", "end_ts", "duration_sec", "pages", "channels"))


def guid_daily_summary(events: DataFrame, day_col: str = "event_day", unknown: str = UNKNOWN) -> DataFrame:
    """Per (guid, event_day): events, sessions, page views, channels and the most
    frequent known province (ties to the smallest, ``unknown`` if none)."""
    base = events.groupBy("guid", day_col).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("eventid") == "pageView", 1)).alias("page_views"),
        F.count_distinct("channel").alias("channels"))
    prov = (events.where(F.col("province") != unknown)
            .groupBy("guid", day_col, "province").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("guid", day_col)
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("province"))).alias("best"))
            .select("guid", day_col, F.col("best.province").alias("province")))
    return (base.join(prov, ["guid", day_col], "left")
            .select("guid", day_col, "events", "sessions", "page_views", "channels",
                    F.coalesce("province", F.lit(unknown)).alias("province")))


def page_views_by_page(events: DataFrame) -> DataFrame:
    """Views per (dt, pageid) of ``pageView`` events, with distinct channels and sessions."""
    page = F.col("event").getItem("pageid")
    views = events.where((F.col("eventid") == "pageView") & page.isNotNull())
    return views.groupBy("dt", page.alias("pageid")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("channel").alias("channels"),
        F.count_distinct("sessionId").alias("sessions"))


def hash_collisions(tagged: DataFrame, key: str = HASH32) -> DataFrame:
    """Tag ids shared by more than one distinct tag text."""
    texts = tagged.select(F.explode("tags").alias("tag")).distinct()
    per_id = texts.select(tag_id(F.col("tag"), key).alias("tag_id"), "tag")
    return (per_id.groupBy("tag_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
            .select("tag_id", "tags", F.size("tags").cast("bigint").alias("n"))
            .where(F.col("n") > 1))


def hub_identifiers(tagged: DataFrame, frequent: DataFrame, threshold: int = 50,
                    key: str = HASH32) -> DataFrame:
    """Per (dt, tag): tags whose vertex has more than ``threshold`` distinct frequent
    neighbours that day, with the number of line occurrences carrying the tag."""
    und = (frequent.select("dt", F.col("src").alias("u"), F.col("dst").alias("v"))
           .unionByName(frequent.select("dt", F.col("dst").alias("u"), F.col("src").alias("v"))))
    degree = und.groupBy("dt", F.col("u").alias("id")).agg(F.count_distinct("v").alias("degree"))
    hubs = degree.where(F.col("degree") > threshold)
    lines = (tagged.select("dt", F.explode("tags").alias("tag"))
             .groupBy("dt", "tag").agg(F.count(F.lit(1)).alias("lines")))
    texts = lines.select("dt", "tag", tag_id(F.col("tag"), key).alias("id"), "lines")
    return hubs.join(texts, ["dt", "id"]).select("dt", "tag", "degree", "lines")


def previous_days(snapshots: DataFrame) -> DataFrame:
    """``(dt, prev_dt)`` for every stored day after the first. The list of days is a
    small calendar, built on the driver instead of with a global window."""
    days = sorted(r[0] for r in snapshots.select("dt").distinct().collect())
    spark = snapshots.sparkSession
    return spark.createDataFrame(list(zip(days[1:], days[:-1])), "dt date, prev_dt date")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Tags of each day's snapshot that are new or moved to another guid since the
    previous stored day: (dt, tag_id, change, old_guid, new_guid)."""
    cur = (snapshots.join(F.broadcast(previous_days(snapshots)), "dt")
           .select("dt", "prev_dt", "tag_id", F.col("guid").alias("new_guid")))
    old = snapshots.select(F.col("dt").alias("prev_dt"), "tag_id", F.col("guid").alias("old_guid"))
    joined = cur.join(old, ["prev_dt", "tag_id"], "left")
    return (joined.where(F.col("old_guid").isNull() | (F.col("old_guid") != F.col("new_guid")))
            .select("dt", "tag_id",
                    F.when(F.col("old_guid").isNull(), F.lit("new")).otherwise(F.lit("moved")).alias("change"),
                    "old_guid", "new_guid"))


def guid_merges(snapshots: DataFrame) -> DataFrame:
    """Per day and old guid of the previous snapshot whose tags now carry another guid:
    the new guid and the number of old tags involved."""
    old = snapshots.select(F.col("dt").alias("prev_dt"), "tag_id", F.col("guid").alias("old_guid"))
    cur = (snapshots.join(F.broadcast(previous_days(snapshots)), "dt")
           .select("dt", "prev_dt", "tag_id", F.col("guid").alias("new_guid")))
    moved = cur.join(old, ["prev_dt", "tag_id"]).where(F.col("old_guid") != F.col("new_guid"))
    return moved.groupBy("dt", "old_guid").agg(F.min("new_guid").alias("new_guid"),
                                               F.count(F.lit(1)).alias("tags"))


def new_guids_per_day(snapshots: DataFrame) -> DataFrame:
    """Per day: guids never seen in an earlier snapshot, distinct guids, and guids of
    the previous snapshot that are gone."""
    guids = snapshots.select("dt", "guid").distinct()
    first = guids.groupBy("guid").agg(F.min("dt").alias("first_dt"))
    new = first.groupBy(F.col("first_dt").alias("dt")).agg(F.count(F.lit(1)).alias("new_guids"))
    total = guids.groupBy("dt").agg(F.count(F.lit(1)).alias("total_guids"))
    earlier = (guids.withColumnRenamed("dt", "prev_dt")
               .join(F.broadcast(previous_days(snapshots)), "prev_dt"))
    gone = (earlier.join(guids, ["dt", "guid"], "left_anti")
            .groupBy("dt").agg(F.count(F.lit(1)).alias("merged_guids")))
    return (total.join(new, "dt", "left").join(gone, "dt", "left")
            .select("dt", F.coalesce("new_guids", F.lit(0)).cast("bigint").alias("new_guids"),
                    "total_guids",
                    F.coalesce("merged_guids", F.lit(0)).cast("bigint").alias("merged_guids")))


def component_sizes(mapping: DataFrame) -> DataFrame:
    """How many guids have exactly ``size`` tags."""
    sizes = mapping.groupBy("guid").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("guids"))


def _distinct_per_combination(cells: DataFrame, dimensions: list[str], item: str, name: str) -> DataFrame:
    """Distinct values of ``item`` for every combination of values of every subset of ``dimensions``.

    All rows of an item are brought together before they are spread over the subsets, so repeats meet
    within a task and only the counts move after that.
    """
    subsets = [F.struct(F.lit(i).alias("_subset"), *(F.when(F.lit(bool(i >> k & 1)), F.col(d)).alias(d) for k, d in enumerate(dimensions)))
               for i in range(2 ** len(dimensions))]
    together = cells.select(*dimensions, item).distinct().repartition(item)
    spread = together.select(item, F.inline(F.array(*subsets))).distinct()
    return spread.groupBy("_subset", *dimensions).agg(F.count(item).alias(name)).drop("_subset")


def operations_cube(events: DataFrame, dimensions=("dt", "channel", "province", "eventid")) -> DataFrame:
    """Events, distinct sessions and distinct persons for every combination of values of every subset of
    ``dimensions``; a dimension that a row does not tell apart is null.

    Events are first reduced to one stored row per combination, session and person.
    """
    dimensions = list(dimensions)
    cells = checkpoint(events.groupBy(*dimensions, "sessionId", "guid").agg(F.count(F.lit(1)).alias("n")), "cube-cells")
    totals = cells.groupBy(*dimensions).agg(F.sum("n").alias("n")).cube(*dimensions).agg(F.sum("n").alias("events"))
    sessions = _distinct_per_combination(cells, dimensions, "sessionId", "sessions")
    persons = _distinct_per_combination(cells, dimensions, "guid", "persons")
    measures = ("events", "sessions", "persons")
    # Grouping treats nulls as equal, which a join on the dimensions would not.
    merged = totals.unionByName(sessions, allowMissingColumns=True).unionByName(persons, allowMissingColumns=True)
    return merged.groupBy(*dimensions).agg(*(F.max(m).alias(m) for m in measures))
