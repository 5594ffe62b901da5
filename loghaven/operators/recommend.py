"""Next-page recommendations from page-to-page transitions.

Item association: within each session, the page viewed right after another (a
different page) is one transition; counted over all sessions, transitions give, for
each page, how often every other page follows it. User association: a person's
recommendations are the pages that most often follow the last page they viewed, among
pages they have not viewed yet.

Scale notes. Ordering a session needs a window; to keep a bot's endless session from
becoming one huge window partition, events are ordered within short time buckets of a
session, and the transitions across bucket borders are recovered from each bucket's
first and last page, which is exact. Candidates are looked up by rank, not by joining
every follower of a page to every viewer: a person who has seen ``s`` pages can only
lose ``s`` of the top ranks, so ranks ``1 .. k + s`` hold their exact top ``k``, and each
person fetches exactly those rows with an equi-join on (page, rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghaven.functions.timecols import floor_div
from loghaven.operators.identity import current_guid

PAGE_KEY = "pageid"
BUCKET_SECONDS = 60


def page_views(events: DataFrame, page_key: str = PAGE_KEY) -> DataFrame:
    """``(guid, sessionId, timestamp, page)`` of the ``pageView`` events that name a page."""
    page = F.col("event").getItem(page_key)
    return (events.where((F.col("eventid") == "pageView") & page.isNotNull())
            .select("guid", "sessionId", "timestamp", page.alias("page")))


def page_transitions(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``(page, next_page, transitions)``: how often ``next_page`` directly followed
    ``page`` (a different page) within a session, events ordered by time then page."""
    session = ["guid", "sessionId"]
    bucketed = views.withColumn("bucket", floor_div(F.col("timestamp"), bucket_seconds))
    order = F.struct("timestamp", "page")
    inner_w = Window.partitionBy(*session, "bucket").orderBy("timestamp", "page")
    inner = bucketed.select(F.lag("page").over(inner_w).alias("prev"), F.col("page").alias("nxt"))
    ends = bucketed.groupBy(*session, "bucket").agg(
        F.min_by("page", order).alias("first"), F.max_by("page", order).alias("last"))
    across_w = Window.partitionBy(*session).orderBy("bucket")
    across = ends.select(F.lag("last").over(across_w).alias("prev"), F.col("first").alias("nxt"))
    steps = inner.unionByName(across).where(F.col("prev").isNotNull() & (F.col("prev") != F.col("nxt")))
    return steps.groupBy(F.col("prev").alias("page"), F.col("nxt").alias("next_page")).agg(
        F.count(F.lit(1)).alias("transitions"))


def ranked_followers(transitions: DataFrame) -> DataFrame:
    """Transitions with each page's followers ranked by count (ties to the smaller
    page) and their share of the page's transitions (``score``)."""
    per_page = Window.partitionBy("page")
    by_count = per_page.orderBy(F.col("transitions").desc(), F.col("next_page"))
    return transitions.select(
        "page", "next_page", "transitions",
        F.row_number().over(by_count).alias("rank"),
        (F.col("transitions") / F.sum("transitions").over(per_page)).alias("score"))


def recommend_pages(events: DataFrame, mapping: DataFrame, k: int = 5,
                    bucket_seconds: int = BUCKET_SECONDS, page_key: str = PAGE_KEY) -> DataFrame:
    """Up to ``k`` unseen pages per person (current guid in ``mapping``):
    ``(guid, last_page, rank, pageid, transitions, score)``, best first."""
    views = page_views(events, page_key)
    followers = ranked_followers(page_transitions(views, bucket_seconds))
    # Pages seen per person, pre-aggregated before re-keying to the current guid.
    seen = (current_guid(views.groupBy("guid", "page").agg(
                F.max(F.struct("timestamp", "page")).alias("latest")), mapping)
            .groupBy("guid", "page").agg(F.max("latest").alias("latest")))
    person = seen.groupBy("guid").agg(
        F.max("latest").getField("page").alias("last_page"),
        F.count(F.lit(1)).alias("seen_pages"))
    wanted = person.select("guid", "last_page",
                           F.explode(F.sequence(F.lit(1), F.col("seen_pages") + F.lit(k))).alias("rank"))
    candidates = (wanted.join(followers.withColumnRenamed("page", "last_page"), ["last_page", "rank"])
                  .join(seen.select("guid", F.col("page").alias("next_page")), ["guid", "next_page"],
                        "left_anti"))
    best = Window.partitionBy("guid").orderBy("rank")
    return (candidates.withColumn("pick", F.row_number().over(best)).where(F.col("pick") <= k)
            .select("guid", "last_page", F.col("pick").cast("int").alias("rank"),
                    F.col("next_page").alias("pageid"), "transitions", "score"))
