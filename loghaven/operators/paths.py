"""Page paths that many sessions share.

A path is two or more page views that directly follow one another in a session. Paths grow by one page a
round: a longer path can only be frequent if both its part without the last page and its part without the
first page are, so each round joins the occurrences of frequent paths with those one view later and
counts what comes out. The rounds end with the longest frequent path.

Views of a session are numbered within short time buckets, and the buckets are linked by their counts, so a
bot's endless session is never sorted in one task. Paths are known by numbers while they grow; their pages are
put together once for each distinct path, not for each occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghaven.functions.timecols import floor_div
from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

SESSION = ["guid", "sessionId"]
BUCKET_SECONDS = 60


def session_steps(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``guid, sessionId, step, page``: the views of each session (``guid, sessionId, timestamp, page``) numbered
    by time, then page. Neighbouring views of the same page are one step."""
    bucketed = views.distinct().withColumn("bucket", floor_div("timestamp", bucket_seconds))
    order = F.struct("timestamp", "page")
    inside = Window.partitionBy(*SESSION, "bucket").orderBy("timestamp", "page")
    # The first view of a bucket is compared with the bucket before it, once that is known.
    marked = checkpoint(bucketed.withColumn("before", F.lag("page").over(inside))
                        .where("before is null or before <> page")
                        .withColumn("place", F.row_number().over(inside)), "bucket-steps")
    buckets = marked.groupBy(*SESSION, "bucket").agg(
        F.min_by("page", order).alias("opening"), F.max_by("page", order).alias("closing"), F.count(F.lit(1)).alias("n"))
    history = Window.partitionBy(*SESSION).orderBy("bucket")
    repeats = F.coalesce(F.lag("closing").over(history) == F.col("opening"), F.lit(False))
    linked = (buckets.withColumn("repeats", repeats)
              .withColumn("done", F.sum(F.col("n") - F.col("repeats").cast("int")).over(history))
              .select(*SESSION, "bucket", "repeats", (F.col("done") - F.col("n")).alias("offset")))
    return (splittable_join(marked, linked, [*SESSION, "bucket"]).where("place > 1 or not repeats")
            .select(*SESSION, (F.col("offset") + F.col("place")).alias("step"), "page"))


def frequent_paths(views: DataFrame, min_sessions: int = 5) -> DataFrame:
    """``path, sessions, persons`` for every path that occurs in at least ``min_sessions`` sessions of ``views``
    (``guid, sessionId, timestamp, page``), with the persons that these sessions belong to."""
    steps = checkpoint(session_steps(views), "session-steps")
    known = checkpoint(steps.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
                       .select(F.monotonically_increasing_id().alias("id"), F.array("page").alias("path")), "pages")
    here = splittable_join(steps, known.select("id", F.col("path")[0].alias("page")), "page").select(*SESSION, "step", "id")
    found = []
    while True:
        later = here.select(*SESSION, (F.col("step") - 1).alias("step"), F.col("id").alias("rest"))
        longer = checkpoint(here.join(later, [*SESSION, "step"]), "paths")
        counted = (longer.groupBy("id", "rest", *SESSION).agg(F.lit(1).alias("one"))
                   .groupBy("id", "rest", "guid").agg(F.count("one").alias("n"))
                   .groupBy("id", "rest").agg(F.sum("n").alias("sessions"), F.count("n").alias("persons"))
                   .where(F.col("sessions") >= min_sessions))
        last = known.select(F.col("id").alias("rest"), F.element_at("path", -1).alias("last"))
        grown = checkpoint(counted.join(known.select("id", "path"), "id").join(last, "rest").select(
            F.monotonically_increasing_id().alias("longer"), "id", "rest", F.concat("path", F.array("last")).alias("path"), "sessions", "persons"), "grown")
        found.append(grown.select("path", "sessions", "persons"))
        if grown.isEmpty():
            return reduce(DataFrame.unionByName, found)
        here = splittable_join(longer, grown.select("id", "rest", "longer"), ["id", "rest"]).select(*SESSION, "step", F.col("longer").alias("id"))
        known = grown.select(F.col("longer").alias("id"), "path")
