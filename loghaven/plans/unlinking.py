"""Taking apart persons whom the daily mapping merged by a link that no longer holds.

The daily mapping never forgets a link. So a borrowed or resold device joins two people for good. Here every link is
stored with the last day on which both of its tags were on one line. A link has expired when both tags
went on without each other for some days. Links of tags that fell silent stay, since nothing speaks against them.

Only persons with an expired link are rebuilt. The mended snapshot is a table of its own, and the
daily mapping goes on from its own snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.operators.graph import checkpoint, connected_components
from loghaven.operators.joins import splittable_join


def link_history(pairs: DataFrame, min_support: int = 3, previous: DataFrame | None = None) -> DataFrame:
    """``src, dst, last_together`` for every pair of tags that ``min_support`` lines of one day linked.

    ``pairs`` is a pair table with days (``dt``). ``previous`` is the history before those days. A pair
    that is no link yet needs no memory, because on the day that links it its tags are together.
    """
    links = (pairs.where("kind = 1").groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
             .agg(F.max("dt").alias("last_together"), (F.max("support") >= min_support).alias("linked")))
    if previous is not None:
        links = (links.unionByName(previous.withColumn("linked", F.lit(True))).groupBy("src", "dst")
                 .agg(F.max("last_together").alias("last_together"), F.max("linked").alias("linked")))
    return links.where("linked").drop("linked")


def tag_history(pairs: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """``tag_id, last_seen`` for every tag of a pair table with days, and of the history before those days."""
    seen = pairs.where("kind = 0").select(F.col("a").alias("tag_id"), F.col("dt").alias("last_seen"))
    if previous is not None:
        seen = seen.unionByName(previous)
    return seen.groupBy("tag_id").agg(F.max("last_seen").alias("last_seen"))


def mark_expired(links: DataFrame, tags: DataFrame, keep_days: int = 3) -> DataFrame:
    """``links`` with ``expired``: each of the two tags was last seen ``keep_days`` or more after they were last together."""
    for end in ("src", "dst"):
        links = splittable_join(links, tags.select(F.col("tag_id").alias(end), F.col("last_seen").alias(f"{end}_seen")), end)
    silent_from = F.least("src_seen", "dst_seen")
    return links.select("src", "dst", (F.datediff(silent_from, "last_together") >= keep_days).alias("expired"))


def split_by_links(mapping: DataFrame, links: DataFrame) -> DataFrame:
    """``tag_id, old_guid, guid`` for every row of a snapshot, where persons are taken apart along expired links.

    ``links`` are all links that made the snapshot, with ``expired``. The part that holds the tag named by the
    old guid keeps it; any other part takes its smallest tag. Persons without an expired link are not read further.
    """
    owned = checkpoint(splittable_join(links, mapping.select(F.col("tag_id").alias("src"), "guid"), "src"), "owned-links")
    torn = checkpoint(owned.where("expired").select("guid").distinct(), "torn-persons")
    tags = splittable_join(mapping.select("tag_id", "guid"), torn.withColumn("torn", F.lit(True)), "guid", "left")
    tags = checkpoint(tags.withColumn("torn", F.coalesce("torn", F.lit(False))), "torn-tags")
    held = splittable_join(owned.where("not expired"), torn, "guid").select("src", "dst")
    parts = connected_components(tags.where("torn").select(F.col("tag_id").alias("id")), held)
    placed = checkpoint(tags.where("torn").join(parts.withColumnRenamed("id", "tag_id"), "tag_id"), "parts")
    # A tag lies in one part only, so at most one part holds the tag of the old guid.
    first = placed.where("tag_id = guid").select("component", F.lit(True).alias("first"))
    mended = splittable_join(placed, first, "component", "left").select(
        "tag_id", F.col("guid").alias("old_guid"), F.when(F.col("first"), F.col("guid")).otherwise(F.col("component")).alias("guid"))
    return tags.where("not torn").select("tag_id", F.col("guid").alias("old_guid"), "guid").unionByName(mended)
