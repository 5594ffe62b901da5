"""Identity mapping: turning components into stable guids and looking guids up.

A mapping snapshot is ``(tag_id, guid)``: one row per identifier id ever seen, with the
guid of its person. Guids are tag ids; a person keeps its guid from day to day and only
changes it when it merges with a person whose guid is smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven import schemas
from loghaven.functions.hashing import HASH32, tag_id
from loghaven.functions.text import tag_or_null
from loghaven.operators.joins import splittable_join


def mapping_to_graph(mapping: DataFrame) -> DataFrame:
    """Star edges ``tag_id -> guid`` of a snapshot; they bypass the support threshold."""
    return mapping.select(F.col("tag_id").alias("src"), F.col("guid").alias("dst"))


def union_history(today: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union of today's thresholded edges and yesterday's star edges, with origin."""
    return (today.select("src", "dst", F.lit("today").alias("origin"))
            .unionByName(history.select("src", "dst", F.lit("history").alias("origin"))))


def inherit_guid(components: DataFrame, previous: DataFrame) -> DataFrame:
    """Guid per vertex: the smallest old guid among the component's vertices present in
    ``previous``, else the component label."""
    prev = previous.select(F.col("tag_id").alias("id"), F.col("guid"))
    old = (components.join(prev, "id")
           .groupBy("component").agg(F.min("guid").alias("old_guid")))
    return (splittable_join(components, old, "component", "left")
            .select(F.col("id").alias("tag_id"),
                    F.coalesce("old_guid", "component").alias("guid")))


def group_members(mapping: DataFrame) -> DataFrame:
    """Ascending distinct member tag ids per guid, with their number."""
    return (mapping.groupBy("guid")
            .agg(F.sort_array(F.collect_set("tag_id")).alias("members"))
            .select("guid", "members", F.size("members").cast("bigint").alias("size")))


def expand_members(groups: DataFrame) -> DataFrame:
    """One ``(tag_id, guid)`` row per member of each guid."""
    return groups.select(F.explode("members").alias("tag_id"), "guid")


def backfill_guid(events: DataFrame, mapping: DataFrame, priority=schemas.GUID_PRIORITY,
                  key: str = HASH32, ignore: tuple[str, ...] = ("null",), by=()) -> DataFrame:
    """Add ``guid``: the guid of the first identifier in ``priority`` order that is usable
    and present in ``mapping``; null when none is. Rows are neither added nor dropped.

    Identifiers are looked up once per distinct list of tag ids rather than per event;
    the events are then joined back on that list, so they are shuffled at most once, and
    not at all when the looked-up lists are few enough to broadcast. ``events`` is read twice:
    store it first when it is costly to compute.
    With ``by`` (for example ``("dt",)``) each group uses the mapping rows with the same
    ``by`` values, so many days can be processed in one job with their own snapshots.
    """
    by = list(by)
    ids = F.array(*[tag_id(tag_or_null(F.col(c), ignore), key) for c in priority])
    with_ids = events.select("*", ids.alias("_ids"))
    candidates = (with_ids.select(*by, "_ids").distinct()
                  .select(*by, "_ids", F.posexplode("_ids").alias("pos", "tag_id")).where(F.col("tag_id").isNotNull()))
    hits = (candidates.join(mapping.select(*by, "tag_id", "guid"), [*by, "tag_id"])
            .groupBy(*by, "_ids").agg(F.min_by("guid", "pos").alias("_guid")))
    joined = splittable_join(with_ids, hits, [*by, "_ids"], "left")
    return joined.select(*events.columns, F.col("_guid").alias("guid"))


def drop_unmapped(events: DataFrame) -> DataFrame:
    """Events that received a guid."""
    return events.where(F.col("guid").isNotNull())


def label_records(records: DataFrame, components: DataFrame, key: str = HASH32,
                  blank_pattern: str = r"\P{javaWhitespace}") -> DataFrame:
    """Prefix each record with the component of its first non-blank field:
    ``gid`` and ``labeled = gid,line`` (both null when the record has no such field)."""
    first = F.get(F.filter("fields", lambda f: F.coalesce(f.rlike(blank_pattern), F.lit(False))), 0)
    keyed = records.select("line", tag_id(first, key).alias("_id"))
    comp = components.select(F.col("id").alias("_id"), F.col("component").alias("gid"))
    joined = keyed.join(comp, "_id", "left")
    return joined.select("gid", "line",
                         F.when(F.col("gid").isNotNull(),
                                F.concat(F.col("gid").cast("string"), F.lit(","), F.col("line")))
                         .alias("labeled"))


def current_guid(df: DataFrame, mapping: DataFrame, column: str = "guid") -> DataFrame:
    """Replace a stored guid by the guid its person has in a later ``mapping``.

    Every guid is the tag id of one of its person's identifiers, and a tag never leaves
    the mapping, so the later snapshot's row for that tag gives the person's current
    guid, even after merges. Pre-aggregate ``df`` before calling this on large data:
    the join shuffles it by guid unless one side is small enough to broadcast.
    """
    later = mapping.select(F.col("tag_id").alias("_old"), F.col("guid").alias("_new"))
    joined = df.join(later, df[column] == later["_old"], "left")
    return joined.select(*[F.coalesce("_new", column).alias(column) if c == column else F.col(c)
                           for c in df.columns])
