"""Rebuilding the warehouse over a range of days, resumable after a stop.

Layout under ``root``::

    geo_dictionary/           the geo dictionary (replaced on every run)
    mapping/dt=YYYY-MM-DD/    one full mapping snapshot per day
    events/dt=YYYY-MM-DD/     one partition of processed app events per day

Each day folder is written in full and committed with Spark's ``_SUCCESS`` marker; a day
is complete when its marker exists. Days run strictly in order, because a snapshot
depends on the previous one. A stopped run restarted with the same parameters skips
complete days and redoes the rest, so it ends with the same rows as an uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven import schemas
from loghaven.functions.hashing import HASH32
from loghaven.operators.geo import dedupe_dictionary, geo_dictionary
from loghaven.operators.graph import checkpoint
from loghaven.operators.identity import current_guid
from loghaven.plans.id_mapping import mapping_from_pairs, pair_table, update_from_pairs
from loghaven.plans.preprocess import preprocess_app_log
from loghaven.sources.sinks import write_day_partitions
from loghaven.sources.storage import folder_names, fresh_path, path_exists, remove_path

EVENT_WRITERS = 6


def _day_text(day) -> str:
    if isinstance(day, str):
        return _dt.date.fromisoformat(day).isoformat()
    return day.isoformat()


def day_folder(root: str, table: str, day) -> str:
    return f"{root.rstrip('/')}/{table}/dt={_day_text(day)}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_geo_dictionary(areas: DataFrame, path: str, precision: int = 5) -> None:
    """Encode the area points and store the dictionary, replacing an earlier copy."""
    geo_dictionary(areas, precision).write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, root: str, day) -> DataFrame:
    return spark.read.schema(schemas.ID_MAPPING).parquet(day_folder(root, "mapping", day))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot as ``(dt, tag_id, guid)``."""
    df = spark.read.option("basePath", f"{root}/mapping").parquet(f"{root}/mapping")
    return df.select(F.col("dt").cast("date").alias("dt"), "tag_id", "guid")


def latest_stored_day(spark: SparkSession, root: str, before) -> str | None:
    """The latest day before ``before`` whose mapping snapshot is complete."""
    days = [name.removeprefix("dt=") for name in folder_names(spark, f"{root.rstrip('/')}/mapping") if name.startswith("dt=")]
    return next((d for d in reversed(days) if d < _day_text(before) and is_complete(spark, day_folder(root, "mapping", d))), None)


def _write_snapshot(spark: SparkSession, root: str, days: list, i: int,
                    min_support: int, max_degree: int | None,
                    pairs: DataFrame | None, replace: bool = False) -> bool:
    """Write the snapshot of ``days[i]`` unless it is complete (or ``replace``); True when written.

    It continues the snapshot of the day before in ``days``, the first one that of the latest
    earlier day stored under ``root``, if any.

    ``pairs`` is the stored pair table of all days that are to be written (``dt`` column).
    """
    folder = day_folder(root, "mapping", days[i])
    if is_complete(spark, folder) and not replace:
        return False
    before = days[i - 1] if i else latest_stored_day(spark, root, days[0])
    day = F.lit(_day_text(days[i])).cast("date")
    day_pairs = pairs.where(F.col("dt") == day).drop("dt")
    if before is None:
        snapshot = mapping_from_pairs(day_pairs, min_support, max_degree=max_degree)
    else:
        snapshot = update_from_pairs(day_pairs, read_snapshot(spark, root, before),
                                     min_support, max_degree=max_degree)
    snapshot.write.mode("overwrite").parquet(folder)
    return True


def store_pair_tables(spark: SparkSession, lines: DataFrame, days: list,
                      key: str = HASH32) -> tuple[DataFrame, str]:
    """Pair tables of all ``days`` built in one job (they depend on the lines only, not
    on earlier snapshots), stored partitioned by ``dt`` in a new folder under the
    checkpoint folder; returns the table and that folder."""
    wanted = lines.where(F.col("dt").isin([F.lit(_day_text(d)).cast("date") for d in days]))
    path = fresh_path(spark, "pair-tables")
    pair_table(wanted, key, by=("dt",)).write.partitionBy("dt").parquet(path)
    out = spark.read.option("basePath", path).parquet(path)
    return out.withColumn("dt", F.col("dt").cast("date")), path


def run_mapping_days(spark: SparkSession, lines: DataFrame, root: str, days: Iterable,
                     min_support: int = 3, key: str = HASH32,
                     max_degree: int | None = None, pairs: DataFrame | None = None) -> list:
    """Write one mapping snapshot per day, in order, skipping complete days.

    Every day merges into the snapshot of the day before it, the first of ``days`` into the latest
    stored one; without any it starts a new mapping. Returns the days written in this call.

    The lines of all days are parsed in one job, by as many tasks as the table allows: one
    day alone often lies in a single block of its file, which only one task can read. A caller that
    has stored the ``pairs`` of these days (see :func:`store_pair_tables`) passes them, and no line is parsed.
    """
    days = list(days)
    missing = [d for d in days if not is_complete(spark, day_folder(root, "mapping", d))]
    if not missing:
        return []
    pairs_path = None
    if pairs is None:
        pairs, pairs_path = store_pair_tables(spark, lines, missing, key)
    written = [day for i, day in enumerate(days)
               if _write_snapshot(spark, root, days, i, min_support, max_degree, pairs)]
    if pairs_path is not None:
        remove_path(spark, pairs_path)
    return written


def rebuild_warehouse_range(spark: SparkSession, lines: DataFrame, areas: DataFrame, root: str,
                            first=None, last=None, min_support: int = 3,
                            key: str = HASH32, max_degree: int | None = None,
                            replace: bool = False) -> DataFrame:
    """Build the geo dictionary, then for each day in order its mapping snapshot and its
    partition of processed app events; returns all written events with ``dt``.

    ``first`` and ``last`` default to the range of ``dt`` in ``lines``. ``max_degree``
    keeps each day's hub tags out of the mapping (see ``id_mapping.hub_ids``).

    A range that starts after a stored day continues that day's snapshot, so the nightly run is
    ``first=today``. ``replace`` redoes days that are already complete, for input that was delivered
    again; later days build on them, so leave ``last`` open then.

    A day's events need only that day's snapshot, so they are written by background
    workers while later snapshots are built. Snapshots are written strictly in day order.
    The events of up to ``EVENT_WRITERS`` days are written at a time, since a day's lines
    often lie in one or two blocks of their file, which keep only as many tasks busy.
    """
    all_days = [r[0] for r in lines.select("dt").distinct().orderBy("dt").collect()]
    days = [d for d in all_days
            if (first is None or d >= _as_date(first)) and (last is None or d <= _as_date(last))]
    dict_path = f"{root.rstrip('/')}/geo_dictionary"
    write_geo_dictionary(areas, dict_path)
    cells = checkpoint(dedupe_dictionary(spark.read.schema(schemas.GEO_DICTIONARY).parquet(dict_path)))

    def write_events(day) -> None:
        day_lines = lines.where(F.col("dt") == F.lit(_day_text(day)).cast("date"))
        events = preprocess_app_log(day_lines, cells, read_snapshot(spark, root, day), key)
        events.drop("dt").write.mode("overwrite").parquet(day_folder(root, "events", day))

    missing = [d for d in days if replace or not is_complete(spark, day_folder(root, "mapping", d))]
    pairs, pairs_path = store_pair_tables(spark, lines, missing, key) if missing else (None, None)
    with ThreadPoolExecutor(max_workers=EVENT_WRITERS) as writer:
        pending = []
        for i, day in enumerate(days):
            _write_snapshot(spark, root, days, i, min_support, max_degree, pairs, replace)
            if replace or not is_complete(spark, day_folder(root, "events", day)):
                pending.append(writer.submit(write_events, day))
        for job in pending:
            job.result()
    if pairs_path is not None:
        # Every snapshot is written; the pair tables this run stored are no longer needed.
        remove_path(spark, pairs_path)
    return read_events(spark, root, days)


def read_events(spark: SparkSession, root: str, days: Iterable | None = None) -> DataFrame:
    """Processed events of the chosen days (all stored days by default) with ``dt``."""
    base = f"{root.rstrip('/')}/events"
    df = spark.read.option("basePath", base).parquet(base)
    df = df.withColumn("dt", F.col("dt").cast("date"))
    if days is not None:
        df = df.where(F.col("dt").isin([F.lit(_day_text(d)).cast("date") for d in days]))
    return df.select("dt", *schemas.EVENT_COLUMNS)


def person_counts(spark: SparkSession, root: str, days: Iterable) -> DataFrame:
    """``dt, guid, tags, events`` for each person of each day's snapshot: the number of tags, and of
    event rows written that day."""
    days = [F.lit(_day_text(d)).cast("date") for d in days]
    tags = read_snapshots(spark, root).where(F.col("dt").isin(days)).groupBy("dt", "guid").agg(F.count("*").alias("tags"))
    events = read_events(spark, root).where(F.col("dt").isin(days)).groupBy("dt", "guid").agg(F.count("*").alias("events"))
    return tags.join(events, ["dt", "guid"], "left").select("dt", "guid", "tags", F.coalesce("events", F.lit(0)).alias("events"))


def redo_redelivered_days(spark: SparkSession, lines: DataFrame, again: DataFrame, areas: DataFrame, root: str,
                          min_support: int = 3) -> list[_dt.date]:
    """Redo, in the warehouse stored at ``root``, the days that folders delivered ``again`` change; returns those days.

    A folder is all lines of one day and channel. It replaces the one in ``lines`` or is added to them. Mappings build on
    each other, so the first such day and all later ones are redone, from the stored snapshot of the day
    before. Earlier days are neither read nor written. Without folders nothing happens; a second run ends the same.
    """
    again = again.select("dt", "channel", "line")
    first = again.agg(F.min("dt")).first()[0]
    if first is None:
        return []
    whole = (lines.where(F.col("dt") >= F.lit(first)).join(again.select("dt", "channel").distinct(), ["dt", "channel"], "left_anti")
             .unionByName(again))
    rebuild_warehouse_range(spark, whole, areas, root, first, min_support=min_support, replace=True)
    return [r[0] for r in whole.select("dt").distinct().orderBy("dt").collect()]


def read_restated_events(spark: SparkSession, path: str) -> DataFrame:
    """Events stored by day at ``path``, with ``written_guid``: the guid a row had when it was first written."""
    stored = spark.read.parquet(path).schema
    if "written_guid" not in stored.names:
        stored = stored.add("written_guid", "long")
    # Days that were never restated lack the column.
    events = spark.read.schema(stored).option("basePath", path).parquet(path)
    return events.withColumns({"dt": F.col("dt").cast("date"), "written_guid": F.coalesce("written_guid", "guid")})


def restate_events(spark: SparkSession, path: str, mapping: DataFrame) -> list[_dt.date]:
    """Bring the events stored by day at ``path`` up to the persons of ``mapping``, in place; returns the days rewritten.

    Only days with a person who has merged since are rewritten, each from a stored copy, so a run that
    stops half-way can be repeated. Running it again rewrites nothing.
    """
    events = read_restated_events(spark, path)
    persons = checkpoint(events.select("dt", "guid", F.col("guid").alias("now")).distinct(), "persons")
    days = [r[0] for r in current_guid(persons, mapping, "now").where("guid <> now").select("dt").distinct().orderBy("dt").collect()]
    if days:
        restated = checkpoint(current_guid(events.where(F.col("dt").isin(days)), mapping), "restated")
        write_day_partitions(restated, path)
    return days


def _as_date(d):
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d
