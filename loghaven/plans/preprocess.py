"""Daily preprocessing: clean, flatten, add area and guid, write the day's partition.

Events are filtered first (rejects, then events with no guid) so the joins only see
rows that survive. The guid lookup shuffles events at most once, by identifier tuple;
the area lookup joins the stored geo dictionary. Steps run per day or,
with ``by=("dt",)``, over many days at once against each day's own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven import schemas
from loghaven.functions.hashing import HASH32
from loghaven.operators.geo import enrich_geo
from loghaven.operators.graph import checkpoint
from loghaven.operators.identity import backfill_guid, drop_unmapped
from loghaven.operators.normalize import epoch_seconds, normalize_field_names
from loghaven.operators.parsing import valid_events
from loghaven.sources.sinks import write_day_partition


def preprocess_events(lines: DataFrame, geo_dict: DataFrame, mapping: DataFrame,
                      key: str = HASH32, by=(), precision: int = 5) -> DataFrame:
    """Valid events with ``guid`` and area, unmapped events dropped.

    Keeps ``dt`` and ``channel`` in front of the event columns. ``mapping`` is one
    snapshot, or with ``by`` a table of snapshots keyed by those columns. The guid lookup reads
    the events twice, so they are stored first and each line is parsed once.
    """
    events = checkpoint(valid_events(lines), "valid-events")
    with_guid = drop_unmapped(backfill_guid(events, mapping, key=key, by=by))
    enriched = enrich_geo(with_guid, geo_dict, precision=precision)
    return enriched.select("dt", "channel", *schemas.EVENT_COLUMNS)


def preprocess_app_log(lines: DataFrame, geo_dict: DataFrame, mapping: DataFrame,
                       key: str = HASH32, by=()) -> DataFrame:
    """The processed app events of ``lines`` (29 columns, plus ``dt``)."""
    app = lines.where(F.col("channel") == "app")
    return preprocess_events(app, geo_dict, mapping, key, by).drop("channel")


def preprocess_all_channels(lines: DataFrame, geo_dict: DataFrame, mapping: DataFrame,
                            key: str = HASH32, by=()) -> DataFrame:
    """Processed events of every channel with one page key name (``pageid``) and
    timestamps in whole epoch seconds."""
    events = preprocess_events(lines, geo_dict, mapping, key, by)
    events = normalize_field_names(events).withColumn("timestamp", epoch_seconds())
    return events.select("dt", "guid", "channel", *schemas.EVENT_COLUMNS[1:])


def write_app_log_day(lines: DataFrame, geo_dict: DataFrame, mapping: DataFrame, root: str,
                      day, key: str = HASH32) -> None:
    """Preprocess the app lines of ``day`` and replace partition ``dt=day`` under ``root``."""
    day_lines = lines.where(F.col("dt") == F.lit(day).cast("date"))
    write_day_partition(preprocess_app_log(day_lines, geo_dict, mapping, key).drop("dt"), root, day)


def write_all_channels_day(lines: DataFrame, geo_dict: DataFrame, mapping: DataFrame, root: str,
                           day, key: str = HASH32) -> None:
    """Preprocess every channel's lines of ``day`` and replace partition ``dt=day``."""
    day_lines = lines.where(F.col("dt") == F.lit(day).cast("date"))
    write_day_partition(preprocess_all_channels(day_lines, geo_dict, mapping, key).drop("dt"), root, day)
