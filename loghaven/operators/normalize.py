"""One naming and one time unit across the app, web and wechat channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaven.functions.timecols import local_day, to_epoch_seconds

# Each channel's name for the page key inside ``event``; all become ``pageid``.
PAGE_KEYS = {"app": "pgid", "web": "pageid", "wechat": "page"}
CANONICAL_PAGE_KEY = "pageid"

# Unit of each channel's ``timestamp``.
TIME_UNITS = {"app": "ms", "web": "s", "wechat": "ms"}


def _by_channel(mapping: dict, value_fn) -> Column:
    expr = None
    for channel, value in mapping.items():
        v = value_fn(value)
        expr = F.when(F.col("channel") == channel, v) if expr is None else expr.when(F.col("channel") == channel, v)
    return expr


def rename_event_key(event: Column, source_key: Column, target: str = CANONICAL_PAGE_KEY) -> Column:
    """Rename ``source_key`` to ``target`` in a string map; when ``target`` is already
    present it keeps its value and ``source_key`` is removed."""
    has_source = F.coalesce(F.map_contains_key(event, source_key), F.lit(False))
    has_target = F.coalesce(F.map_contains_key(event, F.lit(target)), F.lit(False))
    renamed = F.transform_keys(event, lambda k, v: F.when(k == source_key, F.lit(target)).otherwise(k))
    dropped = F.map_filter(event, lambda k, v: k != source_key)
    return (F.when(~has_source | (source_key == F.lit(target)), event)
            .when(has_target, dropped)
            .otherwise(renamed))


def normalize_field_names(events: DataFrame, page_keys: dict = PAGE_KEYS,
                          target: str = CANONICAL_PAGE_KEY) -> DataFrame:
    """Rename each channel's page key inside ``event`` to ``target``; keys of other
    channels and all columns stay as they are."""
    source = _by_channel(page_keys, F.lit)
    return events.withColumn("event", F.when(source.isNull(), F.col("event"))
                             .otherwise(rename_event_key(F.col("event"), source, target)))


def union_channels(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of per-channel tables, adding ``channel`` where missing and filling
    columns a channel lacks with nulls."""
    out = None
    for channel, df in frames.items():
        if "channel" not in df.columns:
            df = df.withColumn("channel", F.lit(channel))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def epoch_seconds(units: dict = TIME_UNITS, column: str = "timestamp") -> Column:
    """Whole epoch seconds of ``column`` using each channel's unit, rounding down."""
    return _by_channel(units, lambda unit: to_epoch_seconds(F.col(column), unit))


def normalize_timestamps(events: DataFrame, units: dict = TIME_UNITS, column: str = "timestamp",
                         seconds_col: str = "ts_sec", day_col: str | None = "event_day") -> DataFrame:
    """Add ``ts_sec`` (epoch seconds as bigint) and the UTC+8 calendar ``event_day``."""
    out = events.withColumn(seconds_col, epoch_seconds(units, column))
    if day_col:
        out = out.withColumn(day_col, local_day(F.col(seconds_col)))
    return out
