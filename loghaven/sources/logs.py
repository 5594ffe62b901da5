"""Raw log lines: one row per line with its arrival day and channel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.sources.tables import read_table

CHANNELS = ("app", "web", "wechat")


def _days_literal(days: Iterable) -> list:
    return [F.lit(d).cast("date") for d in days]


def select_lines(lines: DataFrame, days: Iterable | None = None,
                 channels: Iterable[str] | None = None) -> DataFrame:
    """Keep the lines of the chosen days and channels.

    The predicates are plain comparisons on ``dt`` and ``channel``, so they become
    partition filters on a partitioned layout and pushed filters on a Parquet table.
    """
    if days is not None:
        days = list(days)
        lines = lines.where(F.col("dt").isin(_days_literal(days)))
    if channels is not None:
        lines = lines.where(F.col("channel").isin(list(channels)))
    return lines


def scan_log_lines(spark: SparkSession, root: str, days: Iterable | None = None,
                   channels: Iterable[str] | None = None, fmt: str = "table") -> DataFrame:
    """Read the raw lines of chosen days and channels, text unchanged, repeats kept.

    ``fmt='table'`` reads the ``log_lines`` Parquet table under ``root``;
    ``fmt='text'`` reads a folder tree ``root/dt=YYYY-MM-DD/channel=NAME/*`` of text
    files, where only the chosen folders are listed and read.
    """
    if fmt == "table":
        lines = read_table(spark, root, "log_lines").select("dt", "channel", "line")
    elif fmt == "text":
        lines = (spark.read.option("basePath", root).text(root)
                 .select(F.col("dt").cast("date").alias("dt"),
                         F.col("channel").cast("string").alias("channel"),
                         F.col("value").alias("line")))
    else:
        raise ValueError(f"unknown log format {fmt!r}")
    return select_lines(lines, days, channels)


def log_days(lines: DataFrame) -> list:
    """The distinct arrival days of a log table, ascending (a small driver-side list)."""
    return [r[0] for r in lines.select("dt").distinct().orderBy("dt").collect()]
