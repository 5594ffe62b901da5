"""Structured Streaming versions of the daily jobs.

Sources are streaming DataFrames of raw lines ``(dt, channel, line)``, for example files
landing in a folder per day. Every query keeps its progress and state in a checkpoint
location, so a stopped query restarted from it neither loses nor repeats input.

* :func:`start_preprocess` runs the batch preprocessing on each micro-batch
  (``foreachBatch``) and writes each batch's rows under its days, in folders keyed by the
  batch id that a replay replaces, so a retried batch is written once.
* :func:`start_reject_monitor` keeps running counts per day, channel and reason.
* :func:`start_dedupe` drops repeated lines, keeping seen-line state for one day.
* :func:`start_window_counts` counts valid events per event-time window and emits each
  window once the watermark has passed it.
* :func:`start_hourly_active` counts distinct persons per hour from enriched events.
* :func:`start_sessions` follows each person's sessions by inactivity.
* :func:`start_order_events` attaches to each new order the member's log events for the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loghaven import schemas
from loghaven.functions.timecols import LOCAL_OFFSET_SECONDS, floor_div, local_wall_time, to_epoch_seconds
from loghaven.operators import parsing as P
from loghaven.operators.normalize import epoch_seconds
from loghaven.operators.reports import reject_reason_counts
from loghaven.plans.preprocess import preprocess_app_log


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of raw lines ``(dt, channel, line)`` from ``folder``, oldest
    file first, ``max_files_per_trigger`` files per micro-batch, or with
    ``max_bytes_per_trigger`` as many files as that size holds.

    Each file is parsed by few tasks and each micro-batch has a fixed cost, so a large
    backlog in many files is read faster by size.

    The file source lists only the files directly in ``folder``; when files land in
    sub-folders (one per delivery), pass a glob such as ``landing/*``."""
    reader = spark.readStream.schema(schemas.RAW_LOG).option("latestFirst", "false")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start_stateful(writer: DataStreamWriter, spark: SparkSession, trigger: dict | None) -> StreamingQuery:
    """Start a query that keeps state, with two state partitions a core at most.

    Every partition writes its own state files in each micro-batch, however few rows it holds, so the session's
    number of shuffle partitions, chosen for batch jobs, can cost more than the rows. A query that
    restarts from its checkpoint keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(setting, before)


def start_preprocess(lines: DataFrame, geo_cells: DataFrame, snapshots: DataFrame, out: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Preprocess app lines continuously; ``snapshots`` is ``(dt, tag_id, guid)`` so each
    line uses the mapping of its own day. Output rows go to ``out/dt=<day>/batch=<id>``.

    Both tables are read again for every batch, so they should be stored ones: then only
    the snapshots of the batch's days are read, and Spark knows the dictionary's size."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = [F.lit(r[0]) for r in batch.select("dt").distinct().collect()]
        events = preprocess_app_log(batch, geo_cells, snapshots.where(F.col("dt").isin(days)), by=("dt",))
        (events.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").parquet(out))

    writer = (lines.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_preprocessed(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by :func:`start_preprocess`, with ``dt``."""
    df = spark.read.option("basePath", out).parquet(out)
    return df.select(F.col("dt").cast("date").alias("dt"), *schemas.EVENT_COLUMNS)


def start_reject_monitor(lines: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running line counts per (dt, channel, reason); after each micro-batch the full
    current table replaces ``out``."""
    counts = reject_reason_counts(P.classify_rejects(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _start_stateful(writer, lines.sparkSession, trigger)


def start_dedupe(lines: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct (dt, channel, line) once to Parquet under ``out``. A day
    may arrive in any number of files, as long as days come in order: the watermark stays one day behind the newest,
    so a day's lines are dropped, and its seen-line state with them, once lines of the next day have been read.
    The state keeps the SHA-256 digest of each line, not its text."""
    keyed = lines.withColumns({"day_start": F.col("dt").cast("timestamp"), "digest": F.unhex(F.sha2("line", 256))})
    distinct = (keyed.withWatermark("day_start", "1 day")
                .dropDuplicates(["day_start", "dt", "channel", "digest"])
                .select("dt", "channel", "line"))
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start_stateful(writer, lines.sparkSession, trigger)


def start_window_counts(lines: DataFrame, out: str, checkpoint: str, width: str = "10 minutes",
                        lateness: str = "3 days", trigger: dict | None = None) -> StreamingQuery:
    """Valid events per tumbling event-time window and channel, appended to Parquet once
    the watermark (latest event time minus ``lateness``) passes the window's end."""
    events = P.valid_events(lines)
    stamped = events.withColumn("event_time", F.timestamp_seconds(epoch_seconds()))
    counts = (stamped.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", width).alias("w"), "channel")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), "channel", "events"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start_stateful(writer, lines.sparkSession, trigger)


def start_hourly_active(events: DataFrame, out: str, checkpoint: str, lateness: str = "3 days",
                        unit: str = "ms", trigger: dict | None = None) -> StreamingQuery:
    """Distinct guids and rows per UTC+8 hour of event time, from a stream of enriched
    events; each hour is appended once final. Two chained aggregations (per guid, then
    per hour) keep exact distinct counts without holding guid sets."""
    seconds = to_epoch_seconds(F.col("timestamp"), unit)
    hour_sec = seconds - F.pmod(seconds, F.lit(3600))
    stamped = events.select("guid", F.timestamp_seconds(hour_sec).alias("hour_time"))
    per_guid = (stamped.withWatermark("hour_time", lateness)
                .groupBy("hour_time", "guid").agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_guid.groupBy("hour_time")
                .agg(F.count(F.lit(1)).alias("active_guids"), F.sum("n").alias("events")))
    out_cols = per_hour.select(
        local_wall_time(F.unix_seconds("hour_time")).alias("hour_start"),
        "active_guids", F.col("events").cast("bigint").alias("events"))
    writer = (out_cols.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start_stateful(writer, events.sparkSession, trigger)


def start_sessions(events: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30, lateness: str = "3 days",
                   trigger: dict | None = None) -> StreamingQuery:
    """Sessions of each person, from a stream of enriched events with ``timestamp`` in milliseconds: a row belongs
    to the session before it if it comes at most ``gap_minutes`` later. Late rows can lengthen a session or
    join two. A session is appended once final: ``guid, start_ts, end_ts, events``."""
    stamped = events.select("guid", "timestamp", F.timestamp_millis("timestamp").alias("event_time"))
    # Half a millisecond more, so that a row exactly at the limit still belongs.
    gap = f"{gap_minutes * 60_000_000 + 500} microseconds"
    sessions = (stamped.withWatermark("event_time", lateness)
                .groupBy("guid", F.session_window("event_time", gap))
                .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("events"))
                .select("guid", "start_ts", "end_ts", "events"))
    writer = (sessions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start_stateful(writer, events.sparkSession, trigger)


def start_order_events(lines: DataFrame, order_events: DataFrame, out: str, checkpoint: str, before_seconds: int = 172_800,
                       lateness: str = "5 days", trigger: dict | None = None) -> StreamingQuery:
    """Join two streams: each created order line with the member's log events for that product in the
    ``before_seconds`` before it, appended to Parquet as ``order_id, skuid, user_id, order_ts, channel, eventid,
    sessionId, event_ts`` (epoch seconds). An order without any gets one row with nulls, once none can come any more.

    Orders and events may come in any batches and more than once; equal rows count once. Both streams wait
    ``lateness`` for late rows: three days for late log lines, one since a day's lines come in any order, and one
    of slack. Orders and events that can no longer match leave the state.
    """
    opened = order_events.where("status = 'created'")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    orders = (opened.select("order_id", "skuid", "user_id", (floor_div(micros, 1_000_000) - LOCAL_OFFSET_SECONDS).alias("order_ts"))
              .withColumn("order_time", F.timestamp_seconds("order_ts")).withWatermark("order_time", lateness).dropDuplicates())
    events = (P.valid_events(lines)
              .select(F.col("uid").alias("member"), F.col("event").getItem("skuid").alias("product"), "channel", "eventid", "sessionId",
                      epoch_seconds().alias("event_ts")).where("member is not null and product is not null")
              .withColumn("log_time", F.timestamp_seconds("event_ts")).withWatermark("log_time", lateness).dropDuplicates())
    matches = F.expr(f"""member = concat('u', cast(user_id as string)) and product = skuid
                         and log_time <= order_time and log_time >= order_time - interval {before_seconds} seconds""")
    joined = orders.join(events, matches, "left").select(
        "order_id", "skuid", "user_id", "order_ts", "channel", "eventid", "sessionId", "event_ts")
    writer = (joined.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start_stateful(writer, lines.sparkSession, trigger)
