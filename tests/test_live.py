"""Sessions followed live and persons counted from summaries, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows
from loghaven.operators.audience import daily_summaries, persons_in_ranges
from loghaven.schemas import RAW_LOG
from loghaven.sources.storage import folder_names, fresh_path
from loghaven.streaming.jobs import read_line_stream, start_dedupe, start_order_events, start_sessions

MINUTE = 60_000


def test_sessions_merge_when_late_rows_arrive(spark):
    base = 1_709_251_200_000
    batches = [[(1, 0), (1, 30), (1, 61), (2, 0), (2, 50)],    # 30 minutes later still belongs, 31 does not
               [(2, 25), (1, 61)],                             # joins the two sessions of 2
               [(9, 60 * 24 * 10)], [(9, 60 * 24 * 10)]]       # time moves on, which makes the others final
    folder, out = fresh_path(spark, "landing"), fresh_path(spark, "sessions")
    for i, batch in enumerate(batches):
        spark.createDataFrame([(g, base + m * MINUTE) for g, m in batch], "guid long, timestamp long").coalesce(1).write.parquet(f"{folder}/{i}")
    events = spark.readStream.schema("guid long, timestamp long").option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    start_sessions(events, out, fresh_path(spark, "progress")).awaitTermination()
    found = [(g, (a - base) // MINUTE, (b - base) // MINUTE, n) for g, a, b, n in rows(spark.read.parquet(out), "guid", "start_ts", "end_ts", "events")]
    assert sorted(found) == [(1, 0, 30, 2), (1, 61, 61, 2), (2, 0, 50, 3)]


def test_persons_of_any_range(spark):
    days = [dt.date(2024, 3, n) for n in (1, 2, 5)]
    persons = {days[0]: range(0, 40_000), days[1]: range(30_000, 70_000), days[2]: range(0, 9)}
    events = spark.createDataFrame([(d, r.start, r.stop) for d, r in persons.items()], "dt date, a long, b long").selectExpr(
        "dt", "explode(sequence(a, b - 1)) as guid")
    found = persons_in_ranges(daily_summaries(events.unionByName(events.limit(500)))).collect()
    assert sorted((r.first_dt, r.last_dt) for r in found) == [(a, b) for a in days for b in days if a <= b]
    for r in found:
        every = set().union(*(p for d, p in persons.items() if r.first_dt <= d <= r.last_dt))
        first, last = set(persons[r.first_dt]), set(persons[r.last_dt])
        assert abs(r.persons_est - len(every)) <= 0.06 * len(every)
        assert abs(r.returning_est - len(first & last)) <= max(1, 0.06 * len(first | last))


def _line(uid, sku, seconds, session="s"):
    """An app line, made up for the test."""
    return json.dumps({"eventid": "addCart", "event": {"skuid": sku}, "timestamp": str(seconds * 1000), "user": {
        "uid": uid, "sessionId": session, "phone": {"imei": "i"}, "app": {}, "loc": {"longitude": 1, "latitude": 1}}})


def test_orders_meet_late_and_repeated_events_also_after_a_restart(spark):
    start = 1_709_251_200  # 2024-03-01 00:00 UTC, 08:00 in the logs' zone
    day = 86_400
    at = lambda seconds: dt.datetime(2024, 3, 1, 8) + dt.timedelta(seconds=seconds)
    order = lambda n, user, sku, seconds, status="created": (n, user, sku, status, at(seconds))
    log_batches = [[("u7", "a", 0), ("u7", "a", 0), ("u7", "b", 10), ("u07", "a", 5), ("u7", "a", -1)],
                   [("u7", "a", 2 * day + 1)],
                   [("u7", "a", 2 * day), ("u8", "a", 3 * day)],    # the first comes a day late
                   [("u0", "x", 40 * day)]]                          # time moves on
    order_batches = [[order(1, 7, "a", 2 * day), order(2, 9, "a", 50)], [order(1, 7, "a", 2 * day + 0.9), order(3, 7, "b", 9)],
                     [order(4, 8, "a", 3 * day, "paid")], [order(0, 0, "end", 40 * day)]]
    landing, shop, out, progress = (fresh_path(spark, n) for n in ("landing", "shop", "orders", "progress"))
    schema = "order_id long, user_id long, skuid string, status string, event_time timestamp_ntz"
    for i, (logs, orders) in enumerate(zip(log_batches, order_batches, strict=True)):
        lines = [(dt.date(2024, 3, 1 + i), "app", _line(u, sku, start + s)) for u, sku, s in logs]
        spark.createDataFrame(lines, RAW_LOG).coalesce(1).write.parquet(f"{landing}/{i}")
        spark.createDataFrame(orders, schema).coalesce(1).write.parquet(f"{shop}/{i}")
        if i % 2:  # stopped and started again with two new folders each
            feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{shop}/*")
            start_order_events(read_line_stream(spark, f"{landing}/*"), feed, out, progress).awaitTermination()
    found = [(r.order_id, r.skuid, r.order_ts - start, None if r.event_ts is None else r.event_ts - start) for r in spark.read.parquet(out).collect()]
    assert sorted(found, key=str) == [(1, "a", 2 * day, 0), (1, "a", 2 * day, 2 * day), (2, "a", 50, None), (3, "b", 9, None)]


def test_a_backlog_of_files_is_read_by_size(spark):
    folder = fresh_path(spark, "landing")
    for i in range(4):
        spark.createDataFrame([(dt.date(2024, 3, 1 + i), "app", f"line {i}")], RAW_LOG).coalesce(1).write.parquet(f"{folder}/{i}")

    def batches(**limit):
        seen = []
        (read_line_stream(spark, f"{folder}/*", **limit).writeStream.foreachBatch(lambda batch, n: seen.append(batch.count()))
         .option("checkpointLocation", fresh_path(spark, "progress")).trigger(availableNow=True).start().awaitTermination())
        return seen

    assert batches() == [1, 1, 1, 1]
    assert batches(max_bytes_per_trigger=1 << 30) == [4]


def test_seen_lines_are_remembered_by_their_digest(spark):
    folder = fresh_path(spark, "landing")
    # 200 long lines, made up for the test; each comes twice
    lines = spark.range(400).selectExpr("date '2024-03-01' as dt", "'app' as channel", "repeat(cast(id % 200 as string), 30000) as line")
    lines.coalesce(1).write.parquet(f"{folder}/0")
    out = fresh_path(spark, "distinct")
    query = start_dedupe(read_line_stream(spark, f"{folder}/*"), out, fresh_path(spark, "progress"))
    query.awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() == 200
    held = max(p["stateOperators"][0]["memoryUsedBytes"] for p in query.recentProgress if p["stateOperators"])
    assert held < 2_000_000


def test_state_is_kept_in_few_partitions(spark):
    folder, progress = fresh_path(spark, "landing"), fresh_path(spark, "progress")
    spark.createDataFrame([(dt.date(2024, 3, 1), "app", "made up for the test")], RAW_LOG).write.parquet(f"{folder}/0")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        start_dedupe(read_line_stream(spark, f"{folder}/*"), fresh_path(spark, "distinct"), progress).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in folder_names(spark, f"{progress}/state/0") if name.isdigit()]
    assert 1 <= len(partitions) <= 2 * spark.sparkContext.defaultParallelism < 200
