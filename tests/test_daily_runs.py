"""Log lines as they come in practice: odd objects on a line, days in several files, days run one
by one or delivered again. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from loghaven import catalog, schemas
from loghaven.operators import parsing as P
from loghaven.operators.facts import channel_attribution
from loghaven.operators.identity import inherit_guid
from loghaven.operators.normalize import normalize_field_names
from loghaven.plans import warehouse as W
from loghaven.sources import sinks
from loghaven.sources.areas import scan_area_table
from loghaven.sources.logs import log_days, scan_log_lines
from loghaven.sources.storage import fresh_path
from loghaven.streaming import jobs as S

DAY = dt.date(2024, 3, 1)


def _line(event: str = '{"a": "1"}', uid: str = "u1") -> str:
    return ('{"eventid": "e", "event": ' + event + ', "user": {"uid": "' + uid + '", "sessionId": "s", "phone": {}, "app": {}, '
            '"loc": {"longitude": 1, "latitude": 2}}, "timestamp": "1709251200000"}')


def test_a_line_holds_exactly_one_object(spark):
    good = _line()
    lines = [good, good + "\r", good + good, good + "," + good, good + " x }", good + "}"]
    df = spark.createDataFrame([(DAY, "app", x) for x in lines], schemas.RAW_LOG)
    reasons = {r.line: r.reject_reason for r in P.classify_rejects(df).collect()}
    assert [reasons[x] for x in lines] == [None, None] + ["malformed_json"] * 4


def test_the_last_value_of_a_repeated_key_wins(spark):
    df = spark.createDataFrame([(DAY, "app", _line('{"pgid": "x", "k": "1", "pgid": "y", "k": null}'))], schemas.RAW_LOG)
    assert rows(P.extract_event_properties(df), "key", "value") == [("k", None), ("pgid", "y")]
    assert normalize_field_names(P.valid_events(df)).first().event == {"pageid": "y", "k": None}


def test_a_day_in_several_files_keeps_every_line(spark, scratch):
    landing, days = fresh_path(spark, "landing"), [DAY, DAY + dt.timedelta(days=1)]
    want = []
    for i in range(8):
        batch = [(days[i // 5], "app", f"line {i // 2}"), (days[i // 5], "app", f"only {i}")]
        want += batch
        spark.createDataFrame(batch, schemas.RAW_LOG).coalesce(1).write.mode("append").parquet(landing)
    out = fresh_path(spark, "distinct")
    S.start_dedupe(S.read_line_stream(spark, landing), out, fresh_path(spark, "progress")).awaitTermination()
    assert rows(spark.read.parquet(out)) == sorted(set(want), key=lambda t: tuple((False, str(x)) for x in t))


def test_a_day_can_become_empty(spark):
    out = fresh_path(spark, "days")
    df = spark.createDataFrame([(1,), (2,)], "n int")
    sinks.write_day_partition(df, out, DAY)
    sinks.write_day_partition(df, out, DAY + dt.timedelta(days=1))
    sinks.write_day_partition(df.limit(0), out, DAY)
    assert rows(sinks.read_day_partitions(spark, out), "dt") == [(DAY + dt.timedelta(days=1),)] * 2


@pytest.fixture(scope="module")
def three_days(spark, small):
    lines = scan_log_lines(spark, small)
    days = log_days(lines)[:3]
    return scan_log_lines(spark, small, days=days), scan_area_table(spark, small), days


def test_days_run_one_by_one_equal_one_run(spark, three_days):
    lines, areas, days = three_days
    whole, nightly = fresh_path(spark, "whole"), fresh_path(spark, "nightly")
    W.rebuild_warehouse_range(spark, lines, areas, whole)
    for day in days:
        W.rebuild_warehouse_range(spark, lines, areas, nightly, first=day, last=day)
    assert rows(W.read_snapshots(spark, nightly)) == rows(W.read_snapshots(spark, whole))
    assert rows(W.read_events(spark, nightly)) == rows(W.read_events(spark, whole))

    # The second day is delivered again without half of its lines.
    changed = lines.where((F.col("dt") != days[1]) | (F.length("line") % 2 == 0))
    fresh = fresh_path(spark, "fresh")
    W.rebuild_warehouse_range(spark, changed, areas, nightly, first=days[1], replace=True)
    W.rebuild_warehouse_range(spark, changed, areas, fresh)
    assert rows(W.read_snapshots(spark, nightly)) == rows(W.read_snapshots(spark, fresh))
    assert rows(W.read_events(spark, nightly)) == rows(W.read_events(spark, fresh))


def test_jobs_follow_their_input(spark, small):
    tables = fresh_path(spark, "tables")
    lines = scan_log_lines(spark, small)
    days = log_days(lines)[:3]
    scan_area_table(spark, small).write.parquet(f"{tables}/area_points.parquet")
    lines.where(F.col("dt").isin(days[:2])).write.parquet(f"{tables}/log_lines.parquet")
    first = catalog.build_id_mapping_first_day(spark, tables).count()
    assert log_days(W.read_snapshots(spark, catalog._derived(spark, tables, "warehouse"))) == days[:1]
    before = catalog.update_id_mapping_daily(spark, tables).count()
    lines.where(F.col("dt") == days[2]).write.mode("append").parquet(f"{tables}/log_lines.parquet")
    assert first < before < catalog.update_id_mapping_daily(spark, tables).count()


def test_sample_does_not_depend_on_splits(spark, medium):
    setting = "spark.sql.files.maxPartitionBytes"
    before, found = spark.conf.get(setting), []
    try:
        for size in ("128m", "300k"):
            spark.conf.set(setting, size)
            found.append(rows(catalog.sample_valid_events(spark, medium, 0.05)))
    finally:
        spark.conf.set(setting, before)
    assert found[0] == found[1] and len(found[0]) > 100


def test_a_giant_component_is_split_among_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        components = spark.range(60000, numPartitions=8).select("id", F.when(F.col("id") < 50000, 0).otherwise(F.col("id")).alias("component"))
        out = inherit_guid(components, spark.createDataFrame([(7, 3)], "tag_id long, guid long"))
        assert out.where("guid = 3").count() == 50000
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_channel_attribution(spark):
    def e(guid, ts, kind="view", channel="app", promo=None, sku=None):
        return guid, ts, kind, channel, promo, {"skuid": sku} if sku else {}

    events = [e(1, 10, channel="web", promo="p"), e(1, 10, channel="web"), e(1, 5000, promo="q"), e(1, 9000, "submitOrder", sku="s"),
              e(1, 9000, "submitOrder", sku="s"), e(2, 50, "submitOrder", sku="s"), e(2, 51, "submitOrder", channel="web", sku="t"), e(2, 60, "submitOrder")]
    df = spark.createDataFrame(events, "guid long, timestamp long, eventid string, channel string, promotion_ch string, event map<string,string>")
    assert rows(channel_attribution(df)) == [(1, "s", 9000, "web", "p", "app", "q"), (2, "s", 50, None, None, None, None), (2, "t", 51, "app", None, "app", None)]


def test_the_guarded_mapping_reads_the_lines_of_its_days_once(spark, monkeypatch):
    root, days = fresh_path(spark, "tables"), [DAY, DAY + dt.timedelta(days=1)]
    lines = [(d, "app", _line(uid=u)) for d in days for u in ("u1", "u2")]
    spark.createDataFrame(lines, schemas.RAW_LOG).write.parquet(f"{root}/log_lines.parquet")
    spark.createDataFrame([], schemas.AREA_POINTS).write.parquet(f"{root}/area_points.parquet")
    builds, build = [], W.store_pair_tables
    monkeypatch.setattr(W, "store_pair_tables", lambda *args, **kw: builds.append(args) or build(*args, **kw))
    found = catalog.guarded_mapping_daily(spark, root)
    assert rows(found.groupBy("dt").count(), "dt", "count") == [(d, 2) for d in days]
    assert found.where("hub or guid <> unguarded_guid").count() == 0
    assert len(builds) == 1
