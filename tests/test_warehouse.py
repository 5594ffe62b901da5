"""The day-by-day warehouse rebuild: a stopped and resumed run ends like an
uninterrupted one, and events keep the guid of their own day's snapshot."""

from __future__ import annotations

import os
import threading

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import rows
from loghaven.plans import warehouse as W
from loghaven.sources.areas import scan_area_table
from loghaven.sources.logs import log_days, scan_log_lines


def _snapshots(spark, root):
    return rows(W.read_snapshots(spark, root), "dt", "tag_id", "guid")


def test_resumed_run_equals_uninterrupted_run(spark, small, scratch):
    days = log_days(scan_log_lines(spark, small))[:3]
    lines = scan_log_lines(spark, small, days=days)
    areas = scan_area_table(spark, small)

    whole_root = os.path.join(scratch, "warehouse-whole")
    whole = W.rebuild_warehouse_range(spark, lines, areas, whole_root)

    resumed_root = os.path.join(scratch, "warehouse-resumed")
    W.rebuild_warehouse_range(spark, lines, areas, resumed_root, last=days[1])
    # A stop while writing the third day leaves a folder without its commit marker.
    partial = W.day_folder(resumed_root, "events", days[2])
    os.makedirs(partial.replace("file:", ""))
    pq.write_table(pa.table({"junk": [1, 2, 3]}), os.path.join(partial, "part-00000.parquet"))
    resumed = W.rebuild_warehouse_range(spark, lines, areas, resumed_root)

    assert rows(resumed) == rows(whole)
    assert _snapshots(spark, resumed_root) == _snapshots(spark, whole_root)
    assert sorted(r[0] for r in whole.select("dt").distinct().collect()) == days

    # Each day's events carry guids of that day's snapshot.
    snaps = W.read_snapshots(spark, whole_root).select("dt", "guid").distinct()
    orphans = whole.select("dt", "guid").distinct().join(snaps, ["dt", "guid"], "left_anti")
    assert orphans.count() == 0
    assert whole.where(F.col("guid").isNull()).count() == 0


def test_guarded_rebuild_leaves_hub_tags_out(spark, small, scratch):
    from loghaven.plans import id_mapping as M

    days = log_days(scan_log_lines(spark, small))[:2]
    lines = scan_log_lines(spark, small, days=days)
    root = os.path.join(scratch, "warehouse-guarded")
    W.rebuild_warehouse_range(spark, lines, scan_area_table(spark, small), root, max_degree=3)
    first = scan_log_lines(spark, small, days=days[:1])
    hubs = {r.id for r in M.hub_ids(M.pair_table(first), 3).collect()}
    assert hubs
    snapshot = {r.tag_id for r in W.read_snapshot(spark, root, days[0]).collect()}
    assert not hubs & snapshot
    report = M.hub_guard_report(first, max_degree=3).where("is_hub").collect()
    assert {r.tag_id for r in report} == hubs and all(r.guid is None for r in report)


def test_the_lines_of_all_missing_days_are_parsed_together(spark, small, scratch, monkeypatch):
    days, lines = log_days(scan_log_lines(spark, small))[:3], scan_log_lines(spark, small)
    parsed, build = [], W.pair_table
    monkeypatch.setattr(W, "pair_table", lambda *args, **kwargs: parsed.append(args) or build(*args, **kwargs))
    root = os.path.join(scratch, "mapping-days")
    assert W.run_mapping_days(spark, lines, root, days[:1]) == days[:1]
    assert W.run_mapping_days(spark, lines, root, days) == days[1:]
    assert W.run_mapping_days(spark, lines, root, days) == []
    assert len(parsed) == 2


def test_events_of_several_days_are_written_at_a_time(spark, small, scratch, monkeypatch):
    lines, both, build = scan_log_lines(spark, small), threading.Barrier(2, timeout=120), W.preprocess_app_log

    def meet(*args):
        both.wait()  # breaks unless the other day's events are being written too
        return build(*args)

    monkeypatch.setattr(W, "preprocess_app_log", meet)
    days = log_days(lines)[:2]
    events = W.rebuild_warehouse_range(spark, lines, scan_area_table(spark, small), os.path.join(scratch, "side-by-side"), last=days[1])
    assert sorted(r[0] for r in events.select("dt").distinct().collect()) == days
