"""Tables that are changed in place: the member dimension and stored events. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from conftest import rows
from loghaven.plans import warehouse as W
from loghaven.sources.sinks import write_day_partitions
from loghaven.sources.storage import fresh_path

CHANGES = "change_id long, user_id long, user_name string, user_cellphone string, effective_date date, loaded_at timestamp"


def _times(path: str) -> dict[str, int]:
    """When each bucket's files were written."""
    folder = path.removeprefix("file:")
    return {d: max(os.stat(os.path.join(d, f)).st_mtime_ns for f in names) for d, _, names in os.walk(folder) if "bucket=" in d}


def test_only_days_with_merged_persons_are_restated(spark):
    days = [dt.date(2024, 3, n) for n in (1, 2, 3)]
    events = [(days[0], 5, "a"), (days[0], 9, "b"), (days[1], 9, "c"), (days[1], 9, "c"), (days[2], 5, "d")]
    path = fresh_path(spark, "events")
    write_day_partitions(spark.createDataFrame(events, "dt date, guid long, eventid string"), path)
    mapping = lambda merged: spark.createDataFrame([(5, merged), (9, 5 if merged == 5 else merged), (2, 2)], "tag_id long, guid long")
    read = lambda: rows(W.read_restated_events(spark, path), "dt", "eventid", "written_guid", "guid")
    assert W.restate_events(spark, path, mapping(5)) == days[:2]
    assert read() == [(d, e, g, 5) for d, g, e in events]
    assert W.restate_events(spark, path, mapping(5)) == []
    # A later merge moves all; the guid first written stays.
    assert W.restate_events(spark, path, mapping(2)) == days
    assert read() == [(d, e, g, 2) for d, g, e in events]
