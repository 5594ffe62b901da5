"""Reject classification, flattening, event properties and identifier tags.

Every log line below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from loghaven.operators import parsing as P

DAY = dt.date(2026, 3, 2)


def good(**changes):
    doc = {"eventid": "click", "event": {"pgid": "7"},
           "user": {"uid": "u1", "sessionId": "s1", "phone": {"imei": "i1", "deviceId": "d1"},
                    "app": {}, "loc": {"longitude": 116.3906, "latitude": 39.92324}},
           "timestamp": "1704067207179"}
    for path, value in changes.items():
        node = doc
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is DELETE:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return json.dumps(doc, ensure_ascii=False)


DELETE = object()

CASES = [
    ("valid", good(), None),
    ("truncated", good()[:40], "malformed_json"),
    ("empty", "", "malformed_json"),
    ("array", "[" + good() + "]", "malformed_json"),
    ("trailing text", good() + " x", "malformed_json"),
    ("carriage return", good() + "\r", None),
    ("no event", good(event=DELETE), "missing_section"),
    ("no user", good(user=DELETE), "missing_section"),
    ("no phone", good(**{"user.phone": DELETE}), "missing_section"),
    ("no app", good(**{"user.app": DELETE}), "missing_section"),
    ("loc text", good(**{"user.loc": "abc"}), "missing_section"),
    ("loc null", good(**{"user.loc": None}), "missing_section"),
    ("no timestamp", good(timestamp=DELETE), "bad_timestamp"),
    ("timestamp xxxxx", good(timestamp="xxxxx"), "bad_timestamp"),
    ("timestamp 1.5", good(timestamp="1.5"), "bad_timestamp"),
    ("timestamp padded", good(timestamp=" 12 "), "bad_timestamp"),
    ("timestamp empty", good(timestamp=""), "bad_timestamp"),
    ("timestamp float number", good(timestamp=1.5), "bad_timestamp"),
    ("timestamp number", good(timestamp=1704067207179), None),
    ("only deviceId", good(**{"user.uid": " ", "user.phone.imei": "null"}), "no_identifier"),
    ("NULL survives", good(**{"user.uid": "NULL", "user.phone.imei": ""}), None),
    ("blank eventid", good(eventid="\t"), "missing_key_field"),
    ("lower-case session key", good(**{"user.sessionId": DELETE, "user.sessionid": "s1"}),
     "missing_key_field"),
    ("empty loc", good(**{"user.loc": {}}), "bad_coordinates"),
    ("coordinate abc", good(**{"user.loc.latitude": "abc"}), "bad_coordinates"),
    ("coordinate empty", good(**{"user.loc.latitude": ""}), "bad_coordinates"),
    ("quoted coordinates", good(**{"user.loc.latitude": "39.9", "user.loc.longitude": "116.3"}), None),
    ("NaN coordinate", good(**{"user.loc.latitude": "NaN"}), None),
    ("empty event", good(event={}), None),
    ("numeric event value", good(event={"a": 1}), None),
    ("extra fields", good(extra={"x": [1, 2]}), None),
    ("latitude 91", good(**{"user.loc.latitude": 91}), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    lines = spark.createDataFrame([(DAY, "app", line) for _, line, _ in CASES],
                                  "dt date, channel string, line string")
    return {r.line: r.reject_reason for r in P.classify_rejects(lines).collect()}


@pytest.mark.parametrize("name,line,want", CASES, ids=[c[0] for c in CASES])
def test_reject_reason(classified, name, line, want):
    assert classified[line] == want


def test_flatten_keeps_text_and_types(spark):
    line = good(event={"a": 1, "b": {"c": True}, "n": None},
                **{"user.phone.imei": 860000, "user.loc.latitude": "39.5"}, timestamp=12)
    lines = spark.createDataFrame([(DAY, "app", line)], "dt date, channel string, line string")
    r = P.flatten_app_log(lines).first()
    assert r.imei == "860000" and r.latitude == 39.5 and r.timestamp == 12
    assert r.event == {"a": "1", "b": '{"c":true}', "n": None}
    assert r.osName is None


def test_event_properties_rows(spark):
    lines = spark.createDataFrame([(DAY, "app", good(event={"k": "1", "v": 2})),
                                   (DAY, "app", good(event={})), (DAY, "web", "")],
                                  "dt date, channel string, line string")
    got = sorted((r.key, r.value) for r in P.extract_event_properties(lines).collect())
    assert got == [("k", "1"), ("v", "2")]


def test_id_tags_order_blanks_and_repeats(spark):
    line = good(**{"user.uid": "x", "user.phone": {"imei": "null", "mac": "m", "imsi": " ",
                                                   "androidId": "x", "deviceId": "d", "uuid": "u"}})
    lines = spark.createDataFrame([(DAY, "app", line), (DAY, "app", "{}"), (DAY, "app", "[1]")],
                                  "dt date, channel string, line string")
    got = [r.tags for r in P.extract_id_tags(lines).collect()]
    assert sorted(got, key=len) == [[], ["x", "m", "d", "u"]]


def test_parse_once_per_line_in_valid_events_plan(spark):
    lines = spark.createDataFrame([(DAY, "app", good())], "dt date, channel string, line string")
    plan = P.valid_events(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_id_tags_build_no_other_fields_and_stay_the_same(spark):
    # made up for the test: sections of a wrong kind, repeated keys, cut and trailing text
    texts = [good(), good(event="text"), good(event=[1]), good(user="text"), good(**{"user.phone": "text"}), good(**{"user.loc": 5}),
             good(**{"user.phone": {"imei": {"a": 1}, "mac": 7, "uuid": None}}), good()[:-9], good() + "{}", good() + "\r", "", " ", "[1]", "null",
             '{"user":{"uid":"a","uid":"b","phone":{"mac":"m"}},"user":{"uid":"c"},"event":{"k":1,"k":2}}']
    lines = spark.createDataFrame([(DAY, "app", t) for t in texts], "dt date, channel string, line string")
    found = P.extract_id_tags(lines)
    whole = P.parse_lines(lines).where("is_object").select("line", P.id_tags().alias("tags"))
    assert sorted((r.line, r.tags) for r in found.collect()) == sorted((r.line, r.tags) for r in whole.collect())
    assert "appVer" not in found._jdf.queryExecution().analyzed().toString()
