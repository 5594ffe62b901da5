"""Hub guard, page transitions and recommendations, profile tags and order lines,
each checked against a plain-Python computation over small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from conftest import rows
from loghaven.operators import facts as FACTS
from loghaven.operators import profiles as PROF
from loghaven.operators import recommend as REC
from loghaven.plans import id_mapping as M

EVENT_SCHEMA = ("guid bigint, channel string, eventid string, event map<string,string>, "
                "sessionId string, timestamp bigint, province string, deviceId string, "
                "osName string, appVer string")


def _line(uid="", imei="", mac="", android=""):
    # Made-up identifiers for the test.
    return json.dumps({"eventid": "pageView", "event": {}, "user": {
        "uid": uid, "sessionId": "s", "phone": {"imei": imei, "mac": mac, "androidId": android},
        "app": {}, "loc": {}}, "timestamp": "1"})


def test_hub_guard_splits_strangers_glued_by_a_placeholder(spark):
    hub = "02:00:00:00:00:00"
    lines = []
    # Five people, each with an account and a phone, all sending the placeholder MAC.
    for p in range(5):
        lines += [_line(uid=f"u{p}", imei=f"i{p}", mac=hub)] * 3
    df = spark.createDataFrame([(dt.date(2026, 3, 1), "app", x) for x in lines],
                               "dt date, channel string, line string")
    report = M.hub_guard_report(df, min_support=3, max_degree=4).collect()
    by_tag = {r.tag: r for r in report}
    assert by_tag[hub].is_hub and by_tag[hub].guid is None and by_tag[hub].degree == 10
    assert len({by_tag[f"u{p}"].unguarded_guid for p in range(5)}) == 1
    assert len({by_tag[f"u{p}"].guid for p in range(5)}) == 5
    for p in range(5):
        assert by_tag[f"u{p}"].guid == by_tag[f"i{p}"].guid
        assert not by_tag[f"u{p}"].is_hub
    # Without hubs the guard changes nothing.
    plain = M.hub_guard_report(df, min_support=3, max_degree=100).collect()
    assert all(r.guid == r.unguarded_guid for r in plain)


def _random_views(seed, n=400):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        g = rng.randint(1, 6)
        s = f"s{g}-{rng.randint(1, 3)}"
        # Few distinct times, so ties and bucket borders are common.
        out.append((g, s, rng.randint(0, 120), str(rng.randint(1, 9))))
    return out


def _brute_transitions(views):
    sessions = defaultdict(list)
    for g, s, ts, page in views:
        sessions[(g, s)].append((ts, page))
    counts = Counter()
    for events in sessions.values():
        events.sort()
        for (_, a), (_, b) in zip(events, events[1:]):
            if a != b:
                counts[(a, b)] += 1
    return counts


def _views_df(spark, views):
    return spark.createDataFrame(views, "guid bigint, sessionId string, timestamp bigint, page string")


def test_transitions_equal_ordering_whole_sessions(spark):
    views = _random_views(3)
    want = _brute_transitions(views)
    for bucket in (7, 60, 1000):
        got = REC.page_transitions(_views_df(spark, views), bucket_seconds=bucket)
        assert {(r.page, r.next_page): r.transitions for r in got.collect()} == want


def _events_from_views(spark, views):
    rows_ = [(g, "app", "pageView", {"pageid": p}, s, ts, "P", "d", "ios", "1.0")
             for g, s, ts, p in views]
    rows_.append((1, "app", "adShow", {"pageid": "1"}, "s1-1", 5, "P", "d", "ios", "1.0"))
    return spark.createDataFrame(rows_, EVENT_SCHEMA)


def test_recommendations_equal_brute_force(spark):
    views = _random_views(5)
    # Person 6 merged into person 2 later on.
    mapping = spark.createDataFrame([(g, 2 if g == 6 else g) for g in range(1, 7)],
                                    "tag_id bigint, guid bigint")
    k = 3
    got = REC.recommend_pages(_events_from_views(spark, views), mapping, k=k, bucket_seconds=30)
    trans = _brute_transitions(views)
    followers = defaultdict(list)
    for (a, b), n in trans.items():
        followers[a].append((n, b))
    person = defaultdict(list)
    for g, _, ts, p in views:
        person[2 if g == 6 else g].append((ts, p))
    want = []
    for g, seen in person.items():
        last = max(seen)[1]
        pages = {p for _, p in seen}
        total = sum(n for n, _ in followers[last])
        ranked = sorted(followers[last], key=lambda t: (-t[0], t[1]))
        picks = [(n, b) for n, b in ranked if b not in pages][:k]
        want += [(g, last, i + 1, b, n, round(n / total, 9)) for i, (n, b) in enumerate(picks)]
    got_rows = [(r.guid, r.last_page, r.rank, r.pageid, r.transitions, round(r.score, 9))
                for r in got.collect()]
    assert sorted(got_rows) == sorted(want)


def _ev(guid, eventid, ts, sku=None, price=None, channel="app", province="P", device="d",
        os_name="ios", app_ver="1.0", session="s"):
    event = {}
    if sku is not None:
        event["skuid"] = sku
    if price is not None:
        event["price"] = price
    return (guid, channel, eventid, event, session, ts, province, device, os_name, app_ver)


def test_product_interest_milestones(spark):
    day = 86400
    events = [
        _ev(1, "favorite", 10, "a", "5.0"), _ev(1, "addCart", 20, "a", "6.5"),
        _ev(1, "submitOrder", 15, "a", "6.0"),            # before the cart: not the milestone
        _ev(1, "submitOrder", 30 + day, "a", "x"),         # price that is not a number
        _ev(2, "addCart", 40, "a", "7"),                   # guid 2 later merges into 1
        _ev(3, "submitOrder", 50, "b", "1"),                # order without cart
        _ev(3, "favorite", 60, "c"), _ev(3, "addCart", 70, "d", "2"),
        _ev(3, "pageView", 80, "d"), _ev(3, "addCart", 90, " ", "2"),
    ]
    mapping = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "tag_id bigint, guid bigint")
    got = {(r.guid, r.skuid): r for r in
           FACTS.product_interest(spark.createDataFrame(events, EVENT_SCHEMA), mapping).collect()}
    assert set(got) == {(1, "a"), (3, "b"), (3, "c"), (3, "d")}
    a = got[(1, "a")]
    assert (a.status, a.favorite_ts, a.cart_ts, a.order_ts) == ("ordered", 10, 20, 30 + day)
    assert (a.favorites, a.carts, a.orders, a.cart_to_order_sec) == (1, 2, 2, 10 + day)
    assert a.last_price == 7.0 and a.order_day == dt.date(1970, 1, 2)
    assert (got[(3, "b")].status, got[(3, "b")].order_ts) == ("ordered", 50)
    assert got[(3, "c")].status == "favorited" and got[(3, "d")].status == "in_cart"


def test_profile_tags_against_plain_python(spark):
    day = 86400
    events = [
        _ev(1, "pageView", 0, channel="web", province="A", device="d1", app_ver="1.0", session="x"),
        _ev(1, "pageView", 5, channel="app", province="B", device="d2", app_ver="2.0", session="x"),
        _ev(2, "pageView", 9 * day, channel="app", province="未知", device=" ", app_ver="1.5",
            session="y"),
        _ev(3, "pageView", 9 * day + 1, channel="app", province="B", device="d1", os_name="android",
            app_ver="0.9", session="z"),
        _ev(3, "pageView", 9 * day + 2, channel="app", province="B", device="d1", os_name="android",
            app_ver="0.9", session="z"),
    ]
    mapping = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "tag_id bigint, guid bigint")
    out = {r.guid: r for r in PROF.profile_tags(spark.createDataFrame(events, EVENT_SCHEMA),
                                                mapping, "1970-01-10").collect()}
    one = out[1]
    assert (one.events, one.active_days, one.sessions, one.devices, one.channels) == (3, 2, 2, 2, 2)
    # Channel tie (web 1, app 2): app; province tie A/B broken to the smaller name.
    assert one.main_channel == "app" and one.main_province == "A"
    assert one.app_version == "1.5" and one.first_day == dt.date(1970, 1, 1)
    assert one.lifecycle == "active" and one.multi_device and one.omni_channel
    three = out[3]
    assert (three.events, three.main_os, three.lifecycle, three.activity_band) == (2, "android", "new", "light")
    assert not three.multi_device
    assert rows(PROF.profile_tags(spark.createDataFrame(events, EVENT_SCHEMA), mapping,
                                  "1970-01-30"), "guid", "lifecycle") == [(1, "dormant"), (3, "dormant")]


def _brute_current(mapping, g):
    return mapping.get(g, g)


def test_sku_funnel_daily_against_plain_python(spark):
    day = 86400
    rng = random.Random(7)
    kinds = ["favorite", "addCart", "submitOrder", "pageView"]
    raw = [(rng.randint(1, 5), rng.choice(kinds), rng.randint(0, 3 * day), rng.choice("abc"))
           for _ in range(300)]
    events = [_ev(g, k, ts, sku, "1") for g, k, ts, sku in raw]
    merged = {5: 1}
    mapping = spark.createDataFrame([(g, _brute_current(merged, g)) for g in range(1, 6)],
                                    "tag_id bigint, guid bigint")
    got = {(r.day, r.skuid): r for r in
           FACTS.sku_funnel_daily(spark.createDataFrame(events, EVENT_SCHEMA), mapping).collect()}
    steps = defaultdict(lambda: defaultdict(set))
    counts = Counter()
    for g, k, ts, sku in raw:
        if k == "pageView":
            continue
        d = dt.date(1970, 1, 1) + dt.timedelta(days=(ts + 8 * 3600) // day)
        steps[(d, sku)][k].add(_brute_current(merged, g))
        counts[(d, sku, k)] += 1
    assert set(got) == set(steps)
    for key, by_kind in steps.items():
        r = got[key]
        both = by_kind["addCart"] & by_kind["submitOrder"]
        assert (r.favorite_persons, r.cart_persons, r.order_persons, r.cart_and_order_persons) == (
            len(by_kind["favorite"]), len(by_kind["addCart"]), len(by_kind["submitOrder"]), len(both))
        assert (r.favorites, r.carts, r.orders) == tuple(counts[(*key, k)] for k in kinds[:3])
        if by_kind["addCart"]:
            assert abs(r.cart_to_order_rate - len(both) / len(by_kind["addCart"])) < 1e-12
        else:
            assert r.cart_to_order_rate is None


def test_retention_cohorts_against_plain_python(spark):
    day = 86400
    rng = random.Random(9)
    # 1970-01-05 was a Monday; local days run from UTC+8 midnight.
    raw = [(rng.randint(1, 8), rng.randint(4 * day, 30 * day)) for _ in range(200)]
    merged = {7: 2, 8: 3}
    mapping = spark.createDataFrame([(g, _brute_current(merged, g)) for g in range(1, 9)],
                                    "tag_id bigint, guid bigint")
    events = spark.createDataFrame([_ev(g, "pageView", ts) for g, ts in raw], EVENT_SCHEMA)
    got = {(r.cohort_week, r.weeks_since): r for r in PROF.retention_cohorts(events, mapping).collect()}
    weeks = defaultdict(set)
    for g, ts in raw:
        d = dt.date(1970, 1, 1) + dt.timedelta(days=(ts + 8 * 3600) // day)
        weeks[_brute_current(merged, g)].add(d - dt.timedelta(days=d.weekday()))
    want = Counter()
    cohort = Counter()
    for g, ws in weeks.items():
        first = min(ws)
        cohort[first] += 1
        for w in ws:
            want[(first, (w - first).days // 7)] += 1
    assert {k: r.active_persons for k, r in got.items()} == dict(want)
    for (first, _), r in got.items():
        assert r.cohort_persons == cohort[first]
        assert abs(r.retained_share - r.active_persons / cohort[first]) < 1e-12
