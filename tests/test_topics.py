"""Order lines, the operations cube and the topic table against plain Python on small random rows, all
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from conftest import rows
from loghaven.operators import facts, reports
from loghaven.plans.topics import update_person_topics
from loghaven.sources.storage import fresh_path

FIRST = dt.date(2026, 3, 1)
ORDER_SCHEMA = "order_event_id long, order_id long, user_id long, skuid string, status string, event_time timestamp_ntz, amount_fen long"


def _ordered(found):
    return sorted(found, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_operations_cube_against_plain_python(spark):
    rng = random.Random(3)
    events = [(FIRST + dt.timedelta(rng.randrange(2)), rng.choice("ab"), rng.choice("xy"), rng.choice(["e", "E", " e"]),
               f"s{rng.randrange(6)}", rng.randrange(5)) for _ in range(120)]
    want = defaultdict(list)
    for e in events:
        for size in range(5):
            for chosen in combinations(range(4), size):
                want[tuple(e[i] if i in chosen else None for i in range(4))].append(e)
    df = spark.createDataFrame(events, "dt date, channel string, province string, eventid string, sessionId string, guid long")
    assert rows(reports.operations_cube(df)) == _ordered(
        (*k, len(v), len({e[4] for e in v}), len({e[5] for e in v})) for k, v in want.items())
    assert reports.operations_cube(df.limit(0)).where("events > 0").count() == 0


def test_order_lines_take_first_times_in_any_order(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    feed = [(1, 10, 7, "a", "paid", at(5), 900), (2, 10, 7, "a", "created", at(3), None), (3, 10, 7, "a", "paid", at(4), 900),
            (4, 10, 7, "a", "refunded", at(9), 900), (5, 10, 7, "b", "created", at(3), 5), (6, 10, 7, "b", "cancelled", at(3), 5),
            (7, 11, 8, "a", "delivered", at(8), None), (8, 11, 8, "a", "delivered", at(8), None)]
    # 117 * 31 + 55, the 32-bit hash of "u7".
    mapping = spark.createDataFrame([(3682, 1)], "tag_id long, guid long")
    lines = facts.order_lines(spark.createDataFrame(feed, ORDER_SCHEMA), mapping)
    assert rows(lines, "order_id", "skuid", "guid", "status", "amount_fen", "created_at", "paid_at") == [
        (10, "a", 1, "refunded", 900, at(3), at(4)), (10, "b", 1, "cancelled", 5, at(3), None), (11, "a", None, "delivered", None, None, None)]
    # 2026-02-28 18:00 UTC is 02:00 of the next day in the shop's zone.
    early = int(dt.datetime(2026, 2, 28, 18, tzinfo=dt.UTC).timestamp())
    steps = [(1, "addCart", early, {"skuid": "a"}), (1, "favorite", early + 7200, {"skuid": "a"}), (1, "addCart", early + 7200, {"skuid": "b"})]
    events = spark.createDataFrame(steps, "guid long, eventid string, timestamp long, event map<string,string>")
    full = facts.accumulating_order_snapshot(lines, events, mapping)
    assert rows(full, "order_id", "skuid", "cart_at", "favorite_at", "created_to_paid_sec") == [
        (10, "a", at(2), None, 3600), (10, "b", None, None, None), (11, "a", None, None, None)]


def test_topic_table_day_by_day_equals_one_run(spark):
    rng = random.Random(5)
    days = [FIRST + dt.timedelta(i) for i in range(10)]
    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.UTC).timestamp())
    events = [(rng.choice(days), rng.randrange(6), start + rng.randrange(-86400, 10 * 86400)) for _ in range(200)]
    orders = [(1, 0, 5, at, "a") for at in (days[0], None)] + [(2, 1, None, days[1], "a"), (2, 1, 8, days[1], "b"), (3, None, 9, days[2], "a")]
    merged = {g: 0 if g < 3 else g for g in range(6)}  # on the last day, three persons turn out to be one
    df = spark.createDataFrame(events, "dt date, guid long, timestamp long")
    mapping = lambda of: spark.createDataFrame(list(of.items()), "tag_id long, guid long")
    lines = lambda of: spark.createDataFrame([(o, of.get(g), fen, at, sku) for o, g, fen, at, sku in orders],
                                             "order_id long, guid long, amount_fen long, paid_at date, skuid string")
    past = defaultdict(list)
    for _, guid, seconds in events:
        past[merged[guid]].append((dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds + 8 * 3600)).date())
    # Order 1 was paid on one of two lines; order 2 on both, one without an amount.
    want = [(g, min(d), max(d), len(set(d)), len(d), sum(days[-1] - dt.timedelta(6) <= x <= days[-1] for x in d),
             2 if g == 0 else 0, 13 if g == 0 else 0) for g, d in past.items()]
    once = update_person_topics(spark, fresh_path(spark, "topics"), df, mapping(merged), lines(merged), days)
    assert rows(once) == _ordered(want)
    out, alone = fresh_path(spark, "topics"), {g: g for g in merged}
    update_person_topics(spark, out, df, mapping(alone), lines(alone), days[:8])
    update_person_topics(spark, out, df, mapping(alone), lines(alone), days[8:9])
    last = update_person_topics(spark, out, df, mapping(merged), lines(merged), days[9:])
    assert rows(last) == _ordered(want)
    # A day that was delivered again, now empty, leaves the table.
    again = update_person_topics(spark, out, df.where(df["dt"] != days[9]), mapping(merged), lines(merged), days[9:])
    assert again.agg({"events": "sum"}).first()[0] == sum(e[0] != days[9] for e in events)
