"""Likely buyers among persons made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loghaven.functions.hashing import tag_id
from loghaven.plans.propensity import purchase_propensity
from loghaven.sources.storage import fresh_path
from pyspark.sql import functions as F

FIRST, DAY = dt.date(2026, 3, 1), dt.date(2026, 3, 10)
EVENTS, ORDERS = "guid long, dt date, uid string, eventid string", "order_id long, user_id long, event_time timestamp_ntz"


def test_scores_find_buyers_and_ignore_what_comes_later(spark):
    rng = random.Random(2)
    events, orders, likely = [], [], []
    for person in range(400):
        eager = rng.random() < 0.25  # a quarter visits and orders often
        likely.append(eager)
        for n in range(14):
            day = FIRST + dt.timedelta(n)
            visits = rng.randrange(2, 6) if eager else rng.randrange(2) if n else 1
            events += [(person, day, f"u{person}", rng.choice(["pageView", "addCart"])) for _ in range(visits)]
            if rng.random() < (0.3 if eager else 0.01):
                at = dt.datetime.combine(day, dt.time(12))
                orders += [(len(orders), person, at), (len(orders), person, at + dt.timedelta(days=2))]
    mapping = spark.range(400).select(tag_id(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("tag_id"), F.col("id").alias("guid"))

    def scores(rows, bought):
        found = purchase_propensity(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(bought, ORDERS), mapping, DAY, fresh_path(spark, "model"))
        return {r.guid: (r.score, r.ordered) for r in found.collect()}

    found = scores(events, orders)
    opened = {}
    for number, person, at in orders:
        opened[number] = min(opened.get(number, (at, person)), (at, person))
    buyers = {p for at, p in opened.values() if DAY < at.date() <= DAY + dt.timedelta(3)}
    assert {g for g, (_, ordered) in found.items() if ordered} == buyers and len(found) == 400

    def outscored(score):
        pairs = [(score(a), score(b)) for a in buyers for b in found if b not in buyers]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    # Chance decides who orders, so no score can do much better than knowing who is eager.
    assert outscored(lambda g: found[g][0]) > outscored(lambda g: likely[g]) - 0.03 > 0.75
    assert 0.7 < sum(s for s, _ in found.values()) / len(buyers) < 1.4
    known = scores([e for e in events if e[1] <= DAY], [o for o in orders if o[2].date() <= DAY])
    assert all(abs(known[g][0] - s) < 1e-9 and not known[g][1] for g, (s, _) in found.items())


def test_too_few_days_to_learn_from(spark):
    with pytest.raises(ValueError, match="to learn from"):
        purchase_propensity(spark.createDataFrame([(1, DAY, "u1", "pageView")], EVENTS), spark.createDataFrame([], ORDERS),
                            spark.createDataFrame([], "tag_id long, guid long"), DAY, fresh_path(spark, "model"))
