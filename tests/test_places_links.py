"""Nearest places, datum conversion and the splitting of false merges, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from loghaven import schemas
from loghaven.functions.datum import bd09_to_gps, gps_to_bd09
from loghaven.functions.hashing import HASH32
from loghaven.operators.geo import areas_in_gps, dedupe_dictionary, geo_dictionary, moved_areas
from loghaven.operators.graph import checkpoint
from loghaven.operators.nearest import nearest_places
from loghaven.plans import id_mapping as M
from loghaven.plans import unlinking as U


def _distance(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("k,n", [(5, 400), (5, 3), (1, 60)])
def test_nearest_places(spark, k, n):
    pick = random.Random(n)
    near = lambda lat, lng, w: (max(-90.0, min(90.0, lat + pick.gauss(0, w))), (lng + pick.gauss(0, w) + 180) % 360 - 180)
    # A dense town, both sides of the 180th meridian, a pole, and the whole globe.
    places = [pick.choice([near(39.9, 116.4, 0.01), near(39.9, 116.4, 0.01), near(0, 179.9, 0.05), (0.0, -179.95), near(89.9, 10, 0.05),
                           (pick.uniform(-90, 90), pick.uniform(-180, 180))]) for _ in range(n)]
    places += places[:n // 3] * 3  # listed again, some spots more often than k
    places = [(i, *p) for i, p in enumerate(places)]
    points = [(i, *p) for i, p in enumerate([(39.9, 116.4), (39.95, 116.45), (0.0, -180.0), (0.0, 180.0), (90.0, 0.0), (-90.0, 5.0), (10.0, 20.0), (39.0, 115.0)])]
    odd = [(900, None, 1.0), (901, float("nan"), 1.0), (902, 91.0, 0.0), (903, 0.0, 180.5)]
    found = nearest_places(spark.createDataFrame([*points, *odd], "area_id long, bd09_lat double, bd09_lng double"),
                           spark.createDataFrame([*places, *odd], "place_id long, lat double, lng double"), k).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.area_id, []).append((r["rank"], r.place_id, r.distance_m))
    assert got.keys() == {i for i, *_ in points}
    for i, lat, lng in points:
        want = sorted((_distance((lat, lng), p), j) for j, *p in places)[:k]
        assert [x[0] for x in got[i]] == list(range(1, len(want) + 1))
        assert [x[2] for x in got[i]] == pytest.approx([d for d, _ in want], abs=1e-3)
        # Distances that agree to a micrometre may rank either way.
        assert all(j == x[1] or abs(_distance((lat, lng), places[x[1]][1:]) - d) < 1e-3 for (d, j), x in zip(want, got[i], strict=True))


def test_datum_conversion(spark):
    # A known pair, and positions all over the country, one on the meridian where a root in the formula has no slope.
    one = spark.range(1).select(gps_to_bd09(F.lit(116.404), F.lit(39.915)).alias("p")).first().p
    assert (one.lng, one.lat) == pytest.approx((116.41662724, 39.92269955), abs=1e-8)
    grid = [(73.5 + 1.7 * i % 63, 4 + 0.37 * i % 49) for i in range(300)] + [(105.0, 35.0)]
    df = spark.createDataFrame(grid, "lng double, lat double")
    back = df.withColumn("bd", gps_to_bd09(F.col("lng"), F.col("lat"))).withColumn("gps", bd09_to_gps(F.col("bd.lng"), F.col("bd.lat")))
    assert all(abs(r.gps.lng - r.lng) < 1e-8 and abs(r.gps.lat - r.lat) < 1e-8 for r in back.collect())
    abroad = [(2.35, 48.85), (None, 1.0), (120.0, None), (72.003, 30.0)]
    kept = spark.createDataFrame(abroad, "lng double, lat double").select(bd09_to_gps(F.col("lng"), F.col("lat")).alias("p"))
    assert [(r.p.lng, r.p.lat) for r in kept.collect()] == abroad


def test_events_change_area_with_the_datum(spark):
    gps = spark.range(1).select(bd09_to_gps(F.lit(116.4166), F.lit(39.9227)).alias("p")).first().p
    areas = spark.createDataFrame([(1, 116.4166, 39.9227, "P", "C", "D"), (2, 2.0, 48.0, "Q", None, "E")], schemas.AREA_POINTS)
    assert rows(areas_in_gps(areas).where("area_id = 2")) == [(2, 2.0, 48.0, "Q", None, "E")]
    before, after = (dedupe_dictionary(geo_dictionary(a, 7)).withColumn("geo", F.substring("geo", 1, 5)) for a in (areas, areas_in_gps(areas)))
    after = after.where("province = 'P'")  # one area is gone
    events = spark.createDataFrame([(1, gps.lng, gps.lat), (2, 2.0, 48.0), (3, 0.0, 0.0), (4, None, 1.0)], "n int, longitude double, latitude double")
    got = {r.n: (r.old_district, r.district, r.changed) for r in moved_areas(events, before, after).collect()}
    same_cell = got[1][0] == "D"
    assert got[1] == ("D" if same_cell else "未知", "D", not same_cell)
    assert got[2] == ("E", "未知", True) and got[3] == got[4] == ("未知", "未知", False)


def _line(*tags):
    names = ("imei", "mac", "imsi", "androidId", "deviceId", "uuid")
    return '{"user": {"phone": {' + ", ".join(f'"{n}": "{t}"' for n, t in zip(names, tags, strict=False)) + "}}}"


def _snapshots(spark, lines, days):
    mapping = None
    for day in days:
        own = lines.where(F.col("dt") == F.lit(day))
        mapping = checkpoint(M.build_id_mapping_first_day(own) if mapping is None else M.update_id_mapping(own, mapping))
    return mapping


def test_false_merges_are_split(spark):
    """Made-up tags: a borrowed phone joins two people on the first day; a silent pair stays together."""
    day = lambda i: dt.date(2024, 3, 1) + dt.timedelta(days=i)
    data = [(day(0), _line("phone-a", "sim-a"))] * 3 + [(day(0), _line("phone-b", "sim-b"))] * 3
    data += [(day(0), _line("phone-a", "sim-b"))] * 3           # borrowed once, but linked
    data += [(day(0), _line("silent-1", "silent-2"))] * 3       # both never return
    data += [(day(0), _line("left-1", "left-2"))] * 3 + [(day(5), _line("left-1"))]  # only one returns
    data += [(day(i), _line("phone-a", "sim-a")) for i in (2, 4, 5)] + [(day(i), _line("phone-b", "sim-b")) for i in (3, 5)]
    data += [(day(0), _line("late-1", "late-2"))] * 3 + [(day(4), _line("late-1", "late-2"))] + [(day(5), _line("late-1")), (day(5), _line("late-2"))]
    days = [day(i) for i in range(6)]
    lines = spark.createDataFrame([(d, "app", x) for d, x in data], schemas.RAW_LOG)
    mapping = _snapshots(spark, lines, days)
    pairs = M.pair_table(lines, HASH32, by=("dt",))
    links, tags = U.link_history(pairs), U.tag_history(pairs)
    # The history built day by day is the same.
    kept, seen = None, None
    for d in days:
        own = pairs.where(F.col("dt") == F.lit(d))
        kept, seen = U.link_history(own, previous=kept), U.tag_history(own, seen)
    assert rows(kept) == rows(links) and rows(seen) == rows(tags)

    text = {r.a: r.tag for r in pairs.where("kind = 0").collect()}
    for keep_days, want in ((3, [{"phone-a", "sim-a"}, {"phone-b", "sim-b"}]), (6, [{"phone-a", "sim-a", "phone-b", "sim-b"}])):
        found = U.split_by_links(mapping, U.mark_expired(links, tags, keep_days)).collect()
        groups, old = {}, {}
        for r in found:
            groups.setdefault(r.guid, set()).add(text[r.tag_id])
            old.setdefault(r.guid, set()).add(r.old_guid)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, [*want, {"silent-1", "silent-2"}, {"left-1", "left-2"}, {"late-1", "late-2"}]))
        assert all(len(x) == 1 for x in old.values()) and len(found) == len(text)
        for guid, members in groups.items():
            ids = [i for i, t in text.items() if t in members]
            assert guid == (next(iter(old[guid])) if next(iter(old[guid])) in ids else min(ids))
