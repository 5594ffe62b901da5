"""Column expressions: the 32-bit string hash, geohash, blank tests, epoch arithmetic."""

from __future__ import annotations

import random

import pytest

from loghaven.functions import (geohash, java_string_hash, java_string_hash_expr, local_day,
                                not_blank, to_epoch_seconds)


def java_hash(s: str) -> int:
    """Reference implementation of String.hashCode over UTF-16 code units."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


HASH_VECTORS = [("2000", 1537214), ("1000", 1507423), ("500", 52469), ("", 0),
                ("Aa", 2112), ("BB", 2112), ("未知", 849403), ("a😀", 1866116),
                ("polygenelubricants", -2147483648)]


def test_java_hash_vectors(spark):
    df = spark.createDataFrame([(s,) for s, _ in HASH_VECTORS] + [(None,)], "s string")
    got = {r.s: (r.a, r.b) for r in df.select("s", java_string_hash("s").alias("a"),
                                              java_string_hash_expr("s").alias("b")).collect()}
    for s, want in HASH_VECTORS:
        assert got[s] == (want, want), s
    assert got[None] == (None, None)


def test_java_hash_random_strings(spark):
    rng = random.Random(7)
    alphabet = "abcXYZ09 -_:\t未知商圈😀é"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    out = df.select("s", java_string_hash("s").alias("a"), java_string_hash_expr("s").alias("b")).collect()
    for r in out:
        assert r.a == java_hash(r.s) == r.b


def bisect_geohash(lat: float, lng: float, precision: int) -> str:
    """Textbook bisection with half-open cells, lower edge included."""
    base32 = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_rng, lng_rng = [-90.0, 90.0], [-180.0, 180.0]
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        rng, v = (lng_rng, lng) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            ch = ch * 2 + 1
            rng[0] = mid
        else:
            ch = ch * 2
            rng[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(base32[ch])
            bits, ch = 0, 0
    return "".join(out)


def test_geohash_vectors(spark):
    cases = [((42.6, -5.6), "ezs42"), ((57.64911, 10.40744), "u4pru"), ((0.0, 0.0), "s0000"),
             ((90.0, 180.0), "zzzzz"), ((-90.0, -180.0), "00000"), ((-1e-20, -1e-20), "7zzzz")]
    df = spark.createDataFrame([(a, b) for (a, b), _ in cases], "lat double, lng double")
    got = [r.g for r in df.select(geohash("lat", "lng", 5).alias("g")).collect()]
    assert got == [want for _, want in cases]


def test_geohash_matches_bisection_on_borders(spark):
    rng = random.Random(3)
    pts = []
    for _ in range(400):
        # points on and next to cell borders of the 5- and 6-character grids
        k = rng.randint(-4096, 4095)
        lng = k * 360.0 / 8192
        lat = rng.randint(-2048, 2047) * 180.0 / 4096
        pts += [(lat, lng), (lat - 1e-9, lng - 1e-9), (rng.uniform(-90, 90), rng.uniform(-180, 180))]
    df = spark.createDataFrame(pts, "lat double, lng double")
    out = df.select("lat", "lng", geohash("lat", "lng", 5).alias("g5"),
                    geohash("lat", "lng", 6).alias("g6")).collect()
    for r in out:
        assert r.g5 == bisect_geohash(r.lat, r.lng, 5)
        assert r.g6 == bisect_geohash(r.lat, r.lng, 6)


def test_geohash_invalid_coordinates_are_null(spark):
    df = spark.createDataFrame([(91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0), (None, 1.0)],
                               "lat double, lng double")
    assert [r.g for r in df.select(geohash("lat", "lng").alias("g")).collect()] == [None] * 4


def test_not_blank_uses_java_white_space(spark):
    values = ["", " ", "\t", "　", " \t　 ", "a", " a ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(not_blank("v").alias("b")).collect()]
    assert got == [False, False, False, False, False, True, True, False]


@pytest.mark.parametrize("value,unit,want", [(1999, "ms", 1), (-1, "ms", -1), (-1000, "ms", -1),
                                             (-1001, "ms", -2), (17, "s", 17)])
def test_epoch_seconds_round_down(spark, value, unit, want):
    df = spark.createDataFrame([(value,)], "t bigint")
    assert df.select(to_epoch_seconds("t", unit).alias("s")).first().s == want


def test_local_day_is_utc_plus_8(spark):
    # 2026-03-01 16:00:00 UTC is 2026-03-02 00:00 in UTC+8; one second earlier is the 1st.
    df = spark.createDataFrame([(1772380800,), (1772380799,)], "s bigint")
    got = [str(r.d) for r in df.select(local_day("s").alias("d")).collect()]
    assert got == ["2026-03-02", "2026-03-01"]
