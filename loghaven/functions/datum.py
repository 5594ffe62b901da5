"""Conversion between the coordinates of Chinese map services and GPS.

Maps there shift positions by a few hundred metres: first from WGS-84 (GPS) to GCJ-02, then to
BD-09. Both steps are published formulas in one direction only. The way back is found by fixed-point steps: the shift hardly changes over
its own length, so taking off what a guess is wrong by leaves about a hundredth of the error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Outside this box (longitudes, then latitudes) the maps shift nothing.
SHIFTED = ((72.004, 137.8347), (0.8293, 55.8271))
#: Semi-major axis and squared eccentricity of the ellipsoid of GCJ-02.
_AXIS, _ECCENTRICITY = 6378245.0, 0.00669342162296594323
_STEPS = 8


def _waves(v: Column, *waves: tuple[float, float]) -> Column:
    """Two thirds of a sum of sines, each given by its height and its half-length in degrees."""
    total = sum((F.sin(v * (math.pi / half)) * height for height, half in waves), F.lit(0.0))
    return total * (2 / 3)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _point(lng: Column, lat: Column) -> Column:
    return F.struct(lng.alias("lng"), lat.alias("lat"))


def _gcj02(p: Column) -> Column:
    x, y = p["lng"] - 105, p["lat"] - 35
    both = _waves(x, (20, 1 / 6), (20, 1 / 2))
    north = (-100 + 2 * x + 3 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * F.sqrt(F.abs(x)) + both
             + _waves(y, (20, 1), (40, 3), (160, 12), (320, 30)))
    east = (300 + x + 2 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * F.sqrt(F.abs(x)) + both
            + _waves(x, (20, 1), (40, 3), (150, 12), (300, 30)))
    bend = 1 - _ECCENTRICITY * F.sin(F.radians(p["lat"])) ** 2
    # Metres to degrees on the ellipsoid at that latitude.
    return _point(p["lng"] + F.degrees(east * F.sqrt(bend) / (_AXIS * F.cos(F.radians(p["lat"])))),
                  p["lat"] + F.degrees(north * bend * F.sqrt(bend) / (_AXIS * (1 - _ECCENTRICITY))))


def _bd09(p: Column) -> Column:
    turn = math.pi * 3000 / 180
    far = F.sqrt(p["lng"] ** 2 + p["lat"] ** 2) + 0.00002 * F.sin(p["lat"] * turn)
    angle = F.atan2(p["lat"], p["lng"]) + 0.000003 * F.cos(p["lng"] * turn)
    return _point(far * F.cos(angle) + 0.0065, far * F.sin(angle) + 0.006)


def gps_to_bd09(lng: Column, lat: Column) -> Column:
    """``struct(lng, lat)`` in BD-09 of a GPS position within the shifted area."""
    return _let(_let(_point(lng, lat), _gcj02), _bd09)


def bd09_to_gps(lng: Column, lat: Column) -> Column:
    """``struct(lng, lat)``: the GPS position that :func:`gps_to_bd09` maps to a BD-09 position, to within
    1e-8 degrees. Positions outside the shifted area, and null or NaN ones, stay as they are."""
    def step(guess: Column, _: Column) -> Column:
        return _let(gps_to_bd09(guess["lng"], guess["lat"]),
                    lambda found: _point(guess["lng"] + lng - found["lng"], guess["lat"] + lat - found["lat"]))

    inside = lng.between(*SHIFTED[0]) & lat.between(*SHIFTED[1])
    return F.when(inside, F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), _point(lng, lat), step)).otherwise(_point(lng, lat))
