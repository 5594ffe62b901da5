"""The nearest places of each point by real distance, anywhere on the globe.

Positions become points on a ball of radius 1 in a cube of cells, whose size doubles from level to level. So cells
near the poles and at the 180th meridian are like all others. The finest cell around a
point that holds ``k`` places bounds how far the k-th nearest can be. All places within that bound lie
in the cells around the point on the next level, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loghaven.functions.geohash import encodable
from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

EARTH_RADIUS_M = 6_371_000.0
#: Cells are 2**-14 wide (about 390 m) at level 0 and 2 at the last level, where those around a point hold the whole ball.
_FINEST, _LAST = 14, 15
_CELL = ["level", "x", "y", "z"]


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    half = (F.sin(F.radians(lat2 - lat1) / 2) ** 2
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lng2 - lng1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _located(df: DataFrame, key: str, lat: str, lng: str) -> DataFrame:
    """``key, lat, lng`` and the finest cell of each row that has a position."""
    found = df.where(encodable(F.col(lat), F.col(lng))).select(key, F.col(lat).cast("double").alias("lat"), F.col(lng).cast("double").alias("lng"))
    ring = F.cos(F.radians("lat"))
    spots = {"x": ring * F.cos(F.radians("lng")), "y": ring * F.sin(F.radians("lng")), "z": F.sin(F.radians("lat"))}
    return found.select("*", *(F.floor(v * 2 ** _FINEST).cast("int").alias(c) for c, v in spots.items()))


def _on_level(level: Column) -> list[Column]:
    return [F.call_function("shiftright", F.col(c), level).alias(c) for c in "xyz"]


def _on_all_levels(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LAST)))).select(*columns, "level", *_on_level(F.col("level")))


def nearest_places(points: DataFrame, places: DataFrame, k: int = 5, point_key: str = "area_id", place_key: str = "place_id",
                   point_coords=("bd09_lat", "bd09_lng"), place_coords=("lat", "lng")) -> DataFrame:
    """``point_key, rank, place_key, distance_m``: the ``k`` nearest places of each point, or all if there are fewer.

    Equal distances rank by the smaller ``place_key``. Rows of either table whose position is null, NaN
    or out of range are left out. Both tables must use the same datum.
    """
    found = _located(points, point_key, *point_coords)
    # Of places at one spot only the first k can be among the nearest of any point.
    spot = Window.partitionBy("lat", "lng").orderBy(place_key)
    sites = checkpoint(_located(places, place_key, *place_coords).withColumn("at", F.row_number().over(spot)).where(F.col("at") <= k).drop("at"), "places")
    full = _on_all_levels(sites).groupBy(*_CELL).count().where(F.col("count") >= k).select(*_CELL)
    bound = splittable_join(_on_all_levels(found, point_key), full, _CELL).groupBy(point_key).agg(F.min("level").alias("bound"))
    # The places of a cell are at most its diagonal away, which is less than the width of a cell of the next level.
    aimed = found.join(bound, point_key, "left").withColumn("level", F.least(F.coalesce("bound", F.lit(_LAST)) + 1, F.lit(_LAST)))
    near = F.array(*(F.struct(*(F.lit(step).alias(c) for c, step in zip("xyz", (i, j, m), strict=True)))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)))
    around = (aimed.select(point_key, F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "level", *_on_level(F.col("level")), F.explode(near).alias("step"))
              .select(point_key, "_lat", "_lng", "level", *((F.col(c) + F.col("step")[c]).alias(c) for c in "xyz")))
    pairs = splittable_join(around, _on_all_levels(sites, place_key, "lat", "lng"), _CELL)
    far = pairs.select(point_key, place_key, great_circle_m(F.col("_lat"), F.col("_lng"), F.col("lat"), F.col("lng")).alias("distance_m"))
    order = Window.partitionBy(point_key).orderBy("distance_m", place_key)
    return far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(point_key, "rank", place_key, "distance_m")
