"""Geo dictionaries and area lookups by geohash cell.

The dictionary is reduced to one row per geohash cell before the lookup, so events are never
multiplied. Callers store the reduced dictionary once; Spark then knows its size and sends it to
every task only when it is small. Lookups convert nothing: both inputs must use the same datum, and
:func:`areas_in_gps` brings an area table to that of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.functions.datum import bd09_to_gps
from loghaven.functions.geohash import with_geohash
from loghaven.schemas import UNKNOWN


def geo_dictionary(areas: DataFrame, precision: int = 5, lat: str = "bd09_lat",
                   lng: str = "bd09_lng", key: str = "area_id") -> DataFrame:
    """One row per area point: its geohash cell and names, copied unchanged."""
    return with_geohash(areas, lat, lng, precision).select(key, "geo", "province", "city", "district")


def areas_in_gps(areas: DataFrame, lat: str = "bd09_lat", lng: str = "bd09_lng") -> DataFrame:
    """The area table with its BD-09 coordinates replaced by GPS ones, under the same names."""
    place = areas.withColumn("_gps", bd09_to_gps(F.col(lng), F.col(lat)))
    return place.withColumns({lng: F.col("_gps.lng"), lat: F.col("_gps.lat")}).drop("_gps")


def moved_areas(events: DataFrame, before: DataFrame, after: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Events with their cell, the area that each of two dictionaries (one row per ``geo``) gives them, ``old_...``
    and plain, and whether the two differ (``changed``). One lookup serves both."""
    names = ("province", "city", "district")
    both = before.select("geo", *(F.col(c).alias(f"old_{c}") for c in names)).join(after.select("geo", *names), "geo", "full")
    found = with_geohash(events.drop(*names), "latitude", "longitude").join(both, "geo", "left")
    found = found.withColumns({c: F.coalesce(c, F.lit(unknown)) for n in names for c in (f"old_{n}", n)})
    return found.withColumn("changed", F.struct(*(f"old_{c}" for c in names)) != F.struct(*names))


def _named(c: str, unknown: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(unknown)).alias(c)


def dedupe_dictionary(dictionary: DataFrame, key: str = "geo",
                      values=("province", "city", "district"), unknown: str = UNKNOWN,
                      count_as: str | None = "areas") -> DataFrame:
    """One row per cell: the smallest value tuple (nulls read as ``unknown`` first,
    compared by code point) and optionally the number of rows of the cell."""
    named = dictionary.where(F.col(key).isNotNull()).select(key, *[_named(v, unknown) for v in values])
    aggs = [F.min(F.struct(*values)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = named.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_best.{v}").alias(v) for v in values]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def enrich_geo(events: DataFrame, dictionary: DataFrame, precision: int = 5,
               unknown: str = UNKNOWN, lat: str = "latitude", lng: str = "longitude",
               keep_geo: bool = False) -> DataFrame:
    """Left lookup of province, city and district by the event's exact geohash cell.

    ``dictionary`` must hold one row per ``geo`` (see :func:`dedupe_dictionary`). A miss
    or an unencodable coordinate gives ``unknown`` in all three; row count unchanged.
    """
    cells = dictionary.select("geo", "province", "city", "district")
    with_geo = with_geohash(events, lat, lng, precision)
    joined = with_geo.join(cells, on="geo", how="left")
    out = joined.select(*[c for c in with_geo.columns],
                        *[F.coalesce(F.col(c), F.lit(unknown)).alias(c)
                          for c in ("province", "city", "district")])
    return out if keep_geo else out.drop("geo")


def trade_area_dictionary(areas: DataFrame, precision: int = 6, unknown: str = UNKNOWN) -> DataFrame:
    """One row per ``precision``-character cell of business districts: the smallest
    (city, trade_area) of the cell, nulls read as ``unknown``."""
    cells = with_geohash(areas, "lat", "lng", precision).select("geo", "city", "trade_area")
    return dedupe_dictionary(cells, values=("city", "trade_area"), unknown=unknown, count_as=None)


def enrich_business_area(events: DataFrame, dictionary: DataFrame, precision: int = 6,
                         unknown: str = UNKNOWN) -> DataFrame:
    """Add ``geo6`` and the business district of that exact cell (``unknown`` on a miss)."""
    cells = dictionary.select(F.col("geo").alias("geo6"), "trade_area")
    with_geo = with_geohash(events, "latitude", "longitude", precision, "geo6")
    joined = with_geo.join(cells, on="geo6", how="left")
    return joined.select(*with_geo.columns,
                         F.coalesce(F.col("trade_area"), F.lit(unknown)).alias("trade_area"))


def nearby_by_prefix(points: DataFrame, places: DataFrame, prefix_len: int = 5,
                     point_key: str = "area_id", place_key: str = "place_id",
                     point_coords=("bd09_lat", "bd09_lng"), place_coords=("lat", "lng")) -> DataFrame:
    """Pairs of points and places in the same geohash cell of ``prefix_len`` characters.

    An equi-join on the cell: places across a cell border are not matched. Cells with
    many rows on both sides produce their full product, as the definition requires.
    """
    p = with_geohash(points, *point_coords, prefix_len).select(point_key, "geo").where("geo IS NOT NULL")
    q = with_geohash(places, *place_coords, prefix_len).select(place_key, "geo").where("geo IS NOT NULL")
    return p.join(q, on="geo", how="inner").select(point_key, place_key, "geo")


def geo_cell_conflicts(dictionary: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Cells holding more than one distinct (province, city, district) triple."""
    named = dictionary.where(F.col("geo").isNotNull()).select(
        "geo", *[_named(c, unknown) for c in ("province", "city", "district")])
    per_triple = named.groupBy("geo", "province", "city", "district").agg(F.count(F.lit(1)).alias("n"))
    return (per_triple.groupBy("geo")
            .agg(F.count(F.lit(1)).alias("areas"), F.sum("n").alias("points"))
            .where(F.col("areas") > 1))
