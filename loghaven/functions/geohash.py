"""Geohash cells as a pure column expression.

A geohash of ``p`` characters has ``5p`` bits: longitude takes the even positions
(counted from the top) and latitude the odd ones, so longitude owns
``ceil(5p / 2)`` bits and latitude ``floor(5p / 2)``. Each axis is split into equal
half-open cells with the lower edge included; the top edge (latitude 90,
longitude 180) belongs to the last cell. Five bits at a time are read through the
base-32 alphabet below.

The cell index is computed with one multiplication and then corrected against the
exact cell borders, which are dyadic multiples of the axis span and therefore exact
doubles; the result equals textbook bisection for every input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell_index(v: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    width = span / cells  # exact: span is 180 or 360 and cells a power of two

    def border(k: Column) -> Column:
        return F.lit(low) + k.cast("double") * F.lit(width)

    guess = F.floor((v - F.lit(low)) * F.lit(cells / span)).cast("bigint")
    k0 = F.least(F.greatest(guess, F.lit(0).cast("bigint")), F.lit(cells - 1).cast("bigint"))
    down = F.when(v < border(k0), 1).otherwise(0)
    up = F.when((k0 < cells - 1) & (v >= border(k0 + 1)), 1).otherwise(0)
    return (k0 - down + up).cast("bigint")


def _check(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def encodable(lat: Column, lng: Column) -> Column:
    return (lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
            & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0))


def cell_indices(lat, lng, precision: int = 5) -> tuple[Column, Column]:
    """Longitude and latitude cell indices of a ``precision``-character geohash, null
    when the point cannot be encoded."""
    lng_bits, lat_bits = _check(precision)
    lat, lng = _col(lat).cast("double"), _col(lng).cast("double")
    valid = encodable(lat, lng)
    return (F.when(valid, _cell_index(lng, -180.0, 360.0, lng_bits)),
            F.when(valid, _cell_index(lat, -90.0, 180.0, lat_bits)))


def _spread_bits(index: Column) -> Column:
    """The bits of an index with a zero before each: its binary digits read as digits of base 4."""
    return F.conv(F.bin(index), 4, 10).cast("bigint")


def geohash_of_cells(x: Column, y: Column, precision: int = 5) -> Column:
    """Geohash text of the cell with longitude index ``x`` and latitude index ``y``.

    The expression is kept short: the JVM never compiles very long methods, and one that picks
    every bit by itself makes the code of a wide table's rows that long.
    """
    _check(precision)
    # The last bit belongs to the longitude when the number of bits is odd.
    last, other = (x, y) if precision % 2 else (y, x)
    digits = F.conv((_spread_bits(last) + _spread_bits(other) * 2).cast("string"), 10, 32)
    return F.translate(F.lpad(digits, precision, "0"), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def geohash(lat, lng, precision: int = 5) -> Column:
    """Geohash text of ``precision`` characters, or null when a coordinate is null,
    NaN or outside [-90, 90] / [-180, 180]."""
    x, y = cell_indices(lat, lng, precision)
    return geohash_of_cells(x, y, precision)


def with_geohash(df: DataFrame, lat, lng, precision: int = 5, name: str = "geo") -> DataFrame:
    """``df`` with a ``name`` column holding the geohash of each row."""
    return df.withColumn(name, geohash(lat, lng, precision))
