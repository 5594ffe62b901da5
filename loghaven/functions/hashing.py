"""Tag ids: the 32-bit Java string hash, or a 64-bit hash for large deployments.

The 32-bit hash folds ``h = 31 * h + u`` over the UTF-16 code units of a string,
wrapping at 32 bits and reading the result as signed. Equal ids are one graph vertex,
so the same function must be used for a mapping and every lookup into it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH32 = "hash32"
HASH64 = "hash64"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(c) -> Column:
    """``String.hashCode`` of ``c`` as bigint, evaluated in the JVM (null stays null).

    Spark calls the method through ``java_method``; Catalyst treats that call as
    non-deterministic, so compute the id in a projection and group or join on the
    resulting column, never inside an aggregate's arguments.
    """
    c = _col(c)
    return F.when(c.isNotNull(),
                  F.call_function("java_method", F.lit("java.util.Objects"),
                                  F.lit("hashCode"), c).cast("bigint"))


def java_string_hash_expr(c) -> Column:
    """The same hash as :func:`java_string_hash`, written as a deterministic fold over
    code points. Characters outside the Basic Multilingual Plane contribute their two
    UTF-16 surrogates. Slower; usable inside aggregates and as a cross-check."""
    c = _col(c)
    code_points = F.transform(F.split(c, ""), lambda ch: F.ascii(ch).cast("bigint"))

    def step(h, cp):
        off = cp - F.lit(65536)
        high = F.lit(55296) + F.shiftright(off, 10)
        low = F.lit(56320) + off.bitwiseAND(F.lit(1023))
        bmp = (h * 31 + cp).bitwiseAND(F.lit(4294967295))
        astral = (h * 961 + high * 31 + low).bitwiseAND(F.lit(4294967295))
        return F.when(cp < 65536, bmp).otherwise(astral)

    unsigned = F.aggregate(code_points, F.lit(0).cast("bigint"), step)
    signed = F.when(unsigned >= 2147483648, unsigned - F.lit(4294967296)).otherwise(unsigned)
    return F.when(c.isNotNull(), signed)


def tag_id(c, key: str = HASH32) -> Column:
    """Vertex id of a tag text: ``hash32`` (Java string hash) or ``hash64`` (xxhash64,
    which makes accidental merges of strangers vanishingly rare at scale)."""
    if key == HASH32:
        return java_string_hash(c)
    if key == HASH64:
        c = _col(c)
        return F.when(c.isNotNull(), F.xxhash64(c))
    raise ValueError(f"unknown tag key {key!r}")
