"""Joins that stay spread out when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "_spread"


def splittable_join(left: DataFrame, right: DataFrame, on: str | list[str],
                    how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` in a form that Spark can split at a hot key.

    Adaptive execution splits a skewed partition only when both sides of a join are
    read straight from a shuffle made for that join. A side that was just grouped by the
    same key is reused as it lies, and the whole key then runs in one task. A second key
    derived from the first makes Spark shuffle both sides for the join (after grouping,
    that side has one small row per key), and matches exactly when the first does.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spread = F.xxhash64(*keys)
    return (left.withColumn(_SPREAD, spread)
            .join(right.withColumn(_SPREAD, spread), [*keys, _SPREAD], how).drop(_SPREAD))
