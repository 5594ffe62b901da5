"""How many persons were active in any range of days, from one small summary per day.

A summary is a theta sketch of the day's persons: a sample by hash whose size is bounded. Sketches of several days can be united
and those of two days intersected, so a range needs no events and counts each person once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of the persons that a sketch can hold: 16,384, about 128 KB and a standard error of 0.8%.
SKETCH_BITS = 14


def daily_summaries(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``dt, persons``: a sketch of the distinct guids of each day of ``events`` (``dt, guid``). Repeated rows change nothing."""
    return events.where("guid is not null").groupBy("dt").agg(F.theta_sketch_agg("guid", bits).alias("persons"))


def persons_in_ranges(summaries: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``first_dt, last_dt, persons_est, returning_est`` for every pair of days with a summary.

    ``persons_est`` counts the persons of all days of the range, ``returning_est`` those of both its first and its last day.
    A range continues the union of the one that ends a day earlier.
    """
    first = summaries.select(F.col("dt").alias("first_dt"), F.col("persons").alias("first_persons"))
    ranges = first.join(summaries, F.col("first_dt") <= F.col("dt"))
    so_far = Window.partitionBy("first_dt").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.withColumn("united", F.theta_union_agg("persons", bits).over(so_far))
            .select("first_dt", F.col("dt").alias("last_dt"), F.theta_sketch_estimate("united").alias("persons_est"),
                    F.theta_sketch_estimate(F.theta_intersection("first_persons", "persons")).alias("returning_est")))
