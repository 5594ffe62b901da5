"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a fixed hash. A source that should give ``q + r`` times its own size gives
each document ``q`` times, and once more those with the smallest hashes, up to the threshold at
which they hold the share ``r``. The threshold comes from histograms instead of a sort: words are
summed per source and hash bucket, the bucket in which the budget runs out is found, and only that
bucket is split into finer ones, level by level. Thresholds are nested: a larger budget keeps
every document that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loghaven.operators.graph import checkpoint

#: Hash bits of each level; the levels together use all 60 bits.
LEVELS = (12, 12, 12, 12, 12)
BITS = sum(LEVELS)


def word_count(text: Column) -> Column:
    """Number of maximal runs other than space and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Words that each source should give: together ``share`` of all words, in proportion to
    ``weights``, and at most ``most`` times its own. What a full source leaves goes to the others
    by weight, again until none is above its limit."""
    targets, total = {}, share * sum(sizes.values())
    free = {s for s in sizes if weights[s] > 0}
    while free:
        unit = (total - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        if not full:
            break
        targets |= {s: most * sizes[s] for s in full}
        free -= full
    left = total - sum(targets.values())
    unit = left / sum(weights[s] for s in free) if free else 0.0
    return {s: targets.get(s, unit * weights[s] if s in free else 0.0) for s in sizes}


def _threshold(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` (``rank, budget``) with ``edge``, the hash at which each source's budget runs out,
    ``left``, the words still due there, and ``held``, the words that documents with that hash hold."""
    state = budgets.select("rank", F.col("budget").alias("left"), F.lit(0).cast("bigint").alias("edge"))
    used = 0
    # The state has one row per source, as the driver's table of targets, so it can go to every task
    # and the rows of a hot source stay where they are.
    for bits in LEVELS:
        used += bits
        inside = (F.shiftright("hash", BITS - used + bits) == F.col("edge"))
        histogram = (sized.join(F.broadcast(state), "rank").where(inside)
                     .groupBy("rank", "edge", "left", F.shiftright("hash", BITS - used).alias("bucket"))
                     .agg(F.sum("size").alias("held")))
        below = F.sum("held").over(Window.partitionBy("rank").orderBy("bucket")) - F.col("held")
        state = (histogram.withColumn("below", below).where("below <= left")
                 .groupBy("rank").agg(F.max(F.struct("bucket", "below", "left", "held")).alias("b"))
                 .select("rank", (F.col("b.left") - F.col("b.below")).alias("left"), F.col("b.bucket").alias("edge"),
                         F.col("b.held").alias("held")))
        state = state if used == BITS else state.drop("held")
    return state


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for each row of ``documents``.

    ``size`` counts the text's words (null: 0). Sources, by code point and null last, have the
    given weights in turn and aim at ``share`` of all words, see :func:`source_targets`. ``taken``
    is the number of words that the mix takes from the row, repeats counted. The document at which
    a source's budget runs out gives only the words still due, so a source gives its target to the
    word; rows with the same ``doc_id`` have the same hash and share what is due there by size.
    A source is a label to which someone gave a weight, so their totals fit the Spark driver.
    Results depend on ids, sizes and sources only, so reruns agree. An empty table gives an
    empty result; columns other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    spark = documents.sparkSession
    sized = checkpoint(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS).alias("hash")), "sizes")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    # Python compares strings by code point.
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = source_targets(totals, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share, most)
    plan = []
    for rank, source in enumerate(order):
        due = round(targets[source])
        rounds = due // totals[source] if totals[source] else 0
        plan.append((rank, source, totals[source], float(targets[source]), rounds, due - rounds * totals[source]))
    sources = spark.createDataFrame(plan, "rank int, source string, source_size bigint, target double, rounds bigint, budget bigint")

    ranked = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    edges = _threshold(ranked.select("rank", "size", "hash"), sources.select("rank", "budget"))
    extra = (F.when(F.col("hash") < F.col("edge"), F.col("size"))
             .when((F.col("hash") == F.col("edge")) & (F.col("held") > 0), F.floor(F.col("size") * F.col("left") / F.col("held")))
             .otherwise(F.lit(0)))
    return (ranked.join(F.broadcast(edges), "rank", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + extra).cast("bigint").alias("taken")))
