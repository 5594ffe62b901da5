"""Near-duplicate documents by word shingles, with SetSketch registers.

A document's set is its distinct shingles of ``width`` words, A-Z read as a-z. Register
``i`` of its sketch keeps the smallest of exponential values that hash function ``i`` gives
the shingles, truncated to a power of ``BASE`` (Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog", VLDB 2021). Sketches of two sets merge by taking the larger
register, and agree in a register about as often as the sets overlap.

1. Copies with the same set become one node, so a large group of copies costs one node.
2. Registers are banded. In each band, nodes with equal registers meet in a bucket, and
   every node is paired with the bucket's smallest one: as many pairs as nodes.
3. A pair whose similarity, estimated by likelihood from both sketches and both set sizes,
   is far below the threshold goes. The others are confirmed on their full sets.
4. Buckets whose nodes are still in different components have their pairs across components
   estimated and confirmed likewise, in blocks of bounded size, so no component stays
   apart because its nodes differ from the smallest one of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.arrow_groups import sorted_groups
from loghaven.llm.wordhash import Words, blocks, mix
from loghaven.operators.graph import checkpoint, connected_components
from loghaven.operators.joins import splittable_join

BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: 32 bands of 4: of pairs at similarity 0.75, about 5 in a million share no band.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Bins of the second sketch, a power of two: each holds one byte of the smallest shingle hash that falls into it.
BINS = 512
#: Standard errors of the estimate below the threshold at which a pair is given up.
MARGIN = 4.5
#: Nodes of a bucket, or partners of a node, that one task compares at a time.
BLOCK = 512
#: Shingles of the nodes that make up a block, so that very long texts come in smaller blocks.
BLOCK_SHINGLES = 1 << 21

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32)


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers per set; ``values`` holds the hashes of all sets one after
    another, set ``i`` from ``offsets[i]`` to ``offsets[i + 1]``. An empty set has zeros."""
    out = np.zeros((len(offsets) - 1, REGISTERS), dtype=np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return out
    starts, element = offsets[full], (values >> np.uint64(32)).astype(np.uint32)
    least = np.empty((REGISTERS, len(full)), dtype=np.float64)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat(element * _FACTORS[i] + _SHIFTS[i], starts)
    # The smallest exponential value belongs to the smallest uniform one.
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    out[full] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).T
    return out


def smallest_in_bins(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` bytes per set, 0 where no hash falls into the bin. ``values`` are sorted within a set."""
    owner, bin_ = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values // np.uint64(2 ** 64 // BINS)
    first = np.ones(len(values), dtype=bool)
    first[1:] = (owner[1:] != owner[:-1]) | (bin_[1:] != bin_[:-1])
    out = np.zeros((len(offsets) - 1, BINS), dtype=np.uint8)
    out[owner[first], bin_[first].astype(np.int64)] = values[first] % np.uint64(255) + np.uint64(1)
    return out


def bins_allow(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the share of equal bins among those filled leaves ``threshold`` possible, for each pair of rows."""
    filled = ((a | b) > 0).sum(axis=1)
    return ((a == b) & (a > 0)).sum(axis=1) >= threshold * filled - MARGIN * np.sqrt(threshold * (1 - threshold) * filled)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sets, given both sketches and set sizes.

    With shares ``u`` and ``v`` of the two sizes in their sum, register a exceeds register b
    with probability ``p(u - v * J)``, the reverse holds with ``p(v - u * J)``, and else they
    are equal. The log-likelihood of the three counts has one peak in J, found by ternary search.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def likelihood(j: np.ndarray) -> np.ndarray:
        p = -np.log1p(-np.maximum(u - v * j, 0) * (BASE - 1) / BASE) / np.log(BASE)
        q = -np.log1p(-np.maximum(v - u * j, 0) * (BASE - 1) / BASE) / np.log(BASE)
        tiny = 1e-12
        return (above * np.log(p + tiny) + below * np.log(q + tiny)
                + equal * np.log(np.maximum(1 - p - q, 0) + tiny))

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(24):
        third = (high - low) / 3
        rises = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rises, low + third, low), np.where(rises, high, high - third)
    return (low + high) / 2


def _floor(threshold: float) -> float:
    return threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, REGISTERS)


def sketch_documents(documents: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, registers, bins`` per row: the size of the shingle set,
    two 64-bit hashes that are equal for equal sets, and two sketches."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, offsets = Words(block.column("text"), lower=True).shingle_sets(width)
            size, full = np.diff(offsets), np.flatnonzero(np.diff(offsets))
            sums = np.zeros((2, len(size)), dtype=np.uint64)
            if len(full):
                sums[0, full] = np.add.reduceat(values, offsets[full])
                sums[1, full] = np.add.reduceat(mix(values), offsets[full])
            rows = registers(values, offsets)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(size), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (rows, smallest_in_bins(values, offsets)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bins"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sketched, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bins binary")


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(pivot, node)`` whose estimated similarity does not rule a link out."""
    floor = _floor(threshold)

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                likely = estimate(*(_matrix(batch.column(c).to_pylist()) for c in ("regs_p", "regs_n")),
                                  *(batch.column(c).to_numpy() for c in ("size_p", "size_n"))) >= floor
                yield batch.select(["pivot", "node"]).filter(pa.array(likely))

    side = lambda key, end: nodes.select(F.col("node").alias(key), F.col("registers").alias(f"regs_{end}"),
                                         F.col("n_shingles").alias(f"size_{end}"))
    return (pairs.join(side("pivot", "p"), "pivot").join(side("node", "n"), "node")
            .mapInArrow(screened, "pivot bigint, node bigint"))


def _similar(own: np.ndarray, other: np.ndarray, share: Fraction) -> bool:
    """Whether two sorted sets have at least ``share`` of their union in common."""
    if not len(own) or not len(other):
        return False
    at = np.minimum(np.searchsorted(own, other), len(own) - 1)
    common = int((own[at] == other).sum())
    return common * share.denominator >= share.numerator * (len(own) + len(other) - common)


def confirm_links(pairs: DataFrame, texts: DataFrame, threshold: float, width: int = 5) -> DataFrame:
    """The pairs ``(pivot, node)``, ``pivot`` the smaller id, whose full shingle sets have at
    least ``threshold`` of their union in common.

    Rows are sorted so that a pivot's text comes first and its partners stream past it; a
    pivot with very many partners is repeated in several parts.
    """
    share = Fraction(str(threshold))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, own = None, np.zeros(0, np.uint64)
        for block in blocks(batches):
            values, offsets = Words(block.column("text"), lower=True).shingle_sets(width)
            linked = []
            for i, (p, node) in enumerate(zip(block.column("pivot").to_pylist(),
                                              block.column("node").to_pylist(), strict=True)):
                other = values[offsets[i]:offsets[i + 1]]
                if p == node:
                    pivot, own = p, other.copy()
                elif p == pivot and _similar(own, other, share):
                    linked.append((p, node))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)],
                                             names=["pivot", "node"])

    parts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    partners = (splittable_join(pairs, parts, "pivot")
                .select("pivot", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node"))
    pivots = parts.select("pivot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                          F.col("pivot").alias("node"))
    return (partners.unionByName(pivots).join(texts.withColumnRenamed("doc_id", "node"), "node")
            .select("pivot", "part", "node", "text")
            .repartition("pivot", "part").sortWithinPartitions("pivot", "part", "node")
            .mapInArrow(confirmed, "pivot bigint, node bigint"))


def _links_across(crowds: DataFrame, nodes: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Links ``(pivot, node)`` between nodes that share a bucket but no component.

    A bucket is cut into blocks of about ``BLOCK`` nodes and each pair of blocks is one group. First each group
    sees sketches only and keeps the nodes that may have a link there. Documents that share a page frame
    fill buckets without being near copies; nearly all of them go at this step, before any text is moved.
    Then a group compares the texts of the nodes left: of the links between the same two components it
    returns one, so its output grows with the nodes, not with their pairs. The bucket's largest
    component (``main``) has blocks of its own, which never meet each other: a large crowd of near copies
    is only compared with the few nodes outside it. A pair that shares several bands is compared
    in the first of them only.
    """
    floor, share, place = _floor(threshold), Fraction(str(threshold)), ["band", "key", "low", "high"]

    def likely_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, place):
            regs = _matrix(group.column("registers").to_pylist())
            bins = np.frombuffer(b"".join(group.column("bins").to_pylist()), dtype=np.uint8).reshape(-1, BINS)
            size, component, block = (group.column(c).to_numpy() for c in ("n_shingles", "component", "block"))
            band, one = group.column("band")[0].as_py(), group.column("low")[0] == group.column("high")[0]
            bands, by_register = regs.view(np.uint64), np.ascontiguousarray(regs.T)
            some = np.zeros(len(regs), dtype=bool)
            for i in range(len(regs) - 1):
                # A count of REGISTERS fits a byte.
                equal = np.add.reduce((by_register[:, i + 1:] == by_register[:, i:i + 1]).view(np.uint8), axis=0, dtype=np.uint8)
                j = i + 1 + np.flatnonzero(equal >= floor * REGISTERS)
                j = j[(component[j] != component[i]) & (one | (block[j] != block[i])) & ~(some[j] & some[i])]
                j = j[bins_allow(bins[j], bins[i], threshold)]
                j = j[~(bands[j, :band] == bands[i, :band]).any(axis=1)]
                if len(j):
                    likely = estimate(regs[j], np.broadcast_to(regs[i], (len(j), REGISTERS)), size[j], size[i]) >= floor
                    some[j[likely]] = True
                    some[i] |= likely.any()
            yield from group.drop_columns(["bins"]).filter(pa.array(some)).to_batches()

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node").reset_index(drop=True)
        regs, size = _matrix(group["registers"]), group["n_shingles"].to_numpy()
        node, block = group["node"].to_numpy(), group["block"].to_numpy()
        component = group["component"].to_numpy().copy()
        band, low, high = (int(group[c].iloc[0]) for c in ("band", "low", "high"))
        values, offsets = Words(pa.array(group["text"], pa.string()), lower=True).shingle_sets(width)
        bands, found = regs.view(np.uint64), []
        for i in range(len(group) - 1):
            j = i + 1 + np.flatnonzero((component[i + 1:] != component[i])
                                       & ((low == high) | (block[i + 1:] != block[i])))
            j = j[(regs[j] == regs[i]).sum(axis=1) >= floor * REGISTERS]
            j = j[~(bands[j, :band] == bands[i, :band]).any(axis=1)]
            if len(j):
                likely = estimate(regs[j], np.broadcast_to(regs[i], (len(j), REGISTERS)), size[j], size[i])
                j = j[np.argsort(-likely, kind="stable")][:int((likely >= floor).sum())]
            own = values[offsets[i]:offsets[i + 1]]
            for k in j:
                if component[k] != component[i] and _similar(own, values[offsets[k]:offsets[k + 1]], share):
                    found.append((node[i], node[k]))
                    component[component == component[k]] = component[i]
        return pd.DataFrame(found, columns=["pivot", "node"], dtype="int64")

    inside, spread = F.col("component") == F.col("main.component"), F.xxhash64("node")
    cut = crowds.withColumn("block", F.when(inside, F.pmod(spread, "main.cuts")).otherwise(
        F.col("main.cuts") + F.pmod(spread, "cuts")))
    dealt = cut.withColumn("other", F.explode(F.sequence(
        F.when(inside, F.col("main.cuts")).otherwise(F.lit(0)), F.col("main.cuts") + F.col("cuts") - 1)))
    groups = (dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
              .select(*place, "block", "node", "component").join(nodes, "node"))
    left = checkpoint(groups.repartition(*place).sortWithinPartitions(*place).mapInArrow(likely_nodes, groups.drop("bins").schema), "likely")
    return left.join(texts.withColumnRenamed("doc_id", "node"), "node").groupBy(*place).applyInPandas(compared, "pivot bigint, node bigint")


def near_duplicates(documents: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents``.

    Documents are linked when their shingle sets have at least ``threshold`` of their union in
    common; ``component_id`` is the smallest ``doc_id`` reachable by links and ``kept`` marks
    the document of that id. A text with fewer than ``width`` words has its whole sequence as
    one shingle. A null text, or one without words, has an empty set and is linked with
    nothing, nor is a row whose ``doc_id`` is null (its component is null and it is kept).
    Rows that repeat a ``doc_id`` are one document. Other columns are not read, and an empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    sketches = checkpoint(sketch_documents(documents, width), "sketches")
    linkable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same = checkpoint(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")
    nodes = checkpoint(linkable.join(same, (linkable["doc_id"] == same["node"]) & (linkable["set_a"] == same["set_a"])
                                     & (linkable["set_b"] == same["set_b"]))
                       .select("node", "n_shingles", "registers", "bins").dropDuplicates(["node"]), "nodes")

    size = 2 * BAND_REGISTERS
    keys = nodes.select("node", "n_shingles", F.posexplode(F.array(*(
        F.xxhash64(F.substring("registers", size * band + 1, size)) for band in range(BANDS)))).alias("band", "key"))
    buckets = checkpoint(keys.groupBy("band", "key").agg(F.min("node").alias("pivot"), F.count("*").alias("n"))
                         .where("n > 1"), "buckets")
    met = checkpoint(keys.join(buckets, ["band", "key"]), "met")
    star = checkpoint(_likely(met.where("node > pivot").select("pivot", "node").distinct(), nodes, threshold), "pairs")
    needed = (star.select("node").unionByName(star.select(F.col("pivot").alias("node")))
              .unionByName(met.where("n > 2").select("node")).distinct())
    texts = checkpoint(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                       .join(needed.withColumnRenamed("node", "doc_id"), "doc_id")
                       .dropDuplicates(["doc_id"]), "texts")
    links = checkpoint(confirm_links(star, texts, threshold, width), "links")
    labels = _labels(links)

    crowded = met.where("n > 2").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    cuts = lambda n, shingles: F.greatest(F.ceil(n / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))
    parts = crowded.groupBy("band", "key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("n", "component", "shingles", cuts(F.col("n"), F.col("shingles")).alias("cuts")))
    open_buckets = (parts.groupBy("band", "key").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
                    .where("n > main.n")
                    .select("band", "key", "main", cuts(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("cuts")))
    crowds = splittable_join(crowded.drop("n_shingles"), open_buckets, ["band", "key"]).where("node > pivot")
    more = checkpoint(_links_across(crowds, nodes, texts, threshold, width), "links")
    if not more.isEmpty():
        labels = _labels(links.unionByName(more))

    own = F.coalesce("component", "node", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(same, ["set_a", "set_b"], "left")
            .withColumn("node", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node")))
            .join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _labels(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("pivot").alias("src"), F.col("node").alias("dst"))
    found = connected_components(edges.select(F.col("src").alias("id")), edges)
    return checkpoint(found.withColumnRenamed("id", "node"), "labels")
