"""Near-duplicate vectors by lattice hashing.

A table projects each vector to eight random orthogonal directions, once or more, and rounds each
projection to the nearest point of the E8 lattice, the densest in eight dimensions: the points
are the table's cell. A vector lives in its own cell and also visits neighbouring ones, in which
one projection takes its second nearest candidate. Close vectors meet in some table almost
surely; all that meet are verified by cosine in double precision.

Equal vectors become one node with a weight. Nodes of a cell are compared in blocks by matrix
products, and each task returns, for a node, the weight of the vectors linked to it and its
component in the block. So output grows with the vectors and not with the pairs, also
where thousands of vectors are all close to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.arrow_groups import sorted_groups
from loghaven.llm.wordhash import mix
from loghaven.operators.graph import checkpoint, connected_components
from loghaven.operators.joins import splittable_join

#: At cosine 0.98, and with unit vectors scaled by SCALE, one projection lands in the same cell
#: with probability OWN and else in the second candidate of one of the two with NEXT; random
#: vectors share a cell with probability FAR (measured on random pairs).
SCALE, OWN, NEXT, FAR = 4.0, 0.59, 0.17, 0.007
#: Share of links at cosine 0.98 that may meet in no table; closer vectors meet more often.
MISSED = 1e-5
#: Random vectors that may share a cell before another projection is added.
CROWD = 64
BLOCK = 2048


def lattice_shape(vectors: int) -> tuple[int, int]:
    """Projections per table and number of tables for a label with so many vectors: cells stay
    small as the table grows, and tables are added to miss no more links than before."""
    projections = max(1, math.ceil(math.log(max(vectors, 1) / CROWD) / -math.log(FAR)))
    meet = OWN ** projections + projections * OWN ** (projections - 1) * NEXT
    return projections, math.ceil(math.log(MISSED) / math.log(1 - meet))


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=-1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=-1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of eight numbers, the nearest point of E8 and the nearest one of the other of its
    two halves (whole coordinates, or all halfway between)."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1)
    return np.where(first[:, None], whole, half), np.where(first[:, None], half, whole)


def _hash_points(points: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each row of lattice points."""
    out = np.full(len(points), salt, dtype=np.uint64)
    for column in (points * 2).astype(np.int64).view(np.uint64).T:
        out = mix(out ^ column)
    return out.view(np.int64)


@lru_cache(maxsize=4096)
def _basis(length: int, table: int, projection: int) -> np.ndarray:
    """Eight random orthogonal directions, scaled so that distances keep their size."""
    random = np.random.default_rng([length, table, projection]).normal(size=(max(length, 8), 8))
    return np.linalg.qr(random)[0][:length] * SCALE * math.sqrt(length / 64)


def cells(unit: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """For each unit vector and table, its own cell and the ``projections`` cells it visits."""
    out = np.empty((len(unit), tables, projections + 1), dtype=np.int64)
    for table in range(tables):
        own, other = [], []
        for p in range(projections):
            points = nearest_e8(unit @ _basis(unit.shape[1], table, p))
            own.append(_hash_points(points[0], p + 1))
            other.append(_hash_points(points[1], p + 1))
        total = np.sum(own, axis=0)
        out[:, table, 0] = total
        for p in range(projections):
            out[:, table, p + 1] = total - own[p] + other[p]
    return out


def _unit(column) -> np.ndarray:
    """Rows of an Arrow column of equally long lists as unit vectors."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _same_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _labelled(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the links ``i - j``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table and cell in which each pair is counted: the first table where one vector lives in a cell
    in which the other lives or visits, and the smallest such cell there."""
    none = np.iinfo(np.int64).max
    cell = np.full(a.shape[:2], none)
    for k in range(a.shape[2]):
        cell = np.where(a[:, :, 0] == b[:, :, k], np.minimum(cell, a[:, :, 0]), cell)
        cell = np.where(b[:, :, 0] == a[:, :, k], np.minimum(cell, b[:, :, 0]), cell)
    table = (cell != none).argmax(axis=1)
    return table, cell[np.arange(len(cell)), table]


def _compared(group: pa.Table, threshold: float, projections: int, tables: int) -> pa.RecordBatch:
    """``node, root, links`` for the linked nodes of one pair of blocks of a cell."""
    unit, node, weight = _unit(group.column("vector").combine_chunks()), group.column("node").to_numpy(), group.column("weight").to_numpy()
    table, cell, low, high = (group.column(c)[0].as_py() for c in ("table", "cell", "low", "high"))
    block, home = group.column("block").to_numpy(), None
    left, right = [], []
    for first in range(0, len(unit), 256):
        close = unit[first:first + 256] @ unit[first:].T >= threshold
        i, j = np.nonzero(np.triu(close, 1))
        i, j = i + first, j + first
        if low != high:
            i, j = (x[block[i] != block[j]] for x in (i, j))
        for part in range(0, len(i), 50_000):
            a, b = i[part:part + 50_000], j[part:part + 50_000]
            home = cells(unit, projections, tables) if home is None else home
            at, where = _first_meeting(home[a], home[b])
            here = (at == table) & (where == cell)
            left.append(a[here])
            right.append(b[here])
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    links = np.bincount(i, weight[j], len(node)) + np.bincount(j, weight[i], len(node))
    some = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(node[some]), pa.array(node[_labelled(len(node), i, j)][some]), pa.array(links[some].astype(np.int64))],
        names=["node", "root", "links"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked when their labels are equal and their cosine is at least ``threshold``,
    which should be 0.98 or more; ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest ``vec_id`` reachable. A row whose id, label or vector is null,
    or whose vector is empty, zero or has a null or non-finite component, is linked with
    nothing and kept; so are vectors of different lengths among each other. Rows that repeat an
    id are separate vectors. An empty table gives an empty result; other columns are not read.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").alias("vector"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumns({"usable": F.coalesce(usable, F.lit(False)), "a": F.xxhash64("label", "vector"),
                             "b": F.hash("vector", "label")})
    nodes = checkpoint(rows.where("usable").groupBy("a", "b").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")), "vectors")
    most = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    projections, tables = lattice_shape(most)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per = tables * (projections + 1)
        for batch in batches:
            for part in _same_length(batch):
                found = cells(_unit(part.column("vector")), projections, tables)
                row = pa.array(np.repeat(np.arange(part.num_rows), per))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label").take(row), part.column("size").take(row), part.column("a").take(row),
                     pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), projections + 1), part.num_rows)),
                     pa.array(found.reshape(-1))], names=["label", "size", "a", "table", "cell"])

    place = ["label", "size", "table", "cell"]
    dwellers = checkpoint(nodes.select("label", "size", "a", "vector").mapInArrow(
        placed, "label string, size int, a bigint, table int, cell bigint"), "cells")
    crowds = checkpoint(dwellers.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    cuts = F.ceil(F.col("n") / BLOCK)
    dealt = (dwellers.join(crowds, place)
             .withColumns({"block": F.pmod("a", cuts), "other": F.explode(F.sequence(F.lit(0).cast("bigint"), cuts - 1))})
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                           "group": F.xxhash64("label", "size", "table", "cell")}))
    keys = ["group", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if group.num_rows > 1:
                yield _compared(group, threshold, projections, tables)

    found = checkpoint(dealt.select(*keys, "block", "table", "cell", "a")
                       .join(nodes.select("a", "node", "weight", "vector"), "a").drop("a")
                       .repartition(*keys).sortWithinPartitions(*keys)
                       .mapInArrow(linked, "node bigint, root bigint, links bigint"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("root").alias("src"), F.col("node").alias("dst")).where("src <> dst")
    roots = connected_components(edges.select(F.col("src").alias("id")), edges).withColumnRenamed("id", "node")
    known = (nodes.select("a", "b", "node", "weight").join(links, "node", "left").join(roots, "node", "left")
             .select("a", "b", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    alone = ~F.col("usable")
    return (splittable_join(rows.drop("vector", "label"), known, ["a", "b"], "left")
            .select("vec_id", F.when(alone, F.lit(0)).otherwise(F.col("links")).cast("bigint").alias("n_links"),
                    F.when(alone, F.col("vec_id")).otherwise(F.col("component")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
