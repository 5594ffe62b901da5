"""Short codes for vectors: each of their parts is replaced by the index of its nearest codebook entry.

Codebooks are learnt by Lloyd's rounds in whole numbers, so that any cluster finds the same ones. In each
task two trees are compared, one over the parts of a block of vectors and one over the entries. Distance bounds
between a node of each rule out entries for all parts of a node at once. A node that keeps one
entry goes to it whole, with the sums cached for its range; parts that are still open at the
leaves are decided by their exact distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

#: Components from here on are too large for exact squares in 64 bits.
LARGEST = 4096.0
#: Components of a block of vectors, which bounds the memory of a task.
BLOCK = 1 << 20
#: Parts in a leaf, and nodes in a node above.
LEAF, FANOUT = 16, 4


def _z_order(points: np.ndarray) -> np.ndarray:
    """Positions of the points along a curve that keeps near points together."""
    columns = (points - points.min(axis=0)).T[:62]
    bits = min(26, 62 // len(columns))
    columns = columns >> max(0, int(columns.max()).bit_length() - bits)
    code = np.zeros(len(points), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for column in columns:
            code = (code << 1) | ((column >> bit) & 1)
    return np.argsort(code, kind="stable")


class Tree:
    """Boxes around runs of neighbouring points: leaves at level 0, wider nodes above. Coordinates come
    first in all arrays."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF) -> None:
        self.order, self.leaf = _z_order(points), leaf
        self.points = np.ascontiguousarray(points[self.order].T)
        low = high = self.points
        self.levels, step = [], leaf
        while not self.levels or low.shape[1] > 1:
            first = np.arange(0, low.shape[1], step)
            low, high, step = np.minimum.reduceat(low, first, axis=1), np.maximum.reduceat(high, first, axis=1), FANOUT
            self.levels.append((low, high))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes one level down, and for each the position of its parent in ``nodes``."""
        below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        inside = below < self.levels[level - 1][0].shape[1]
        return below[inside], np.repeat(np.arange(len(nodes)), FANOUT)[inside]


def _starts(sorted_: np.ndarray) -> np.ndarray:
    """True where a new value begins."""
    out = np.ones(len(sorted_), dtype=bool)
    np.not_equal(sorted_[1:], sorted_[:-1], out=out[1:])
    return out


def _in_reach(box: tuple[np.ndarray, np.ndarray], group: tuple[np.ndarray, np.ndarray], first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For pairs of nodes: whether the second may hold the nearest entry of a point in the first. It does not
    where all of it lies farther away than all of another."""
    (low, high), (least, most) = box, group
    gap = np.maximum(np.maximum(least - high, low - most), 0)
    reach = np.maximum(most - low, high - least)
    return (gap * gap).sum(axis=0) <= np.repeat(np.minimum.reduceat((reach * reach).sum(axis=0), first), pairs)


def _not_beaten(box: tuple[np.ndarray, np.ndarray], spot: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The same for single entries. Each is held against the one nearest to the middle of the box, at the
    corner that suits it best; it is beaten if it is farther away even there."""
    low, high = box
    away = ((spot * 2 - low - high) ** 2).sum(axis=0)
    near = np.repeat(np.minimum.reduceat(away, first), pairs) == away
    place = np.arange(len(away))
    rival = spot[:, np.repeat(np.minimum.reduceat(np.where(near, place, len(away)), first), pairs)]
    corner = np.where(spot > rival, high, low)
    return ((spot - corner) ** 2).sum(axis=0) <= ((rival - corner) ** 2).sum(axis=0)


def assign(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, entry``: runs of ``parts.points`` with their nearest entry; equal distances go to the
    entry that was listed first. The runs hold every part once. ``entries`` has leaves of one entry."""
    at, of, n = len(parts.levels) - 1, len(entries.levels) - 1, parts.points.shape[1]
    part, entry, runs = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), []
    while True:
        # The pairs of a node stand together.
        first = np.flatnonzero(_starts(part))
        pairs = np.diff(first, append=len(part))
        box, group = ([x[:, i] for x in tree.levels[k]] for tree, k, i in ((parts, at, part), (entries, of, entry)))
        open_ = _not_beaten(box, group[0], first, pairs) if of == 0 else _in_reach(box, group, first, pairs)
        part, entry = part[open_], entry[open_]
        if of:
            entry, parent = entries.children(of, entry)
            part, of = part[parent], of - 1
        else:
            new = _starts(part)
            alone = new & np.append(new[1:], True)
            start = part[alone] * parts.leaf * FANOUT ** at
            runs.append((start, np.minimum(start + parts.leaf * FANOUT ** at, n), entries.order[entry[alone]]))
            part, entry = part[~alone], entry[~alone]
            if at == 0 or not len(part):
                break
        if at:
            part, parent = parts.children(at, part)
            entry, at = entry[parent], at - 1
            together = np.argsort(part, kind="stable")
            part, entry = part[together], entry[together]
    if len(part):
        # Open leaves: the exact distance of each part, with the entry's place in the last 8 bits.
        inside = np.minimum(part[:, None] * parts.leaf + np.arange(parts.leaf), n - 1)
        distance = sum((x[inside] - spot[entry][:, None]) ** 2 for x, spot in zip(parts.points, entries.points, strict=True))
        first = np.flatnonzero(_starts(part))
        best = np.minimum.reduceat((distance << 8) | entries.order[entry][:, None], first) & 255
        start = part[first][:, None] * parts.leaf + np.arange(parts.leaf)
        runs.append((start[start < n], start[start < n] + 1, best[start < n]))
    return tuple(np.concatenate(x) for x in zip(*runs, strict=True))


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as whole numbers."""
    rows = max(1, BLOCK // length)
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            block = batch.slice(first, rows)
            flat = block.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield block, np.floor(flat * 256).astype(np.int64).reshape(-1, length)


def _learnt(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one of Lloyd's rounds: each entry becomes the mean, rounded down, of the parts
    nearest to it, and stays where it has none."""
    positions, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book, 1) for book in books]
        total = np.zeros((positions, entries, width + 1), dtype=np.int64)
        for _, numbers in _blocks(batches, positions * width):
            for p in range(positions):
                parts = Tree(numbers[:, p * width:(p + 1) * width])
                start, end, entry = assign(parts, trees[p])
                sums = np.zeros((len(numbers) + 1, width + 1), dtype=np.int64)
                np.cumsum(parts.points.T, axis=0, out=sums[1:, :-1])
                sums[:, -1] = np.arange(len(sums))
                np.add.at(total[p], entry, sums[end] - sums[start])
        p, e = np.nonzero(total[:, :, -1])
        if len(p):
            sums = pa.array(list(total[p, e]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), sums], names=["position", "entry", "sums"])

    books = books.copy()
    # One row for each entry and component comes back, however many vectors there are.
    sums = (vectors.select("vector").mapInArrow(summed, "position bigint, entry bigint, sums array<bigint>")
            .select("position", "entry", F.posexplode("sums").alias("place", "value"))
            .groupBy("position", "entry", "place").agg(F.sum("value").alias("value")))
    found = {(r.position, r.entry, r.place): r.value for r in sums.collect()}
    for (p, e, place), value in found.items():
        if place < width:
            books[p, e, place] = value // found[p, e, width]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the rows of ``vectors`` (``vec_id, embedding, label``).

    Components count in steps of 1/256, rounded down. A vector is cut into ``parts`` equal parts. Each
    position has its own codebook of up to 256 ``entries``, which starts as the parts of the smallest ids.
    ``code`` has two hex digits for each part, ``error`` is the squared distance of the vector from its
    entries, and ``label_error`` its sum over all rows with that label (null is a label).
    ``codebooks_sha256`` names the codebooks.

    Rows whose vector is null or holds a null or non-finite component are left out. Where lengths differ,
    the smallest id whose length can be cut into equal parts sets the length. Vectors of other lengths, and those with a
    component of 4,096 or more in size, keep their row but have no code and no error. Rows that
    repeat an id are separate vectors; one without an id gets a code but starts no entry. If no row can
    start one, no row has a code. An empty table gives an empty result; other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
            .where(F.col("vector").isNotNull() & ~odd))
    small = ~F.exists("vector", lambda x: F.abs(x) >= LARGEST)
    able = rows.where(F.col("vec_id").isNotNull() & small & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = able.orderBy("vec_id", "vector").select(F.size("vector").alias("n")).first()
    length = first.n if first else parts
    usable = small & (F.size("vector") == length)
    seeds = able.where(usable).orderBy("vec_id", "vector").limit(entries).select("vector").collect() if first else []
    books = np.floor(np.array([s.vector for s in seeds]).reshape(-1, parts, length // parts) * 256).astype(np.int64).transpose(1, 0, 2)
    for _ in range(rounds if seeds else 0):
        books = _learnt(rows.where(usable), books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    width = length // parts

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book, 1) for book in books]
        for block, numbers in _blocks(batches, length):
            codes, error = np.empty((len(numbers), parts), dtype=np.uint8), np.zeros(len(numbers), dtype=np.int64)
            for p in range(parts):
                own = numbers[:, p * width:(p + 1) * width]
                tree = Tree(own)
                start, end, entry = assign(tree, trees[p])
                run = np.argsort(start)
                codes[tree.order, p] = np.repeat(entry[run], (end - start)[run])
                error += ((own - books[p][codes[:, p]]) ** 2).sum(axis=1)
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]),
                 pa.array(error)], names=["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {label}, code string, error bigint"
    uncoded = rows.where(~usable) if seeds else rows
    done = uncoded.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    if seeds:
        done = rows.where(usable).select("vec_id", "label", "vector").mapInArrow(coded, schema).unionByName(done)
    done = checkpoint(done, "codes").withColumn("of", F.struct("label"))
    sums = done.groupBy("of").agg(F.sum("error").alias("label_error"))
    return splittable_join(done, sums, "of", "left").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
