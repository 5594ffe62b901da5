"""Packing whole documents into few training sequences by the sum of squares.

Open sequences are counted by the room they have left. A document goes where the squares of those counts
add up to the least, which keeps sequences of every room at hand for the documents to come. Longer
documents go first and a new sequence is opened only when no open one has room, so nearly all are filled.

Only lengths matter for that. So the documents are cut and encoded first, without a shuffle, and a
small table of their pieces is packed in few tasks, each for itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.packing import token_ids
from loghaven.llm.wordhash import blocks
from loghaven.operators.graph import checkpoint

#: Pieces that are packed together, which bounds the memory of a task.
TOGETHER = 1 << 20


def least_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; no bin holds more than ``capacity``."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    count = np.zeros(capacity + 1, dtype=np.int64)  # open bins by the room they have left
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        rooms = count[length:capacity]
        found = np.flatnonzero(rooms)
        if len(found):
            # Change of the sum: one bin fewer has the old room and one more the new, unless that is none.
            change = np.where(found > 0, 2 * count[found] + 2, 1) - 2 * rooms[found]
            left = int(found[change.argmin()])
            number = open_[left + length].pop()
            count[left + length] -= 1
        else:
            left, number, made = capacity - length, made, made + 1
        bins[i], offsets[i] = number, capacity - left - length
        if left:
            open_[left].append(number)
            count[left] += 1
    return bins, offsets


def encoded_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents of over ``capacity`` tokens are cut so that only
    the first piece is shorter than that."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for doc, text in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.append(token_ids(text or "", model), np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, ", ".join(f"{n} bigint" for n in names))


def pack_whole_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document's tokens are the ids of its whole text by the tokenizer (a null text is empty), then
    ``end_id``. Those of up to ``capacity`` tokens stay whole. Longer ones are cut into pieces of that
    length, of which the first may be shorter. ``start`` counts the document's tokens before the piece, and
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers. Pieces lie in their
    sequence from offset 0 on without gaps.

    Rows may repeat, with or without an id; each is packed. An empty table gives an empty result; other
    columns are not read.
    """
    pieces = checkpoint(encoded_pieces(documents, tokenizer_file, capacity, end_id), "pieces")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def placed() -> pa.RecordBatch:
            nonlocal following
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            bins, offsets = least_squares_bins(table.column("length").to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(bins + following)).append_column("offset", pa.array(offsets))
            following += int(bins.max()) + 1
            return table.to_batches()[0]

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= TOGETHER:
                yield placed()
        if waiting:
            yield placed()

    return (pieces.mapInArrow(packed, ", ".join(f"{n} bigint" for n in [*pieces.columns, "sequence_id", "offset"]))
            .withColumn("piece", F.col("piece").cast("int")))
