"""Ranked search turned round: the documents stream through an index of the queries.

There are far fewer queries (items) than documents. So the inverted index is built over the terms of the
items and broadcast, and no document is shuffled. Each task keeps a heap of the best documents
for each item, and the heaps of all tasks are merged.

The documents are read once. What the items' terms count in them is stored, since weights depend
on all documents. Items whose terms are too many for one index are searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghaven.llm.wordhash import Words, blocks
from loghaven.operators.graph import checkpoint

#: Terms of items in one broadcast index (about 30 bytes each).
INDEX_TERMS = 1 << 20
#: Scores, and steps to them, that a task holds at a time.
CELLS = 1 << 20

_ENDS_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms_of(column) -> Words:
    """The terms of a text column: runs of letters A-Z (read as a-z), digits and characters beyond ASCII."""
    return Words(column, lower=True, gap=_ENDS_TERM.__getitem__)


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times`` with terms as hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = terms_of(block.column("text"))
            owner = np.repeat(np.arange(block.num_rows), words.counts())
            yield pa.RecordBatch.from_arrays([block.column("item_id").take(pa.array(owner)), pa.array(words.hash.view(np.int64))], names=["item_id", "term"])

    texts = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    return texts.mapInArrow(split, "item_id bigint, term bigint").groupBy("item_id", "term").agg(F.count("*").alias("times"))


class _Index:
    """For each term, the items that have it and how often: ``item`` and ``times`` from ``first[term]`` on."""

    def __init__(self, rows: pa.Table) -> None:
        item, term, times = (rows.column(c).combine_chunks() for c in ("item_id", "term", "times"))
        numbers = item.dictionary_encode(null_encoding="encode")
        self.items = numbers.dictionary.to_pylist()
        order = np.argsort(term.to_numpy(), kind="stable")
        self.terms, first = np.unique(term.to_numpy()[order], return_index=True)
        self.first = np.append(first, len(order))
        self.item, self.times = numbers.indices.to_numpy()[order].astype(np.int64), times.to_numpy()[order]


def _counted(documents: DataFrame, index) -> DataFrame:
    """``doc_id, size, terms, counts`` of each document with a term: how many terms it has, and how often those of
    the index occur, which are named by their place in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        for block in blocks(batches):
            words = terms_of(block.column("text"))
            found, size = words.hash.view(np.int64), words.counts()
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[place] == found
            owner = np.repeat(np.arange(block.num_rows), size)[hit]
            pairs, counts = np.unique(owner * len(known) + place[hit], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(block.num_rows + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(size.astype(np.int64)),
                 *(pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (pairs % len(known), counts))],
                names=["doc_id", "size", "terms", "counts"]).filter(pa.array(size > 0))

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, "doc_id bigint, size bigint, terms array<int>, counts array<int>")


def _best(scores: np.ndarray, docs: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best scores of each column that reach ``least``; of equal ones the smallest ids."""
    if len(scores) > k:
        least = np.maximum(least, np.partition(scores, len(scores) - k, axis=0)[-k])
    row, item = np.nonzero(scores >= least)
    order = np.lexsort((docs[row], -scores[row, item], item))
    row, item = row[order], item[order]
    first = np.searchsorted(item, item)
    top = np.arange(len(item)) - first < k
    return row[top], item[top]


def _searched(counted: DataFrame, index, weights, documents: int, terms: int, k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, weight = index.value, weights.value
        spread, width = np.diff(entries.first), len(entries.items)
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(width)]
        least = np.ones(width, dtype=np.int64)
        for batch in batches:
            docs, size = (batch.column(c).to_numpy() for c in ("doc_id", "size"))
            flat, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            edges = np.append(0, np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(), dtype=np.int64))
            steps = np.append(0, np.cumsum(spread[flat]))[edges]
            a = 0
            while a < len(docs):
                b = int(np.searchsorted(steps, steps[a] + CELLS, side="right")) - 1
                b = min(max(b, a + 1), a + max(1, CELLS // width), len(docs))
                term, tf = flat[edges[a]:edges[b]], times[edges[a]:edges[b]]
                row = np.repeat(np.arange(b - a), np.diff(edges[a:b + 1]))
                length = 25 + 75 * size[a:b][row] * documents // terms
                worth = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                # Each term of a document gives its worth to all items that have the term.
                each = np.repeat(np.arange(len(term)), spread[term])
                entry = np.arange(len(each)) - np.repeat(np.cumsum(spread[term]) - spread[term], spread[term]) + entries.first[term][each]
                scores = np.zeros((b - a) * width, dtype=np.int64)
                np.add.at(scores, row[each] * width + entries.item[entry], worth[each] * entries.times[entry])
                scores = scores.reshape(-1, width)
                for r, item in zip(*(x.tolist() for x in _best(scores, docs[a:b], least, k)), strict=True):
                    heap, found = heaps[item], (int(scores[r, item]), -int(docs[a + r]))
                    if len(heap) < k:
                        heapq.heappush(heap, found)
                    else:
                        heapq.heappushpop(heap, found)
                    if len(heap) == k:
                        least[item] = heap[0][0]
                a = b
        rows = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["item", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (``doc_id, text``) with the highest scores above 0 for
    each item (``item_id, text``), best first; equal scores rank by ``doc_id``.

    The score is BM25 in whole numbers. A term that ``df`` of ``N`` documents have weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. It counts once for each time it is in the item, times
    ``10**9 tf div (1000 tf + 8 m)`` for ``tf`` occurrences in the document. Here ``m`` is 25 plus 75 times the
    document's length over the mean length, rounded down. Documents without terms are not counted.

    A null or empty text has no terms. Texts that share an ``item_id``, which may be null, are one item;
    rows that repeat id and text count once. Documents that repeat an id rank separately. One without an id
    counts in the statistics but cannot be listed. An empty table on either side gives an empty result;
    other columns are not read.
    """
    spark = documents.sparkSession
    wanted = checkpoint(_item_terms(items), "item-terms")
    parts = math.ceil(wanted.count() / INDEX_TERMS)
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in range(parts):
        index = _Index(wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow())
        if not index.items:
            continue
        shared = spark.sparkContext.broadcast(index)
        counted = checkpoint(_counted(documents, shared), "term-counts")
        total = counted.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
        # One row for each term of the index, however many documents there are.
        having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(index.terms), dtype=np.int64)
        for term, df in zip(having.column("term").to_pylist(), having.column("count").to_pylist(), strict=True):
            weights[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1)))
        found = _searched(counted, shared, spark.sparkContext.broadcast(weights), total.documents, total.terms or 1, k)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(index.items)), pa.int64()), "item_id": pa.array(index.items, pa.int64())}))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        result = result.unionByName(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
