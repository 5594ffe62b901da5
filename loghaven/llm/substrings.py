"""Repeated passages across documents, by seed and extend.

Any ``window`` consecutive words contain a run of ``ANCHOR_WORDS`` words with the smallest hash:
their anchor, chosen by content alone (winnowing), so equal windows have equal anchors wherever
they stand. Neighbouring windows with the same anchor form one span, the furthest that the seed can
be extended both ways without another anchor taking over.

Documents meet on shared anchors. Equal spans are settled at once: every occurrence but those
in the smallest document is a repeat. What is left are spans with a common anchor that differ
somewhere, at the ends of a repeat or around an edit; one document for each distinct span has its
windows compared one by one, which finds how far the match reaches. Both steps take
minima over groups, so a passage shared by very many documents never forms pairs. Overlapping
windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import Words, blocks
from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

ANCHOR_WORDS = 16


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on (shorter at the end)."""
    out, have = hashes.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:len(out) - step] = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def _spans(documents: DataFrame, window: int) -> DataFrame:
    """``anchor, content, doc_id, tag, first, n`` for each span: ``n`` windows from word ``first`` on
    with one anchor, and the hash of all their words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"))
            whole = words.sequences(window)[1]
            at = np.flatnonzero(whole)  # words at which a window starts
            if not len(at):
                continue
            anchor = _anchors(words.sequences(ANCHOR_WORDS)[0], window - ANCHOR_WORDS + 1)[at]
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
            opens[np.searchsorted(at, words.first[:-1][words.counts() >= window])] = True
            first = np.flatnonzero(opens)
            n = np.diff(np.append(first, len(at)))
            start = at[first]
            row = np.searchsorted(words.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)),
                 pa.array(words.spans(start, start + n + window - 1).view(np.int64)),
                 block.column("doc_id").take(pa.array(row)), block.column("tag").take(pa.array(row)),
                 pa.array((start - words.first[row]).astype(np.int32)), pa.array(n.astype(np.int32))],
                names=["anchor", "content", "doc_id", "tag", "first", "n"])

    return documents.where("doc_id is not null").mapInArrow(
        found, "anchor bigint, content bigint, doc_id bigint, tag int, first int, n int")


def _windows(documents: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """``anchor, content, doc_id, tag, first``: each window of ``spans`` with the hash of its words."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, wanted = Words(block.column("text")), block.column("spans")
            row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            anchor, first, n = (c.to_numpy() for c in wanted.flatten().flatten())
            span = np.repeat(np.arange(len(n)), n)
            first = first[span] + np.arange(len(span)) - np.repeat(np.cumsum(n) - n, n)
            start = words.first[row[span]] + first
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[span]), pa.array(words.spans(start, start + window).view(np.int64)),
                 block.column("doc_id").take(pa.array(row[span])), block.column("tag").take(pa.array(row[span])),
                 pa.array(first.astype(np.int32))], names=["anchor", "content", "doc_id", "tag", "first"])

    wanted = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("anchor", "first", "n")).alias("spans"))
    return documents.join(wanted, ["doc_id", "tag"]).select("doc_id", "tag", "text", "spans").mapInArrow(
        listed, "anchor bigint, content bigint, doc_id bigint, tag int, first int")


def repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, tag, first, n``: in the document, each of the ``n`` windows of ``window`` words from word
    ``first`` on also occurs in a document with a smaller id.

    ``documents`` has ``doc_id, tag, text``; ``tag`` tells apart rows that share an id.
    """
    spans = checkpoint(_spans(documents, window), "spans")
    shared = checkpoint(spans.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
        (F.min("content") != F.max("content")).alias("differ")).where("least < most").select("anchor", "differ"), "anchors")
    met = checkpoint(spans.join(shared, "anchor"), "met")
    met = splittable_join(met, met.groupBy("anchor", "content").agg(F.min("doc_id").alias("least")), ["anchor", "content"])
    same = met.where("doc_id > least").select("doc_id", "tag", "first", "n")
    single = checkpoint(_windows(documents, met.where("doc_id = least and differ"), window), "windows")
    repeated = (single.groupBy("anchor", "content").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                .where("least < most").drop("most"))
    reach = (splittable_join(single, repeated, ["anchor", "content"]).where("doc_id > least")
             .select("doc_id", "tag", "first", F.lit(1).alias("n")))
    return same.unionByName(reach)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each row of ``documents``: the text without every word
    that is covered by ``window`` consecutive words found in a document with a smaller ``doc_id``.

    Words are maximal runs other than space and the controls tab to carriage return, compared
    unchanged; the words left are joined by one space. Windows are judged on the texts as
    given, not on what is left of them. A null or empty text has no words, a text shorter than the
    window loses none. A row whose ``doc_id`` is null is neither smaller nor larger than another and
    stays whole; rows that share an id keep what they share. Other columns are not read; an
    empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash(text).alias("tag"), text.alias("text"))
    covers = (repeated_passages(rows, window).groupBy("doc_id", "tag")
              .agg(F.collect_list(F.struct("first", "n")).alias("covers")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, covers = Words(block.column("text"), hashes=False), block.column("covers")
            kept = np.ones(len(words.start), dtype=bool)
            if covers.null_count < len(covers):
                counts = np.diff(covers.offsets.to_numpy())
                first, n = (c.to_numpy() for c in covers.flatten().flatten())
                start = np.repeat(words.first[:-1], counts) + first
                depth = np.zeros(len(kept) + 1, dtype=np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + n + window - 1, -1)
                kept = np.cumsum(depth)[:-1] == 0
            texts = words.joined(kept)
            removed = np.zeros(len(kept) + 1, dtype=np.int64)
            np.cumsum(~kept, out=removed[1:])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(words.counts()), pa.array(np.diff(removed[words.first])), texts],
                names=["doc_id", "n_words", "n_removed", "text"])

    return (rows.join(covers, ["doc_id", "tag"], "left").select("doc_id", "text", "covers")
            .mapInArrow(cleaned, "doc_id bigint, n_words bigint, n_removed bigint, text string"))
