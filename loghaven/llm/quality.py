"""Document quality by a regularised quadratic discriminant.

Each text gives a few statistics, transformed so that they spread roughly evenly. Each class has its
own mean and covariance; covariances are shrunk towards the one of all classes together and
towards a multiple of the identity, since the rare class has few examples. A document's score is
the probability of class 1 from the difference of the two log densities. Those are Mahalanobis
distances, solved with the Cholesky factors that the model keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import Words, blocks
from loghaven.operators.graph import checkpoint

STATISTICS = ("words", "word_length", "short_words", "distinct_words", "distinct_triples",
              "capitals", "digits", "marks", "symbols", "lines")
#: Words at which a text's statistics count half; shorter texts are taken for more ordinary than
#: the few words in them look.
CAUTION = 30
#: Kinds of bytes: A-Z, digits, common punctuation, other visible ASCII, line ends.
_KINDS = np.zeros(256, dtype=np.int8)
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 4
_KINDS[list(b".,;:'\"()-!?")] = 3
_KINDS[48:58], _KINDS[65:91], _KINDS[10] = 2, 1, 5


def statistics(column) -> np.ndarray:
    """One row of transformed statistics per text; a text without words has zeros but for its length."""
    words = Words(column)
    count, edges = words.counts(), words.offsets
    some = np.maximum(count, 1)
    length = np.append(0, np.cumsum(words.end - words.start))
    short = np.append(0, np.cumsum(words.end - words.start <= 3))
    kinds = _KINDS[words.data]
    visible = np.maximum(np.diff(length[words.first]), 1)
    share = lambda kind: np.diff(np.append(0, np.cumsum(kinds == kind))[edges])
    root = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / whole, 0, 1)))
    distinct = [np.diff(words.shingle_sets(n)[1]) for n in (1, 3)]
    return np.column_stack([
        np.log1p(count), np.log1p(np.diff(length[words.first]) / some), root(np.diff(short[words.first]), some),
        root(distinct[0], some), root(distinct[1], np.maximum(count - 2, 1)),
        *(root(share(kind), visible) for kind in (1, 2, 3, 4)), np.log1p(share(5) * 100 / some)])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal distributions over standardised statistics. ``factors`` are the inverses of the Cholesky
    factors of the covariances, ``offsets`` the log priors less half the log determinants."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
            shrink: float = 0.3, ridge: float = 0.05) -> QuadraticDiscriminant:
        """From each class's number of rows, sums and sums of products. Covariances are
        ``(1 - shrink)`` parts their own and ``shrink`` parts common, then ``ridge`` parts identity."""
        total = counts.sum()
        centre = sums.sum(axis=0) / total
        scale = np.sqrt(np.maximum(np.diag(products.sum(axis=0)) / total - centre ** 2, 1e-9))
        means = (sums / counts[:, None] - centre) / scale
        own = np.stack([(p / n - np.outer(s / n, s / n)) / np.outer(scale, scale)
                        for n, s, p in zip(counts, sums, products, strict=True)])
        common = np.tensordot(counts / total, own, axes=1)
        factors, offsets = [], []
        for n, covariance in zip(counts, own, strict=True):
            shrunk = (1 - shrink) * covariance + shrink * common
            shrunk = (1 - ridge) * shrunk + ridge * np.eye(len(centre)) * max(np.trace(shrunk) / len(centre), 1e-6)
            factor = np.linalg.cholesky(shrunk)
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log(n / total) - np.log(np.diag(factor)).sum())
        return cls(centre, scale, means, np.stack(factors), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        words = np.expm1(rows[:, :1])
        rows = (rows - self.centre) / self.scale * words / (words + CAUTION)
        density = [o - (((rows - m) @ f.T) ** 2).sum(axis=1) / 2
                   for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed statistics of each row's whole text (null: empty)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = statistics(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, rows.T.copy())], names=["doc_id", *STATISTICS])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measured, "doc_id bigint, " + ", ".join(f"{s} double" for s in STATISTICS))


def fit_discriminant(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """The model of ``labels`` (``doc_id, label``; other labels than 0 and 1 are left out), or None
    when a class has no document. All labelled rows count, as sums that Spark adds up."""
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    rows = (measured.join(labels, "doc_id").where("label in (0, 1)").groupBy("label")
            .agg(F.count("*").alias("n"), *(F.sum(a).alias(a) for a in STATISTICS),
                 *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).orderBy("label").collect())
    if len(rows) < 2:
        return None
    products = np.array([[[r[f"{a}*{b}"] if (a, b) in pairs else r[f"{b}*{a}"] for b in STATISTICS] for a in STATISTICS] for r in rows])
    return QuadraticDiscriminant.fit(np.array([r["n"] for r in rows], float), np.array([[r[s] for s in STATISTICS] for r in rows]), products)


def in_held_out_fold(doc_id, folds: int = 5):
    """Whether an id belongs to the part of the labels that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``documents``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The model learns from labelled documents outside the
    held-out fold and reads nothing but texts. ``predicted`` is 1 from ``threshold`` on. A null text counts
    as empty and is scored like any other. Without documents of both classes to learn from, every score
    is 0.5. An empty table gives an empty result; other columns are not read.
    """
    measured = checkpoint(document_statistics(documents), "statistics")
    known = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("label"))
             .where(~in_held_out_fold("doc_id")))
    model = fit_discriminant(measured, known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(s).to_numpy() for s in STATISTICS])
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return (measured.mapInArrow(scored, "doc_id bigint, score double")
            .select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
