"""Exact duplicates by composable polynomial fingerprints.

A fingerprint is the text's UTF-8 bytes read as the coefficients of a polynomial, taken at
fixed points modulo two primes. Those of neighbouring chunks combine: the fingerprint of
``a + b`` is that of ``a`` shifted by the length of ``b`` plus that of ``b``. So a huge text is
cut into pieces which different tasks hash, and any cut gives the same fingerprint.

Equal fingerprints only make candidates. Each is then compared, piece by piece, with the
row of its group that would stay; the pieces of a text stream through the join and are never
put together again. Texts that turn out to differ go on to another round among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import blocks, utf8
from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

#: Two primes below 2**31 and a point for each.
PRIMES = (2147483647, 2147483629)
POINTS = (1103515245, 1664525253)
#: Bytes whose products with 31-bit powers still sum exactly in a double (8 + 31 + 14 bits).
CHUNK = 1 << 14
#: Characters of a piece. Longer texts are hashed and compared in several pieces.
PIECE = 1 << 20
#: Members of a group that are compared with one copy of the row that stays.
PART = 4096


def _powers(primes: tuple[int, ...]) -> np.ndarray:
    """Powers CHUNK - 1 down to 0 of each point, one column per prime."""
    table = np.empty((CHUNK, len(primes)))
    for k, (prime, point) in enumerate(zip(primes, POINTS, strict=False)):
        value = 1
        for i in range(CHUNK - 1, -1, -1):
            table[i, k] = value
            value = value * point % prime
    return table


def combine(left: tuple[int, int], right: tuple[int, int], prime: int, point: int) -> tuple[int, int]:
    """``(fingerprint, length)`` of two neighbouring byte strings joined."""
    return (left[0] * pow(point, right[1], prime) + right[0]) % prime, left[1] + right[1]


def fingerprint(data: np.ndarray, powers: np.ndarray, primes: tuple[int, ...] = PRIMES) -> list[int]:
    """The value of a byte string for each prime, combined from its chunks."""
    head = len(data) % CHUNK
    first = data[:head].astype(np.float64) @ powers[CHUNK - head:]
    rest = data[head:].reshape(-1, CHUNK)
    out = []
    tail = rest.astype(np.float64) @ powers if len(rest) else np.zeros((0, len(primes)))
    for k, (prime, point) in enumerate(zip(primes, POINTS, strict=False)):
        value = (int(first[k]) % prime, head)
        for chunk in tail[:, k]:
            value = combine(value, (int(chunk) % prime, CHUNK), prime, point)
        out.append(value[0])
    return out


def _pieces(text: Column) -> Column:
    """The text cut into pieces of ``PIECE`` characters, as an array; one piece if empty."""
    count = F.ceil(F.length(text) / PIECE).cast("int")
    return F.when(count <= 1, F.array(text)).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda i: F.substring(text, i * PIECE + 1, F.lit(PIECE))))


def fingerprints(rows: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """``doc_id, tag, sha, n_bytes, print_0, print_1`` per row of ``(doc_id, tag, sha, text)``:
    the length and the fingerprints of each text, combined from those of its pieces."""
    prints = [f"print_{k}" for k in range(len(primes))]
    names = ["doc_id", "tag", "sha", "pieces", "piece", "n_bytes", *prints]
    schema = "doc_id bigint, tag bigint, sha string, pieces int, piece int, n_bytes bigint, " + ", ".join(f"{p} bigint" for p in prints)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(primes)
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            found = np.array([fingerprint(data[a:b], powers, primes)
                              for a, b in zip(offsets[:-1], offsets[1:], strict=True)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in names[:5]), pa.array(np.diff(offsets)), *map(pa.array, found.T)], names=names)

    def joined(pieces: pd.DataFrame) -> pd.DataFrame:
        copies = int((pieces["piece"] == 0).sum())
        ordered = pieces.drop_duplicates("piece").sort_values("piece")
        out = ordered.iloc[[0] * copies].copy()
        for prime, point, name in zip(primes, POINTS, prints, strict=False):
            value = (0, 0)
            for part in zip(ordered[name], ordered["n_bytes"], strict=True):
                value = combine(value, (int(part[0]), int(part[1])), prime, point)
            out[name] = value[0]
        out["n_bytes"] = int(ordered["n_bytes"].sum())
        return out

    cut = rows.select("doc_id", "tag", "sha", _pieces(F.col("text")).alias("texts")).select(
        "doc_id", "tag", "sha", F.size("texts").alias("pieces"), F.posexplode("texts").alias("piece", "text"))
    parts = checkpoint(cut.mapInArrow(hashed, schema), "fingerprints")
    return (parts.where("pieces = 1")
            .unionByName(parts.where("pieces > 1").groupBy("doc_id", "tag").applyInPandas(joined, schema))
            .drop("pieces", "piece"))


def _different(shared: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``doc_id, tag`` of the members of ``shared`` whose text is not that of the row that stays.

    Piece ``i`` of each member meets piece ``i`` of the row that stays. That row is repeated for
    every ``PART`` members, so a large group is compared in many tasks.
    """
    parts = F.ceil(F.col("n") / PART)
    stays = (shared.where("doc_id <=> keep_id and tag = keep_tag").dropDuplicates(keys)
             .withColumns({"part": F.explode(F.sequence(F.lit(1).cast("bigint"), parts)), "own": F.lit(True)}))
    members = (shared.where("not (doc_id <=> keep_id and tag = keep_tag)").dropDuplicates(["doc_id", "tag", *keys])
               .withColumns({"part": F.pmod(F.xxhash64("doc_id"), parts) + 1, "own": F.lit(False)}))
    wanted = stays.unionByName(members).select("doc_id", "tag", *keys, "part", "own")
    texts = rows.select("doc_id", "tag", "text").join(
        wanted.withColumnRenamed("doc_id", "id"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (rows["tag"] == wanted["tag"])).select(
        "doc_id", rows["tag"], *keys, "part", "own", F.posexplode(_pieces(F.col("text"))).alias("piece", "text"))
    texts = checkpoint(texts, "candidates")
    model = texts.where("own").select(*keys, "part", "piece", F.col("text").alias("model"))
    return (texts.where("not own").join(model, [*keys, "part", "piece"]).where("text <> model")
            .select("doc_id", "tag").distinct())


def exact_duplicates(documents: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``documents``.

    Texts are equal when identical byte for byte; a null text counts as empty. Of equal texts
    the row with the largest ``doc_id`` stays; a null id is smaller than any other, and rows
    that repeat both text and id are marked alike. Other columns are not read; an empty
    table gives an empty result. ``text_sha256`` is the text's digest in lower-case hex, a
    label for the reader: what makes texts equal is the fingerprint and the comparison.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # With the id, the tag tells rows apart that share an id.
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumns(
        {"tag": F.xxhash64("text"), "sha": F.sha2("text", 256)})
    keys = ["n_bytes", *(f"print_{k}" for k in range(len(primes)))]
    left, settled, turn = checkpoint(fingerprints(rows, primes), "prints"), None, 0
    while True:
        groups = checkpoint(left.groupBy(*keys).agg(F.count("*").alias("n"), F.max("doc_id").alias("keep_id"),
                                                    F.max_by("tag", "doc_id").alias("keep_tag"),
                                                    F.max("tag").alias("any_tag"))
                            .withColumn("keep_tag", F.coalesce("keep_tag", "any_tag")).drop("any_tag"), "groups")
        members = splittable_join(left, groups, keys)
        different = checkpoint(_different(members.where("n > 1"), rows, keys), "different")
        again = not different.isEmpty()
        if again:
            marked = members.join(different.withColumnRenamed("doc_id", "id").withColumnRenamed("tag", "other"),
                                  F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("other")), "left")
            left = checkpoint(marked.where("other is not null").select(*left.columns), "prints")
            members = marked.where("other is null")
        members = members.select("doc_id", "keep_id", "sha", *keys, "n", F.lit(turn).alias("turn"))
        settled = members if settled is None else settled.unionByName(members)
        if not again:
            break
        turn += 1
    if turn:
        sizes = settled.groupBy(*keys, "turn").agg(F.count("*").alias("size"))
        settled = splittable_join(settled, sizes, [*keys, "turn"]).withColumn("n", F.col("size"))
    return settled.select("doc_id", "keep_id", F.col("n").alias("group_size"),
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
