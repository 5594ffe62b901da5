"""Packing documents into training sequences by harmonic classes.

A sequence holds ``capacity`` tokens. Class ``k`` has pieces of up to ``capacity / k`` tokens, and
``k`` of them always fit one sequence. So each task fills the sequences of each class by
counting, without looking at other tasks, and no token is shuffled.

A class wastes what its pieces fall short of their share. Documents may be cut, so each is cut
into full sequences and a rest, and the rest into the pieces that fill their shares best,
with a charge for each cut. The few pieces left in unfinished sequences at the end of a task
are laid end to end and cut at the capacity; the very last tokens go to sequences whose length
is a power of two, which need no padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import blocks

#: Tokens of padding that one more cut has to save.
CUT_COST = 4
#: Splits a text before the merges of a byte-level BPE tokenizer.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space so long that the lookahead of ``_SPLIT`` would run out of stack on it.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{100000,}")
_ANYTHING = r"(?s).+"

_loaded: dict[int, tuple[tiktoken.Encoding, tiktoken.Encoding, re.Pattern, dict[str, int]]] = {}


def byte_bpe(model: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, re.Pattern, dict[str, int]]:
    """The encoder of a byte-level BPE tokenizer file (its JSON text), made once per worker; one that takes
    a whole text as a single word; a pattern that finds the file's added tokens, and their ids.

    Its merges must be listed in the order of their ids, as training leaves them; then an id is the
    rank of its bytes. Added tokens that also take the white space around them, or stand only
    between other characters than letters, are refused.
    """
    key = hash(model)
    if key not in _loaded:
        file = json.loads(model)
        bpe, added = file["model"], file.get("added_tokens") or []
        if any(token.get(flag) for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("the tokenizer has added tokens that depend on the text around them")
        # Such files write byte values as visible characters: the printable ones of Latin-1 as
        # themselves, the others in order from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ids = bpe["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in bpe["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's merges are not in the order of their ids")
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in ids.items() if i <= merged[-1]}
        words, single = (tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={}) for split in (_SPLIT, _ANYTHING))
        own = {token["content"]: token["id"] for token in added if token["content"]}
        # The longest of those that start at the same place counts; without any, the pattern finds nothing.
        found = re.compile("|".join(map(re.escape, sorted(own, key=len, reverse=True))) or r"(?!)")
        _loaded[key] = words, single, found, own
    return _loaded[key]


def token_ids(text: str, model: str) -> np.ndarray:
    """The ids of a whole text. An added token has its own id and parts the text. A long gap is a word of
    its own, but for its last character when text follows: that belongs to the next word."""
    words, single, added, ids = byte_bpe(model)
    parts, at = [], 0

    def encode(text: str) -> None:
        at = 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            parts.extend([words.encode_to_numpy(text[at:gap.start()]), single.encode_to_numpy(text[gap.start():end])])
            at = end
        parts.append(words.encode_to_numpy(text[at:]))

    for token in added.finditer(text):
        encode(text[at:token.start()])
        parts.append(np.array([ids[token[0]]], dtype=np.uint32))
        at = token.end()
    encode(text[at:])
    return np.concatenate(parts)


def harmonic_cuts(capacity: int) -> list[list[int]]:
    """For each length below ``capacity``, the lengths to cut it into: those with the least padding in
    their classes plus ``CUT_COST`` for each cut."""
    cost, cuts = [0.0] * capacity, [[] for _ in range(capacity)]
    shares = sorted({capacity // k for k in range(2, capacity + 1)})
    for length in range(1, capacity):
        cost[length], cuts[length] = capacity // (capacity // length) - length, [length]
        for share in shares:
            if share >= length:
                break
            if cost[length - share] + CUT_COST < cost[length]:
                cost[length], cuts[length] = cost[length - share] + CUT_COST, [share, *cuts[length - share]]
    return cuts


class _Sequences:
    """The sequences that one task fills."""

    def __init__(self, capacity: int, task: int) -> None:
        self.capacity, self.next, self.open = capacity, task << 40, {}

    def _placed(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), zlib.crc32(ids), total, self.next, offset
            offset += len(ids)
        self.next += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        """Put a piece in its class; yields the pieces of a sequence that this completes."""
        share = self.capacity // len(ids)
        waiting = self.open.setdefault(share, [])
        waiting.append((doc, start, ids.copy() if share > 1 else ids, total))
        if len(waiting) == share:
            yield from self._placed(self.open.pop(share))

    def close(self) -> Iterator[tuple]:
        """Lay out what is left in unfinished sequences."""
        pieces = [p for share in sorted(self.open) for p in self.open[share]]
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            row = []
            while room:
                doc, start, ids, total = pieces.pop(0)
                row.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield from self._placed(row)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document's tokens are the ids of its whole text by the tokenizer (a null text is empty), then
    ``end_id``; ``doc_tokens`` counts them all and ``start`` those before the piece. A piece lies at
    ``offset`` of its sequence, after the pieces before it without a gap. Every token is in exactly one
    piece. A sequence holds at most ``capacity`` tokens and is padded to that unless its length
    is a power of two. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.

    ``tokenizer_file`` is read once, where the job starts. Rows may repeat, with or without an id;
    each is packed. An empty table gives an empty result; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = harmonic_cuts(capacity)
        sequences = _Sequences(capacity, TaskContext.get().partitionId())

        def table(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

        for block in blocks(batches):
            rows = []
            for doc, text in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                own = np.append(token_ids(text or "", model), np.uint32(end_id)).astype("<u4")
                start, full = 0, len(own) // capacity
                for length in [capacity] * full + cuts[len(own) % capacity]:
                    rows += sequences.add(doc, start, own[start:start + length], len(own))
                    start += length
            if rows:
                yield table(rows)
        if rows := list(sequences.close()):
            yield table(rows)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        packed, ", ".join(f"{n} bigint" for n in names))
