"""Words and word sequences of an Arrow text column as 64-bit hashes, in NumPy.

A word is a maximal run of bytes other than space and the controls tab to carriage
return, ``[^\\x20\\x09-\\x0D]+``; those bytes never occur inside a multi-byte UTF-8
character, so the rule holds on bytes as on characters. Hashes are polynomials modulo
2**64 read off prefix sums, so the hash of any run of words costs O(1). Work goes over
segments of about a megabyte, so memory does not grow with the size of a batch, and
a very long text costs eight bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
#: Odd multipliers (from the digits of the golden ratio and of pi) of the two polynomials.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC5A308D313198A2F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser of the splitmix64 generator: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking value per byte, and the same with A-Z read as a-z.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of ``base`` and of its inverse modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have[0]) < n:
        size = max(n, SEGMENT_BYTES + 1)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        tables = []
        for b in (base, inverse):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        have = _powers[int(base)] = tuple(tables)
    return have


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of ``values[s:e]`` for each start and end."""
    power, inverse = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text in them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:][:len(column) + 1]
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]],
            offsets.astype(np.int64) - int(offsets[0]))


def blocks(batches, column: str = "text", size: int = SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices holding about ``size`` bytes of text; a longer text
    comes alone. Every row is in exactly one slice."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def is_gap(data: np.ndarray) -> np.ndarray:
    """True at the bytes that separate words."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


class Words:
    """The words of a block of texts.

    ``hash`` has one value per word, ``start`` and ``end`` its bytes, and text ``i`` owns
    the words ``first[i]`` to ``first[i + 1]``. ``gap`` tells which bytes separate words.
    """

    def __init__(self, column, lower: bool = False, hashes: bool = True, gap=is_gap) -> None:
        self.data, self.offsets = data, offsets = utf8(column)
        gap = gap(data)
        before = np.ones(len(data) + 1, dtype=bool)  # a word may start here
        before[1:] = gap
        before[offsets] = True
        after = np.ones(len(data) + 1, dtype=bool)  # a word may end before this byte
        after[:-1] = gap
        after[offsets] = True
        inside = ~gap
        self.start = np.flatnonzero(inside & before[:-1])
        self.end = np.flatnonzero(inside & after[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hash(_LOWER if lower else _EXACT) if hashes else None

    def _hash(self, table: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(out):
            j = int(np.searchsorted(self.end, self.start[i] + SEGMENT_BYTES, side="right"))
            j = max(j, i + 1)
            at = self.start[i]
            out[i:j] = _runs(table[self.data[at:self.end[j - 1]]],
                             self.start[i:j] - at, self.end[i:j] - at, _BYTE_BASE)
            i = j
        return out

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words marked in ``kept``, joined by one space."""
        start, end = self.start[kept], self.end[kept]
        first = np.zeros(len(kept) + 1, dtype=np.int64)
        np.cumsum(kept, out=first[1:])
        first = first[self.first]
        data = np.append(self.data, np.uint8(32))
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        edge[start] += 1
        edge[end] -= 1
        taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        # The byte after a word is a gap unless the text ends there.
        between = np.ones(len(end), dtype=bool)
        between[first[1:][first[1:] > first[:-1]] - 1] = False
        data[end[between]] = 32
        taken[end[between]] = True
        offsets = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(taken, out=offsets[1:])
        return pa.LargeStringArray.from_buffers(
            len(self.offsets) - 1, pa.py_buffer(offsets[self.offsets]), pa.py_buffer(data[taken])).cast(pa.string())

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether that many words of
        the same text follow (the hash is meaningless where they do not)."""
        n = len(self.hash)
        left = np.repeat(self.first[1:], self.counts()) - np.arange(n)
        out = np.zeros(n, dtype=np.uint64)
        if n >= length:
            out[:n - length + 1] = self.spans(np.arange(n - length + 1), np.arange(length, n + 1))
        return out, left >= length

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to each end; equal word sequences of equal
        length have equal hashes wherever they stand."""
        if not hasattr(self, "_sums"):
            power, self._inverse = _power_tables(_WORD_BASE, len(self.hash) + 1)
            self._sums = np.zeros(len(self.hash) + 1, dtype=np.uint64)
            np.cumsum(self.hash * power[:len(self.hash)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))

    def shingle_sets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct word sequences of ``length`` words of each text, as sorted hashes, and the
        offset of each text in them. A shorter text gives its whole sequence as one, a text
        without words none."""
        hashes, whole = self.sequences(length)
        count = self.counts()
        short = np.flatnonzero((count > 0) & (count < length))
        keep = whole.copy()
        if len(short):
            at = self.first[short]
            hashes[at] = self.spans(at, self.first[short + 1])
            keep[at] = True
        values = hashes[keep]
        bounds = np.zeros(len(keep) + 1, dtype=np.int64)
        np.cumsum(keep, out=bounds[1:])
        bounds = bounds[self.first]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            values[a:b].sort()
        distinct = np.ones(len(values), dtype=bool)
        distinct[1:] = values[1:] != values[:-1]
        distinct[bounds[:-1][bounds[:-1] < len(values)]] = True
        kept = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(distinct, out=kept[1:])
        return values[distinct], kept[bounds]
