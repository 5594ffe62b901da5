"""Vector codes, whole-document packing and ranked search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loghaven.llm import search, vector_codes
from loghaven.llm.best_fit import least_squares_bins, pack_whole_documents
from loghaven.llm.search import rank_documents
from loghaven.llm.vector_codes import Tree, assign, compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string, error int"


@pytest.mark.parametrize("n,k,width", [(1, 1, 4), (17, 3, 1), (3000, 64, 4), (300, 7, 100), (500, 200, 2)])
def test_trees_find_the_nearest_entry(n, k, width):
    points = np.random.default_rng(n).integers(-60, 60, (n, width))
    entries = points[np.random.default_rng(k).integers(0, n, k)]  # with repeats, so there are ties
    tree = Tree(points)
    start, end, entry = assign(tree, Tree(entries, 1))
    run = np.argsort(start)
    assert list(start[run]) == [0, *end[run][:-1]] and end.max() == n
    found = np.empty(n, dtype=int)
    found[tree.order] = np.repeat(entry[run], (end - start)[run])
    assert (found == ((points[:, None] - entries) ** 2).sum(axis=-1).argmin(axis=1)).all()


def _codes(rows, parts=16, entries=64, rounds=2):
    """The same codes by comparing every part with every entry."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept)[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (gap(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for _, v, _ in kept:
                owned.setdefault(nearest(cut(v)[p], book), []).append(cut(v)[p])
            books[p] = [[sum(c) // len(owned[e]) for c in zip(*owned[e], strict=True)] if e in owned else book[e] for e in range(len(book))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for i, v, label in kept:
        code = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        coded.append((i, "".join(f"{c:02x}" for c in code), sum(gap(part, book[c]) for part, book, c in zip(cut(v), books, code, strict=True)), label))
    total = Counter()
    for _, _, error, label in coded:
        total[label] += error
    return sorted((i, code, error, total[label], digest) for i, code, error, label in coded)


def test_vector_codes(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(9, 32))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 9] + random_.normal(size=32) / 9], [0, 1, None][i % 3]) for i in range(0, 400)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(30)]  # copies
    rows += [(2000, [0.0] * 32, 1), (2001, [1.0] * 31 + [float("nan")], 1), (2002, [float("inf")] * 32, 1), (2003, None, None), (2004, [None] * 32, 0)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS).repartition(5)
    monkeypatch.setattr(vector_codes, "BLOCK", 32 * 40)  # several blocks in a task
    assert sorted(map(tuple, compress_vectors(table).collect())) == _codes(rows)


def test_vectors_that_get_no_code(spark):
    make = lambda rows: compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS), parts=2, entries=2)
    assert make([]).collect() == [] and make([(1, None, 3)]).collect() == []
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in make([(1, [], 1), (2, [1.0], 1), (3, [5000.0] * 4, 1)]).collect()}
    assert found == {i: (None, None, None) for i in (1, 2, 3)}
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in make(
        [(1, [1.0] * 3, 1), (2, [1.0] * 4, 1), (3, [1.0] * 2, 1), (None, [1.0] * 4, 2), (5, [-5000.0] * 4, 2), (6, [2.0] * 4, None)]).collect()}
    assert found == {1: (None, None, 0), 2: ("0000", 0, 0), 3: (None, None, 0), None: ("0000", 0, 0), 5: (None, None, 0), 6: ("0101", 0, 0)}


def test_bins_are_nearly_full():
    lengths = np.random.default_rng(2).integers(1, 1025, 4000)
    bins, offsets = least_squares_bins(lengths, 1024)
    for b in range(bins.max() + 1):
        own = sorted(zip(offsets[bins == b].tolist(), lengths[bins == b].tolist(), strict=True))
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1024
    assert bins.max() + 1 <= 1.01 * math.ceil(lengths.sum() / 1024)
    # Three bins have room for 4 and one for 3. A length of 1 leaves them with 4, 4, 4, 2 or 4, 4, 3, 3, which has the smaller squares.
    assert least_squares_bins(np.array([7, 6, 6, 6, 1]), 10)[0][4] in (1, 2, 3)


def test_whole_documents_are_packed(spark, documents, prose):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(i, prose(5 + 13 * i, i)) for i in range(60)] + [(100, None), (101, ""), (102, "é 😀\n\n"), (None, "no id"), (103, prose(9000, 5)), (104, "<|endoftext|>")]
    rows += [(200 + n, " the" * n) for n in (63, 64, 127, 128)]  # also exactly at the capacity with the end
    found = pack_whole_documents(documents(rows), file, capacity=64, end_id=2).collect()
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in rows}
    by_document, by_sequence = {}, {}
    for r in found:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_document.keys() == ids.keys()
    for i, pieces in by_document.items():
        pieces.sort(key=lambda r: r.piece)
        first = len(ids[i]) % 64 or 64
        assert [(r.piece, r.start, r.length) for r in pieces] == [(k, 0 if k == 0 else first + 64 * (k - 1), first if k == 0 else 64) for k in range(math.ceil(len(ids[i]) / 64))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[i][r.start:r.start + r.length], "<u4")) for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))] and sum(r.length for r in pieces) <= 64
    assert pack_whole_documents(documents([]), file).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(texts, items, k=10):
    counts = [(i, Counter(_terms(t))) for i, t in texts if _terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in having.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_search(spark, documents, prose, monkeypatch):
    texts = [(i, prose(10 + 5 * i, i)) for i in range(80)] + [(100 + i, prose(50, 3)) for i in range(40)]  # 40 copies tie
    texts += [(200, None), (201, " .,! "), (202, "É é NO-break space 9x"), (None, prose(60, 3)), (203, prose(30_000, 8))]
    random.Random(3).shuffle(texts)
    items = [(i, prose(12, 3 + i)) for i in range(8)] + [(20, "é é É no break"), (21, None), (22, "nowhere, never"), (None, prose(40, 3))]
    benchmark = spark.createDataFrame([(*r, 1, 2) for r in [*items, items[0]]], "item_id long, text string, rank int, doc_id int")
    want = _ranked(texts, items)
    for terms, cells in ((1 << 20, 1 << 20), (40, 64)):  # the second makes many indexes and many steps
        monkeypatch.setattr(search, "INDEX_TERMS", terms)
        monkeypatch.setattr(search, "CELLS", cells)
        found = rank_documents(documents(texts).repartition(4), benchmark)
        assert sorted(map(tuple, found.collect()), key=str) == want
    assert rank_documents(documents([]), benchmark).collect() == [] and rank_documents(documents(texts), benchmark.limit(0)).collect() == []
