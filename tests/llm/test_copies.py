"""Exact copies, near copies and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loghaven.llm import exact_text, near_text
from loghaven.llm.near_vectors import near_duplicate_vectors
from loghaven.llm.substrings import remove_repeated_passages
from loghaven.llm.wordhash import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "One  TWO"), (905, "é x 😀 y z"), (None, "one two"), (None, None)]


def _edited(text: str, edits: int, seed: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(prose):
    """Single texts, copies, near copies of two texts at many distances, and a passage in many texts."""
    rows = [(i, prose(40 + 7 * i, i)) for i in range(40)]
    rows += [(100 + i, rows[i % 3][1]) for i in range(12)]
    rows += [(200 + i, _edited(prose(300, 77 + i % 2), i // 4, i)) for i in range(80)]
    rows += [(300 + i, prose(30, 500 + i) + "\n" + prose(60, 999) + "\n" + prose(i, 600 + i)) for i in range(30)]
    random.Random(1).shuffle(rows)
    return rows + ODD


def test_word_sequences_have_equal_hashes_wherever_they_stand():
    words = Words(pa.array(["a b c", None, "x a b c", "ab c"]))
    found = words.spans(np.array([0, 4, 7]), np.array([3, 7, 9]))
    assert list(words.counts()) == [3, 0, 4, 2] and found[0] == found[1] != found[2]


def test_exact_duplicates(spark, documents, corpus):
    groups = {}
    for i, text in corpus:
        groups.setdefault(text or "", []).append(i)
    want = sorted((str(i), max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    # With a prime this small, different texts of one length share fingerprints all the time.
    for primes in (exact_text.PRIMES, (3,)):
        found = exact_text.exact_duplicates(documents(corpus), primes).collect()
        assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in found) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_fingerprints_combine(documents, monkeypatch):
    data, powers = np.frombuffer(random.Random(3).randbytes(50_000), np.uint8), exact_text._powers(exact_text.PRIMES)
    whole = exact_text.fingerprint(data, powers)
    for cut in (0, 1, 16_384, 49_999):
        parts = [exact_text.fingerprint(x, powers) for x in (data[:cut], data[cut:])]
        assert [exact_text.combine((a, cut), (b, len(data) - cut), p, x)[0]
                for a, b, p, x in zip(*parts, exact_text.PRIMES, exact_text.POINTS, strict=True)] == whole
    long = "é" * (exact_text.PIECE + 5)  # two pieces
    found = exact_text.exact_duplicates(documents([(1, long), (2, long), (3, long[:-1] + "e")])).collect()
    assert sorted((r.doc_id, r.keep_id) for r in found) == [(1, 2), (2, 2), (3, 3)]


def _shingles(text) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _near_groups(texts) -> set:
    """``doc_id, n_shingles, component_id, kept`` by comparing every pair of documents."""
    rows = [(i, _shingles(t)) for i, t in texts if i is not None]
    component = {i: i for i, _ in rows}
    links = [(a, b) for a, x in rows for b, y in rows if a < b and x and 100 * len(x & y) >= 75 * len(x | y)]
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {(i, len(s), component[i], component[i] == i) for i, s in rows}


@pytest.mark.parametrize("limits", [{"BLOCK": 3}, {"BLOCK_SHINGLES": 400}])
def test_near_duplicates_that_differ_from_the_first_of_their_bucket(documents, prose, monkeypatch, limits):
    # All texts are versions of one, too far from it and each other to be near copies, but for a group
    # with one changed word each and, with the largest ids, six pairs that differ in one word.
    base, pick, fresh = prose(120, 1).split(), random.Random(6), iter(prose(900, 2).split())

    def version(words, changes):
        return [next(fresh) if k in changes else w for k, w in enumerate(words)]

    alone = [version(base, pick.sample(range(4, 116, 6), 3)) for _ in range(60)]
    group = [version(base, [pick.randrange(120)]) for _ in range(12)]
    pairs = [version(base, pick.sample(range(4, 116, 6), 3)) for _ in range(6)]
    first = alone + group
    pick.shuffle(first)
    rows = [(i, " ".join(words)) for i, words in enumerate(first + pairs + [version(x, [60]) for x in pairs])]
    across, found = near_text._links_across, []
    monkeypatch.setattr(near_text, "_links_across", lambda *a: found.append(across(*a)) or found[-1])
    for name, value in limits.items():
        monkeypatch.setattr(near_text, name, value)
    assert {tuple(r) for r in near_text.near_duplicates(documents(rows)).collect()} == _near_groups(rows)
    assert not found[0].isEmpty()


def test_near_duplicates(spark, documents, corpus):
    found = near_text.near_duplicates(documents(corpus)).collect()
    assert {tuple(r) for r in found if r.doc_id is not None} == _near_groups(corpus)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_sketches_estimate_similarity():
    random_sets = np.random.default_rng(5)
    for similarity in (0.2, 0.5, 0.75, 0.95):
        values = random_sets.integers(0, 2 ** 63, 1000 * 40, dtype=np.uint64).reshape(40, 1000)
        common = round(2 * similarity / (1 + similarity) * 600)
        pairs = [np.concatenate([v[:600], v[600 - common:1200 - common]]) for v in values]
        regs = near_text.registers(np.concatenate(pairs), np.arange(81) * 600)
        size = np.full(40, 600)
        assert abs(near_text.estimate(regs[::2], regs[1::2], size, size).mean() - similarity) < 0.03


def test_repeated_passages(spark, documents, corpus):
    seen, want = {}, {}
    rows = [(i, WORD.findall(t or "")) for i, t in corpus]
    for i, words in sorted((r for r in rows if r[0] is not None)):
        for k in range(len(words) - 49):
            seen.setdefault(tuple(words[k:k + 50]), i)
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 49):
            if i is not None and seen[tuple(words[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        want.setdefault(str(i), []).append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = {}
    for r in remove_repeated_passages(documents(corpus)).collect():
        found.setdefault(str(r.doc_id), []).append((r.n_words, r.n_removed, r.text))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert sum(r[1] for v in want.values() for r in v) > 2000


def test_near_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(2)
    base = random_vectors.normal(size=(4, 64))
    vectors = [(i, (base[i % 4] + random_vectors.normal(size=64) * 0.1 * (i % 3)).tolist(), i % 2) for i in range(300)]
    vectors += [(300 + i, vectors[0][1], 0) for i in range(20)] + [(320, [x * 3 for x in vectors[0][1]], 0)]
    odd = [(400, None, 0), (401, [0.0] * 64, 0), (402, [1.0, None], 0), (403, [float("nan")] * 64, 0), (404, vectors[0][1], None), (405, [], 0), (None, vectors[0][1], 0), (406, [1.0, 2.0], 0)]
    unit = np.array([v[1] for v in vectors], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([v[2] for v in vectors])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(close, component, 10 ** 9).min(axis=1))
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert {i: found[i] for i in range(321)} == {i: (int(close[i].sum()), int(component[i]), component[i] == i) for i in range(321)}
    assert all(found[i] == (0, i, True) for i in range(400, 407)) and found[None] == (0, None, True)


@pytest.mark.parametrize("job", [exact_text.exact_duplicates, near_text.near_duplicates, remove_repeated_passages])
def test_no_documents(documents, job):
    assert job(documents([(1, "x")]).limit(0)).count() == 0


def test_bins_rule_out_only_texts_that_differ_much(prose):
    base = [prose(400, 7 + i) for i in range(40)]
    near, half = [_edited(t, 9, i) for i, t in enumerate(base)], [f"{t} {prose(400, 99 + i)}" for i, t in enumerate(base)]
    sets = [Words(pa.array(t), lower=True).shingle_sets(5) for t in (base, near, half)]
    own, close, far = (near_text.smallest_in_bins(*s) for s in sets)
    assert near_text.bins_allow(own, close, 0.75).all() and not near_text.bins_allow(own, far, 0.75).any()
    assert near_text.bins_allow(own, own, 1.0).all()


def test_documents_with_a_shared_frame(spark, documents, prose, monkeypatch):
    """Half of each text is a page frame; some are near copies all the same."""
    monkeypatch.setattr(near_text, "BLOCK", 32)
    rows = [(i, f"{prose(200, 1)} {prose(110, 10 + i)}") for i in range(150)]
    rows += [(500 + i, _edited(rows[i][1], 5, i)) for i in range(0, 150, 7)]
    found = near_text.near_duplicates(documents(rows)).collect()
    assert {tuple(r) for r in found} == _near_groups(rows)
