"""Frequent page paths against plain Python, on random sessions made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

from loghaven.operators.paths import frequent_paths, session_steps

VIEWS = "guid long, sessionId string, timestamp long, page string"


def _steps(views):
    sessions = defaultdict(set)
    for guid, session, at, page in views:
        sessions[guid, session].add((at, page))
    return {k: [page for page, _ in groupby(page for _, page in sorted(v))] for k, v in sessions.items()}


def _paths(views, least):
    seen = defaultdict(set)
    for session, pages in _steps(views).items():
        for a in range(len(pages)):
            for b in range(a + 2, len(pages) + 1):
                seen[tuple(pages[a:b])].add(session)
    return sorted((p, len(s), len({g for g, _ in s})) for p, s in seen.items() if len(s) >= least)


def test_paths_against_plain_python(spark):
    rng = random.Random(5)
    views = [(rng.randrange(6), f"s{rng.randrange(5)}", rng.randrange(600), rng.choice(["a", "b", "B ", ""])) for _ in range(260)]
    views += [(7, f"t{i}", 50 * n, page) for i in range(3) for n, page in enumerate("abcabcddabc")]  # a long shared path that crosses buckets
    views += views[:40]
    df = spark.createDataFrame(views, VIEWS)
    steps = defaultdict(dict)
    for r in session_steps(df).collect():
        steps[r.guid, r.sessionId][r.step] = r.page
    assert {k: [v[i] for i in range(1, len(v) + 1)] for k, v in steps.items()} == _steps(views)
    for least in (1, 3):
        found = sorted((tuple(r.path), r.sessions, r.persons) for r in frequent_paths(df, least).collect())
        assert found == _paths(views, least)


def test_no_views_no_paths(spark):
    assert frequent_paths(spark.createDataFrame([], VIEWS)).collect() == []
