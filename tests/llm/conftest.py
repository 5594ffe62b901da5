"""Texts for the corpus operators, made up from a small vocabulary."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session", autouse=True)
def _modules_on_executors(spark):
    from loghaven.sources.packaging import ship_package

    ship_package(spark)


@pytest.fixture(scope="session")
def prose():
    """A function of (number of words, seed) that gives prose."""
    vocabulary = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 8)) for i in range(4000)]
    return lambda n, seed: " ".join(random.Random(seed).choices(vocabulary, k=n))


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (id, text[, source]) rows. It has two columns more,
    named like columns of the results."""
    def make(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, source string, kept string, size int")
    return make
