"""Catalog jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from loghaven import catalog
from loghaven.oracles import ORACLE_SQL

TABLES = ("log_lines", "area_points", "trade_areas", "contact_lines", "member_changes", "poi_places")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, duck, medium, name):
    df = getattr(catalog, name)(spark, medium)
    cur = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
