"""Connected components, guid inheritance, the daily mapping and contact records."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from loghaven.operators import graph as G
from loghaven.operators import identity as ID
from loghaven.plans import id_mapping as M
from loghaven.sources.contacts import split_records
from loghaven.sources.logs import log_days, scan_log_lines


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def _graph(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return v, e


def test_components_equal_union_find_on_random_graph(spark):
    rng = random.Random(11)
    vertices = list(range(-50, 250))
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(220)]
    # a long chain converges too
    edges += [(1000 + i, 1001 + i) for i in range(60)]
    v, e = _graph(spark, vertices, edges)
    got = dict(rows(G.connected_components(v, e), "id", "component"))
    assert got == union_find(vertices, edges)


def test_capped_components_on_a_path(spark):
    edges = [(i, i + 1) for i in range(1, 9)]
    v, e = _graph(spark, list(range(1, 10)), edges)
    got = [c for _, c in rows(G.connected_components_capped(v, e, 5), "id", "component")]
    assert got == [1, 1, 1, 1, 1, 1, 2, 3, 4]
    full = [c for _, c in rows(G.connected_components(v, e), "id", "component")]
    assert full == [1] * 9


def test_hop_distance_on_a_path(spark):
    _, e = _graph(spark, [], [(1, 2), (2, 3), (3, 4), (10, 11)])
    sources = spark.createDataFrame([(2,)], "source bigint")
    got = rows(G.hop_distance(sources, e), "source", "id", "hops")
    assert got == [(2, 1, 1), (2, 2, 0), (2, 3, 1), (2, 4, 2)]


def test_pairs_of_seven_tags(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6, 7],), ([9],), ([],)], "ids array<bigint>")
    out = df.select(F.inline(G.pairs(F.col("ids")))).collect()
    assert len(out) == 21 and all(r.src < r.dst for r in out)


def _mapping(spark, pairs):
    return spark.createDataFrame(pairs, "tag_id bigint, guid bigint")


@pytest.mark.parametrize("previous,edges,want", [
    ([(5, 5), (7, 5)], [(2, 7)], {2: 5, 5: 5, 7: 5}),
    ([(5, 5), (8, 8)], [(1, 5), (1, 8)], {1: 5, 5: 5, 8: 5}),
])
def test_inherit_guid_vectors(spark, previous, edges, want):
    prev = _mapping(spark, previous)
    v, e = _graph(spark, [], edges)
    all_edges = ID.union_history(e, ID.mapping_to_graph(prev))
    all_vertices = v.unionByName(prev.select(F.col("tag_id").alias("id")))
    got = dict(rows(ID.inherit_guid(G.connected_components(all_vertices, all_edges), prev),
                    "tag_id", "guid"))
    assert got == want


def test_group_and_expand_round_trip(spark):
    mapping = _mapping(spark, [(1, 1), (3, 1), (2, 2), (9, 1)])
    groups = ID.group_members(mapping)
    assert rows(groups, "guid", "size") == [(1, 3), (2, 1)]
    assert rows(ID.expand_members(groups)) == rows(mapping, "tag_id", "guid")


def test_incremental_mapping_equals_full_graph(spark, medium):
    lines = scan_log_lines(spark, medium)
    days = log_days(lines)
    first = M.build_id_mapping_first_day(lines.where(F.col("dt") == days[0]))
    first = G.checkpoint(first)
    today = lines.where(F.col("dt") == days[1])
    fast = M.update_id_mapping(today, first)
    literal = M.update_id_mapping_full_graph(today, first)
    assert rows(fast) == rows(literal)
    # replaying the same day changes no guid
    again = M.update_id_mapping(today, G.checkpoint(fast))
    assert rows(again) == rows(fast)


def test_first_day_components_equal_union_find(spark, medium):
    lines = scan_log_lines(spark, medium)
    day = log_days(lines)[0]
    vertices, edges = M.day_graph(lines.where(F.col("dt") == day))
    comps = dict(rows(G.connected_components(vertices, edges), "id", "component"))
    want = union_find([r.id for r in vertices.collect()],
                      [(r.src, r.dst) for r in edges.collect()])
    assert comps == want


def test_backfill_priority_and_no_row_loss(spark):
    # imei maps to 10, uid to 20: imei comes first; a blank imei falls through to uid
    mapping = spark.createDataFrame([(10, 10), (20, 20)], "tag_id bigint, guid bigint")
    from loghaven.functions.hashing import java_string_hash
    ids = spark.createDataFrame([("i1", 10), ("u1", 20)], "t string, g bigint").select(
        java_string_hash("t").alias("tag_id"), F.col("g").alias("guid"))
    events = spark.createDataFrame(
        [("i1", "u1", None), (" ", "u1", None), ("null", "zz", None), ("i1", "u1", None)],
        "imei string, uid string, mac string").select(
        "imei", "uid", "mac", *[F.lit(None).cast("string").alias(c) for c in ("imsi", "androidId", "uuid")])
    out = ID.backfill_guid(events, ids)
    assert sorted((r.imei, r.guid) for r in out.collect()) == sorted(
        [("i1", 10), (" ", 20), ("null", None), ("i1", 10)])
    assert mapping.count() == 2


def test_contact_records_vector(spark):
    # invented records with the link structure of two people and three salary values
    lines = ["p1,ann,wx_a,2000", "p1,ann_alias,wx_a,2000", "p2,ann,wx_b,500",
             "p3,bo,wx_c,2000", "p3,bo_alias1,wx_d,1000", "p3,bo_alias2,wx_e,1000"]
    records = split_records(spark.createDataFrame([(s,) for s in lines], "line string"))
    edges = G.chain_edges(records)
    fields = records.select(F.explode("fields").alias("f"))
    from loghaven.functions.hashing import java_string_hash
    vertices = fields.select(java_string_hash("f").alias("id")).distinct()
    assert vertices.count() == 16
    comps = G.connected_components(vertices, edges)
    assert comps.select("component").distinct().count() == 5
    labeled = rows(ID.label_records(records, comps), "line", "gid")
    assert [g for _, g in labeled] == [3521, 3521, 3521, 3149, 3149, 3149]


def test_split_records_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ("x,y",)], "line string")
    got = {r.line: r.fields for r in split_records(df).collect()}
    assert got == {"a,,b,": ["a", "", "b"], "": [], "x,y": ["x", "y"]}
