"""Daily identity mapping jobs.

First day: identifiers seen together in at least ``min_support`` lines are linked, each
connected component is one person, and its guid is the smallest tag id.

Later days: the previous snapshot joins the graph as star edges ``tag -> guid``. Rather
than re-running components over the whole history, each star is contracted to its
guid: today's vertices are replaced by their old guid when they have one, and
components run over today's edges only. That is the same partition of tags as the full
graph, at a cost that follows the day's volume. A component holding old guids keeps
the smallest of them; a new one takes its smallest tag id. Only old tags whose guid
merged away are rewritten, through a small change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.functions.hashing import HASH32, tag_id
from loghaven.operators import graph as G
from loghaven.operators.joins import splittable_join
from loghaven.operators.parsing import extract_id_tags


def pair_table(lines: DataFrame, key: str = HASH32, ignore: tuple[str, ...] = ("null",),
               by=()) -> DataFrame:
    """Vertex rows (``kind`` 0: ``a`` id, ``tag``) and pair rows (``kind`` 1: ``a < b``)
    of some lines, each with the number of line occurrences (``support``).

    Lines that are not JSON objects are skipped. Lines with the same identifiers are counted
    first, so each list of identifiers is paired once however many lines repeat it. Both kinds of
    row read those counts, and pairs hold numbers only, which Spark adds up without sorting.
    """
    by = list(by)
    counted = extract_id_tags(lines, ignore=ignore).groupBy(*by, "tags").agg(F.count(F.lit(1)).alias("n")).where(F.size("tags") > 0)
    tagged = counted.select(*by, "n", F.explode("tags").alias("tag")).select(*by, "n", "tag", tag_id(F.col("tag"), key).alias("a"))
    vertices = (tagged.groupBy(*by, "a").agg(F.sum("n").alias("support"), F.min("tag").alias("tag"))
                .select(*by, F.lit(0).alias("kind"), "a", F.lit(None).cast("bigint").alias("b"), "support", "tag"))
    with_ids = counted.select(*by, "n", G.tag_ids(F.col("tags"), key).alias("ids"))
    links = (with_ids.select(*by, "n", F.inline(G.pairs(F.col("ids")))).groupBy(*by, "src", "dst").agg(F.sum("n").alias("support"))
             .select(*by, F.lit(1).alias("kind"), F.col("src").alias("a"), F.col("dst").alias("b"), "support",
                     F.lit(None).cast("string").alias("tag")))
    grouped = vertices.unionByName(links)
    return grouped if by else G.checkpoint(grouped)


def tag_degrees(pairs: DataFrame) -> DataFrame:
    """``(id, tag, degree)``: for every vertex of a pair table, the number of distinct
    tags it shared a line with, before any support threshold."""
    links = pairs.where(F.col("kind") == 1)
    ends = (links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))
    vertices = pairs.where(F.col("kind") == 0).select(F.col("a").alias("id"), "tag")
    return (vertices.join(ends, "id", "left")
            .select("id", "tag", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def hub_ids(pairs: DataFrame, max_degree: int) -> DataFrame:
    """Ids of the tags linked to more than ``max_degree`` distinct tags in one day, such
    as a placeholder MAC sent by many devices. A person has a handful of identifiers, so
    a fixed bound holds at any volume, while a placeholder's degree grows with it."""
    return tag_degrees(pairs).where(F.col("degree") > max_degree).select("id")


def strong_hubs(pairs: DataFrame, min_support: int, max_degree: int) -> DataFrame:
    """Ids that at least ``min_support`` lines each link to more than ``max_degree`` other ids."""
    links = pairs.where((F.col("kind") == 1) & (F.col("support") >= min_support))
    return (links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
            .groupBy("id").count().where(F.col("count") > max_degree).select("id"))


def without_links_of(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """A pair table without the links of ``hubs``; their vertex rows stay."""
    links = (pairs.where(F.col("kind") == 1).join(hubs.select(F.col("id").alias("a")), "a", "left_anti")
             .join(hubs.select(F.col("id").alias("b")), "b", "left_anti"))
    return pairs.where(F.col("kind") == 0).unionByName(links.select(*pairs.columns))


def graph_of(pairs: DataFrame, min_support: int = 3,
             max_degree: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(id, tag)`` and frequent edges ``(src, dst, support)`` of a pair table.

    With ``max_degree``, hub tags (see :func:`hub_ids`) are left out entirely: they get
    no vertex, so no guid, and link nobody; guid lookups fall through to the next
    identifier of an event.
    """
    vertices = pairs.where(F.col("kind") == 0).select(F.col("a").alias("id"), "tag")
    edges = (pairs.where((F.col("kind") == 1) & (F.col("support") >= min_support))
             .select(F.col("a").alias("src"), F.col("b").alias("dst"), "support"))
    if max_degree is not None:
        # The hub list is small in practice but not bounded, so the anti joins are left
        # to AQE, which broadcasts it when its measured size allows.
        hubs = hub_ids(pairs, max_degree)
        vertices = vertices.join(hubs, "id", "left_anti")
        edges = (edges.join(hubs.select(F.col("id").alias("src")), "src", "left_anti")
                 .join(hubs.select(F.col("id").alias("dst")), "dst", "left_anti")
                 .select("src", "dst", "support"))
    return vertices, edges


def day_graph(lines: DataFrame, min_support: int = 3, key: str = HASH32,
              ignore: tuple[str, ...] = ("null",),
              max_degree: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(id, tag)`` and frequent edges ``(src, dst, support)`` of some lines;
    support counts line occurrences. ``max_degree`` leaves hub tags out."""
    return graph_of(pair_table(lines, key, ignore), min_support, max_degree)


def build_id_mapping_first_day(lines: DataFrame, min_support: int = 3, key: str = HASH32,
                               ignore: tuple[str, ...] = ("null",), max_hops: int | None = None,
                               max_degree: int | None = None) -> DataFrame:
    """Mapping ``(tag_id, guid)`` of one day's lines (all channels); guid is the smallest
    tag id of the component. ``max_hops`` limits propagation to that many rounds;
    ``max_degree`` keeps hub tags out of the mapping."""
    return mapping_from_pairs(pair_table(lines, key, ignore), min_support, max_hops, max_degree)


def mapping_from_pairs(pairs: DataFrame, min_support: int = 3, max_hops: int | None = None,
                       max_degree: int | None = None) -> DataFrame:
    """The first-day mapping of a day's pair table (see :func:`pair_table`)."""
    vertices, edges = graph_of(pairs, min_support, max_degree)
    if max_hops is None:
        comps = G.connected_components(vertices, edges)
    else:
        comps = G.connected_components_capped(vertices, edges, max_hops)
    return comps.select(F.col("id").alias("tag_id"), F.col("component").alias("guid"))


def update_id_mapping(lines: DataFrame, previous: DataFrame, min_support: int = 3,
                      key: str = HASH32, ignore: tuple[str, ...] = ("null",),
                      stable_guid: bool = True, max_degree: int | None = None) -> DataFrame:
    """Full snapshot after merging one day's lines into ``previous``.

    ``stable_guid=False`` labels every component with its smallest tag id instead, so a
    person's guid changes whenever a smaller id joins it. ``max_degree`` keeps the
    day's hub tags from linking anyone.
    """
    return update_from_pairs(pair_table(lines, key, ignore), previous, min_support,
                             stable_guid, max_degree)


def update_from_pairs(pairs: DataFrame, previous: DataFrame, min_support: int = 3,
                      stable_guid: bool = True, max_degree: int | None = None) -> DataFrame:
    """The snapshot after merging a day's pair table into ``previous`` (see
    :func:`update_id_mapping`)."""
    vertices, edges = graph_of(pairs, min_support, max_degree)
    prev = previous.select("tag_id", "guid")

    # Representative of each of today's vertices: its old guid, or itself when new. Stored, so that the
    # previous snapshot is joined once; the joins below can be split at a hub or a giant person.
    reps = G.checkpoint(splittable_join(vertices.select(F.col("id").alias("tag_id")), prev, "tag_id", "left")
                        .select("tag_id", F.coalesce("guid", "tag_id").alias("rep"),
                                F.col("guid").isNotNull().alias("is_old")), "representatives")
    rep_src = reps.select(F.col("tag_id").alias("src"), F.col("rep").alias("rsrc"))
    rep_dst = reps.select(F.col("tag_id").alias("dst"), F.col("rep").alias("rdst"))
    rep_edges = (splittable_join(splittable_join(edges.select("src", "dst"), rep_src, "src"), rep_dst, "dst")
                 .select(F.col("rsrc").alias("src"), F.col("rdst").alias("dst")))
    rep_nodes = reps.groupBy(F.col("rep").alias("id")).agg(F.max("is_old").alias("is_old"))

    comps = G.connected_components(rep_nodes.select("id"), rep_edges)
    if stable_guid:
        node_value = rep_nodes.select("id", F.when(F.col("is_old"), F.col("id")).alias("old"))
        labelled = comps.join(node_value, "id")
        per_comp = labelled.groupBy("component").agg(F.min("old").alias("old_guid"))
        rep_guid = (splittable_join(labelled, per_comp, "component")
                    .select("id", F.coalesce("old_guid", "component").alias("new_guid")))
    else:
        smallest = prev.groupBy(F.col("guid").alias("id")).agg(F.min("tag_id").alias("low"))
        valued = comps.join(smallest, "id", "left").select(
            "id", "component", F.coalesce(F.least("low", "id"), F.col("id")).alias("value"))
        per_comp = valued.groupBy("component").agg(F.min("value").alias("label"))
        rep_guid = splittable_join(valued, per_comp, "component").select("id", F.col("label").alias("new_guid"))

    # Old guids whose person merged into another guid today.
    changes = (rep_guid.join(rep_nodes.where("is_old").select("id"), "id")
               .where(F.col("id") != F.col("new_guid"))
               .select(F.col("id").alias("guid"), "new_guid"))
    if not stable_guid:
        # Untouched persons are relabelled with their smallest tag id too.
        untouched = (prev.groupBy("guid").agg(F.min("tag_id").alias("new_guid"))
                     .join(rep_nodes.select(F.col("id").alias("guid")), "guid", "left_anti")
                     .where(F.col("guid") != F.col("new_guid")))
        changes = changes.unionByName(untouched)
    # The change table holds only today's merged guids; AQE broadcasts it at run time
    # when its measured size allows and shuffles it otherwise.
    old_rows = (splittable_join(prev, changes, "guid", "left")
                .select("tag_id", F.coalesce("new_guid", "guid").alias("guid")))
    new_rows = (splittable_join(reps.where(~F.col("is_old")), rep_guid.select(F.col("id").alias("rep"), "new_guid"), "rep")
                .select("tag_id", F.col("new_guid").alias("guid")))
    return old_rows.unionByName(new_rows)


def hub_guard_report(lines: DataFrame, min_support: int = 3, max_degree: int = 25,
                     key: str = HASH32, ignore: tuple[str, ...] = ("null",)) -> DataFrame:
    """Every tag of each day's lines with its degree, whether it is a hub, its guid with hubs
    kept out (null for a hub) and its guid without the guard (``unguarded_guid``).

    Tags whose ``unguarded_guid`` is shared but whose ``guid`` differs are strangers
    that a hub would have merged. A day's lines are judged alone, without earlier mappings. So the
    days are separate parts of one graph, whose ids hold the day, and all of them are labelled at once.
    """
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("dt", F.col(c).alias("id"))).alias(c)
    pairs = G.checkpoint(pair_table(lines, key, ignore, by=("dt",)).select("kind", dated("a"), dated("b"), "support", "tag"))
    plain = G.connected_components(*graph_of(pairs, min_support))
    guarded = G.connected_components(*graph_of(pairs, min_support, max_degree))
    degrees = tag_degrees(pairs)
    return (degrees
            .join(guarded.select("id", F.col("component.id").alias("guid")), "id", "left")
            .join(plain.select("id", F.col("component.id").alias("unguarded_guid")), "id", "left")
            .select("id.dt", F.col("id.id").alias("tag_id"), "tag", "degree",
                    (F.col("degree") > max_degree).alias("is_hub"), "guid", "unguarded_guid"))


def update_id_mapping_full_graph(lines: DataFrame, previous: DataFrame, min_support: int = 3,
                                 key: str = HASH32, ignore: tuple[str, ...] = ("null",)) -> DataFrame:
    """The same snapshot as :func:`update_id_mapping`, computed literally: components of
    today's frequent edges united with the previous snapshot's star edges, then guid
    inheritance. Its work grows with the whole history; tests compare the daily job with it."""
    from loghaven.operators.identity import inherit_guid, mapping_to_graph, union_history

    vertices, edges = day_graph(lines, min_support, key, ignore)
    history = mapping_to_graph(previous)
    all_edges = union_history(edges, history)
    all_vertices = (vertices.select("id")
                    .unionByName(previous.select(F.col("tag_id").alias("id"))).distinct())
    comps = G.connected_components(all_vertices, all_edges)
    return inherit_guid(comps, previous)
