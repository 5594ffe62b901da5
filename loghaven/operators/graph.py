"""The identity graph: vertices are identifier tags, edges link tags seen together.

Connected components use the alternating large-star / small-star rounds of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round is two
aggregations and two joins over the edge table, the number of rounds grows with the
logarithm of the component size rather than with path length, and the loop stops when
the edge table is a forest of stars centred on each component's smallest id. Each
round's edges are checkpointed to the session's checkpoint folder, so lineage stays
short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghaven.functions.hashing import HASH32, tag_id
from loghaven.operators.joins import splittable_join
from loghaven.sources.storage import fresh_path, remove_path


class ConvergenceError(RuntimeError):
    """Raised when an iterative graph job exceeds its round limit."""


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder under the session's checkpoint
    folder and return it read back: one job, a cut lineage, and real size statistics
    for the optimizer. A lost executor recomputes from this table, not from the start."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _input_folder(df: DataFrame) -> str | None:
    files = df.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else None


def _release(spark, df: DataFrame | None) -> None:
    """Remove a folder this module wrote for an earlier round."""
    if df is not None:
        folder = _input_folder(df)
        if folder is not None:
            remove_path(spark, folder)


# ---------------------------------------------------------------------------
# Vertices and edges from tag lists


def tag_ids(tags: Column, key: str = HASH32) -> Column:
    """The distinct ids of a tag list, in first-seen order."""
    return F.array_distinct(F.transform(tags, lambda t: tag_id(t, key)))


def pairs(ids: Column) -> Column:
    """Every unordered pair of a list of distinct ids as ``struct(src, dst)`` with
    ``src < dst``; a list of n ids gives n(n-1)/2 pairs."""
    n = F.size(ids)
    return F.flatten(F.transform(ids, lambda x, i: F.transform(
        F.slice(ids, i + 2, F.greatest(n - i - 1, F.lit(0))),
        lambda y: F.struct(F.least(x, y).alias("src"), F.greatest(x, y).alias("dst")))))


def tag_vertices(tagged: DataFrame, key: str = HASH32, by=()) -> DataFrame:
    """One vertex per distinct tag id (per ``by`` group); the tag text is the smallest
    text with that id, so colliding texts are one vertex."""
    exploded = tagged.select(*by, F.explode("tags").alias("tag"))
    with_id = exploded.select(*by, tag_id(F.col("tag"), key).alias("id"), "tag")
    return with_id.groupBy(*by, "id").agg(F.min("tag").alias("tag"))


def pair_edges(tagged: DataFrame, key: str = HASH32, by=()) -> DataFrame:
    """One row per pair of distinct tag ids within each line occurrence."""
    ids = tagged.select(*by, tag_ids(F.col("tags"), key).alias("ids"))
    return ids.select(*by, F.inline(pairs(F.col("ids"))))


def edge_support(edges: DataFrame, by=()) -> DataFrame:
    """Number of line occurrences per pair (map-side combined before the shuffle)."""
    return edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("support"))


def frequent_edges(support: DataFrame, min_support: int = 3) -> DataFrame:
    """Pairs seen in at least ``min_support`` lines; vertices are unaffected."""
    return support.where(F.col("support") >= min_support)


def build_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex table of a graph: listed vertices plus unlisted edge endpoints (tag null),
    one row per id, with the number of distinct neighbours."""
    und = undirected(edges)
    degree = und.groupBy(F.col("u").alias("id")).agg(F.count_distinct("v").alias("degree"))
    endpoints = und.select(F.col("u").alias("id")).distinct()
    listed = vertices.select("id", "tag")
    extra = endpoints.join(listed, "id", "left_anti").select("id", F.lit(None).cast("string").alias("tag"))
    return (listed.unionByName(extra).join(degree, "id", "left")
            .select("id", "tag", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge as ``(u, v)``, without repeats."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return (e.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(e.select(F.col("dst").alias("u"), F.col("src").alias("v")))
            .distinct())


# ---------------------------------------------------------------------------
# Connected components


def _rows(*pairs: tuple, names: tuple[str, str]) -> Column:
    """A generator of one row per pair of columns: the input is read once, not once per pair."""
    return F.inline(F.array(*(F.struct(x.alias(names[0]), y.alias(names[1])) for x, y in pairs)))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a vertex to the smallest id around it."""
    a, b = F.col("a"), F.col("b")
    und = e.select(_rows((a, b), (b, a), names=("u", "v")))
    low = und.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Repeats are left for the small-star step, which removes them.
    return (splittable_join(und.where(F.col("v") > F.col("u")), low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Point a vertex and all its smaller neighbours at the smallest of them."""
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    a, b, m = F.col("a"), F.col("b"), F.col("m")
    return splittable_join(e, low, "a").select(_rows((a, m), (b, m), names=("a", "b"))).where(a != b).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one edge to a smaller id and no edge points
    at a vertex that itself points further down."""
    ends = e.select(_rows((F.col("a"), F.lit(1)), (F.col("b"), F.lit(0)), names=("n", "out")))
    per = ends.groupBy("n").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    bad = per.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("least") == 0)))
    return bad.limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex (``id``) with the smallest id reachable through ``edges``
    (``src``, ``dst``), ignoring direction; isolated vertices label themselves.

    Endpoints missing from ``vertices`` are added. Raises :class:`ConvergenceError`
    after ``max_rounds`` rounds.
    """
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
         .distinct())
    # A round leaves a star forest unchanged, so the first round runs unconditionally
    # and convergence is tested on each round's checkpointed output.
    rounds, previous = 0, None
    while True:
        if rounds >= max_rounds:
            raise ConvergenceError(f"components did not converge in {max_rounds} rounds")
        e = checkpoint(_small_star(_large_star(e)), "components")
        _release(e.sparkSession, previous)
        previous = e
        rounds += 1
        if _is_star_forest(e):
            break
    ids = (vertices.select("id")
           .unionByName(e.select(F.col("a").alias("id")))
           .unionByName(e.select(F.col("b").alias("id")))
           .distinct())
    roots = e.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return (ids.join(roots, "id", "left")
            .select("id", F.coalesce("root", "id").alias("component")))


def connected_components_capped(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous min-label propagation for exactly ``rounds`` rounds: each vertex
    takes the minimum of its label and its neighbours' labels from the previous round."""
    und = undirected(edges)
    ids = (vertices.select("id").unionByName(und.select(F.col("u").alias("id"))).distinct())
    labels = checkpoint(ids.select("id", F.col("id").alias("component")))
    for _ in range(rounds):
        offered = (und.join(labels.select(F.col("id").alias("v"), "component"), "v")
                   .groupBy(F.col("u").alias("id")).agg(F.min("component").alias("offer")))
        labels = checkpoint(labels.join(offered, "id", "left")
                             .select("id", F.least("component", F.coalesce("offer", "component"))
                                     .alias("component")))
    return labels


def hop_distance(sources: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Breadth-first search from each ``source`` id: one row per (source, reachable id)
    with the length of a shortest path (``hops``), the source itself at 0."""
    und = undirected(edges)
    frontier = sources.select(F.col("source"), F.col("source").alias("id")).distinct()
    visited = checkpoint(frontier.withColumn("hops", F.lit(0)))
    frontier = visited.select("source", "id")
    for step in range(1, max_rounds + 1):
        reached = (frontier.join(und, frontier["id"] == und["u"])
                   .select("source", F.col("v").alias("id")).distinct()
                   .join(visited.select("source", "id"), ["source", "id"], "left_anti"))
        reached = checkpoint(reached)
        if reached.limit(1).count() == 0:
            return visited
        visited = checkpoint(visited.unionByName(reached.withColumn("hops", F.lit(step))))
        frontier = reached
    raise ConvergenceError(f"search did not finish in {max_rounds} rounds")


# ---------------------------------------------------------------------------
# Contact records


def chain_edges(records: DataFrame, skip_last: int = 1, key: str = HASH32,
                blank_pattern: str = r"\P{javaWhitespace}") -> DataFrame:
    """Link each kept field of a record to the next: the last ``skip_last`` fields (the
    measure) are dropped, then blank fields; ids are tag ids of the texts."""
    body = F.slice("fields", 1, F.greatest(F.size("fields") - skip_last, F.lit(0)))
    kept = F.filter(body, lambda f: F.coalesce(f.rlike(blank_pattern), F.lit(False)))
    ids = F.transform(kept, lambda f: tag_id(f, key))
    n = F.size(ids)
    links = F.transform(F.slice(ids, 1, F.greatest(n - 1, F.lit(0))),
                        lambda x, i: F.struct(x.alias("src"), F.element_at(ids, i + 2).alias("dst")))
    return records.select(F.inline(links))
