"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``log_lines``, ``area_points``, ``trade_areas``, ``contact_lines``,
``member_changes``, ``poi_places``, ``order_events`` as ``<name>.parquet``) and returns a DataFrame.
Jobs that need daily mapping snapshots share one resumable warehouse build per input
folder, stored under the session's checkpoint folder, so the sequential part (one
snapshot per day) runs once per application.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven import schemas
from loghaven.functions.hashing import tag_id
from loghaven.functions.timecols import local_day
from loghaven.operators import audience as AUD
from loghaven.operators import dimensions as D
from loghaven.operators import facts as FACTS
from loghaven.operators import geo as GEO
from loghaven.operators import graph as G
from loghaven.operators import identity as ID
from loghaven.operators import nearest as NEAR
from loghaven.operators import normalize as N
from loghaven.operators import parsing as P
from loghaven.operators import paths as PATHS
from loghaven.operators import profiles as PROF
from loghaven.operators import recommend as REC
from loghaven.operators import reports as R
from loghaven.plans import id_mapping as M
from loghaven.plans import preprocess as PP
from loghaven.plans import propensity as BUY
from loghaven.plans import topics as T
from loghaven.plans import unlinking as UN
from loghaven.plans import warehouse as W
from loghaven.sources import sinks
from loghaven.sources.areas import scan_area_table as _scan_areas
from loghaven.sources.contacts import split_records
from loghaven.sources.logs import scan_log_lines as _scan_lines
from loghaven.sources.storage import derived_path, fresh_path, remove_path, table_version
from loghaven.sources.tables import read_table, table_path

MIN_SUPPORT = 3


# ---------------------------------------------------------------------------
# shared inputs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _scan_lines(spark, root)


def _days(spark: SparkSession, root: str) -> list[_dt.date]:
    return [r[0] for r in _lines(spark, root).select("dt").distinct().orderBy("dt").collect()]


def _day_lines(spark: SparkSession, root: str, day) -> DataFrame:
    return _scan_lines(spark, root, days=[day])


def _geo_cells(spark: SparkSession, root: str) -> DataFrame:
    """The reduced geo dictionary, stored, so that the join that uses it knows its size."""
    return G.checkpoint(GEO.dedupe_dictionary(GEO.geo_dictionary(_scan_areas(spark, root))), "geo-cells")


def _derived(spark: SparkSession, root: str, name: str) -> str:
    """A folder for what is derived from the log and area tables as they are now: changed input gets
    another folder, so a result of earlier input is never taken for a current one."""
    versions = [table_version(spark, table_path(root, t)) for t in ("log_lines", "area_points")]
    return derived_path(spark, name, root, MIN_SUPPORT, *versions)


def warehouse_root(spark: SparkSession, root: str, last=None) -> str:
    """The folder of the warehouse for ``root`` with all days up to ``last`` (default: all) built;
    days that are complete are not built again."""
    out = _derived(spark, root, "warehouse")
    days = [d for d in _days(spark, root) if last is None or d <= last]
    if not all(W.is_complete(spark, W.day_folder(out, "events", d)) for d in days):
        W.rebuild_warehouse_range(spark, _lines(spark, root), _scan_areas(spark, root), out, last=last,
                                  min_support=MIN_SUPPORT)
    return out


def _mapping_root(spark: SparkSession, root: str, last=None, pairs: DataFrame | None = None) -> str:
    """The same folder with the mapping snapshots up to ``last``, but no events for them. Stored
    ``pairs`` of these days save parsing their lines."""
    out = _derived(spark, root, "warehouse")
    W.run_mapping_days(spark, _lines(spark, root), out,
                       [d for d in _days(spark, root) if last is None or d <= last], MIN_SUPPORT, pairs=pairs)
    return out


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return W.read_snapshots(spark, _mapping_root(spark, root))


def _snapshot(spark: SparkSession, root: str, day) -> DataFrame:
    return W.read_snapshot(spark, _mapping_root(spark, root, day), day)


def _all_channel_events(spark: SparkSession, root: str) -> DataFrame:
    """Processed events of every channel and day, each day with its own snapshot.

    This is the cleaned-event layer that the activity, profile, recommendation and
    order reports read: it is written once per application as Parquet partitioned by
    ``dt`` (after the warehouse build), and reused while its commit marker exists.
    """
    out = _derived(spark, root, "all-channel-events")
    if not W.is_complete(spark, out):
        snaps = _snapshots(spark, root)
        events = PP.preprocess_all_channels(_lines(spark, root), _geo_cells(spark, root), snaps,
                                            by=("dt",))
        events.write.mode("overwrite").partitionBy("dt").parquet(out)
    df = spark.read.option("basePath", out).parquet(out).withColumn("dt", F.col("dt").cast("date"))
    return df.select("dt", "guid", "channel", *schemas.EVENT_COLUMNS[1:])


# ---------------------------------------------------------------------------
# scans, sinks and parsing


def scan_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of all days and channels, text unchanged."""
    return _lines(spark, root)


def scan_area_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole area table with declared types."""
    return _scan_areas(spark, root)


def scan_contact_records(spark: SparkSession, root: str) -> DataFrame:
    """Contact lines with their comma-separated fields."""
    return split_records(read_table(spark, root, "contact_lines"))


def classify_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every log line with its first reject reason (null when valid)."""
    return P.classify_rejects(_lines(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line occurrences per day, channel and reason (``valid`` included)."""
    return R.reject_reason_counts(P.classify_rejects(_lines(spark, root)))


def flatten_app_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed flat columns of every line that is an object with all sections."""
    return P.flatten_app_log(_lines(spark, root))


def drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that parse with all sections, a valid timestamp and numeric coordinates."""
    return P.drop_malformed(_lines(spark, root))


_ID_COLUMNS = ("dt", "channel", "eventid", "uid", "imei", "mac", "imsi", "androidId",
               "deviceId", "uuid", "sessionId", "timestamp")


def require_any_id(spark: SparkSession, root: str) -> DataFrame:
    """Flattened events that carry a usable account or device identifier."""
    return P.require_any_id(P.flatten_app_log(_lines(spark, root))).select(*_ID_COLUMNS)


def require_key_fields(spark: SparkSession, root: str) -> DataFrame:
    """Flattened events with an event object and non-blank event type and session."""
    return (P.require_key_fields(P.flatten_app_log(_lines(spark, root)))
            .select("dt", "channel", "eventid", "uid", "deviceId", "sessionId", "timestamp"))


def extract_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """Event properties as (line, key, value text) rows."""
    return P.extract_event_properties(_lines(spark, root))


def extract_id_tags(spark: SparkSession, root: str) -> DataFrame:
    """Identifier tags of every line that is a JSON object."""
    return P.extract_id_tags(_lines(spark, root))


def union_channels(spark: SparkSession, root: str) -> DataFrame:
    """Tag lists of the three channels as one bag, each channel read once."""
    lines = _lines(spark, root)
    frames = {ch: P.extract_id_tags(lines.where(F.col("channel") == ch)).select("dt", "tags")
              for ch in ("app", "web", "wechat")}
    return N.union_channels(frames).select("dt", "channel", "tags")


def normalize_field_names(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of all channels with the page key named ``pageid``."""
    events = P.valid_events(_lines(spark, root))
    return (N.normalize_field_names(events)
            .select("dt", "channel", "eventid", "sessionId", "timestamp", "event"))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Valid events with epoch seconds and the UTC+8 event day."""
    events = P.valid_events(_lines(spark, root))
    return (N.normalize_timestamps(events)
            .select("dt", "channel", "eventid", "sessionId", "timestamp", "ts_sec", "event_day"))


def write_day_partition(spark: SparkSession, root: str) -> DataFrame:
    """Valid app events written day by day under one root, then read back."""
    events = (P.valid_events(_lines(spark, root)).where(F.col("channel") == "app")
              .select("dt", "eventid", "uid", "deviceId", "sessionId", "timestamp"))
    out = fresh_path(spark, "day-partitions")
    sinks.write_day_partitions(events, out)
    return sinks.read_day_partitions(spark, out).select("dt", "eventid", "uid", "deviceId",
                                                        "sessionId", "timestamp")


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their reason, written by day and read back."""
    rejected = R.quarantine(P.classify_rejects(_lines(spark, root)))
    out = fresh_path(spark, "quarantine")
    sinks.write_day_partitions(rejected, out)
    return sinks.read_day_partitions(spark, out).select("dt", "channel", "line", "reject_reason")


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once within a day and channel."""
    return R.duplicate_lines(_lines(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per day, channel and days between folder day and event day."""
    return R.late_arrivals(N.normalize_timestamps(P.valid_events(_lines(spark, root))))


def sample_valid_events(spark: SparkSession, root: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """A Bernoulli sample of valid lines. The seed, a line's file and its row number there decide, so
    the same seed gives the same rows however Spark splits the files."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chosen = read_table(spark, root, "log_lines").where(F.pmod(place, F.lit(1_000_000_007)) < int(fraction * 1_000_000_007))
    valid = P.classify_rejects(chosen.select("dt", "channel", "line")).where(F.col("reject_reason").isNull())
    return valid.select("dt", "channel", "line")


# ---------------------------------------------------------------------------
# geo


def build_geo_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Geohash cell of every area point, stored as Parquet and read back."""
    out = fresh_path(spark, "geo-dictionary")
    W.write_geo_dictionary(_scan_areas(spark, root), out)
    return sinks.read_dictionary(spark, out, schemas.GEO_DICTIONARY)


def write_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The geo dictionary written (failing if present) and read back unchanged."""
    out = fresh_path(spark, "dictionary")
    sinks.write_dictionary(GEO.geo_dictionary(_scan_areas(spark, root)), out, mode="error")
    return sinks.read_dictionary(spark, out, schemas.GEO_DICTIONARY)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` dictionary rows by geo (nulls first), then area_id."""
    d = GEO.geo_dictionary(_scan_areas(spark, root))
    return d.orderBy(F.col("geo").asc_nulls_first(), F.col("area_id").asc_nulls_first()).limit(n)


def dedupe_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One dictionary row per geohash cell."""
    return _geo_cells(spark, root)


def geo_cell_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding more than one distinct area."""
    return GEO.geo_cell_conflicts(GEO.geo_dictionary(_scan_areas(spark, root)))


def enrich_geo(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of all channels with their cell and area."""
    events = P.valid_events(_lines(spark, root))
    out = GEO.enrich_geo(events, _geo_cells(spark, root), keep_geo=True)
    return out.select("dt", "channel", "eventid", "sessionId", "timestamp", "longitude",
                      "latitude", "geo", "province", "city", "district")


def valid_events_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Valid app events per province, unknown area included."""
    app = _lines(spark, root).where(F.col("channel") == "app")
    return R.events_by_province(GEO.enrich_geo(P.valid_events(app), _geo_cells(spark, root)))


def unknown_area_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid events with no matching area per day and channel."""
    return R.unknown_area_rate(GEO.enrich_geo(P.valid_events(_lines(spark, root)), _geo_cells(spark, root)))


def build_trade_area_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Business districts per 6-character cell, stored and read back."""
    out = fresh_path(spark, "trade-areas")
    GEO.trade_area_dictionary(read_table(spark, root, "trade_areas")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("geo", "city", "trade_area")


def enrich_business_area(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of all channels with their business district."""
    cells = GEO.trade_area_dictionary(read_table(spark, root, "trade_areas"))
    events = P.valid_events(_lines(spark, root))
    return (GEO.enrich_business_area(events, cells)
            .select("dt", "channel", "eventid", "sessionId", "timestamp", "geo6", "trade_area"))


def nearby_places_by_prefix(spark: SparkSession, root: str, prefix_len: int = 5) -> DataFrame:
    """Area points and places sharing a geohash cell."""
    return GEO.nearby_by_prefix(_scan_areas(spark, root), read_table(spark, root, "poi_places"), prefix_len)


def nearest_places(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` places nearest to each area point by real distance."""
    return NEAR.nearest_places(_scan_areas(spark, root), read_table(spark, root, "poi_places"), k)


def align_area_datum(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of all channels with their area before and after the area table's BD-09 coordinates are
    converted to those of the logs. The converted dictionary is stored beside the plain one."""
    out = f"{_derived(spark, root, 'gps')}/geo_dictionary"
    W.write_geo_dictionary(GEO.areas_in_gps(_scan_areas(spark, root)), out)
    converted = GEO.dedupe_dictionary(sinks.read_dictionary(spark, out, schemas.GEO_DICTIONARY))
    moved = GEO.moved_areas(P.valid_events(_lines(spark, root)), _geo_cells(spark, root), G.checkpoint(converted, "gps-cells"))
    return moved.select("dt", "channel", "eventid", "sessionId", "timestamp", "geo", "old_province", "old_city", "old_district",
                        "province", "city", "district", "changed")


# ---------------------------------------------------------------------------
# identity graph


def _tagged(spark: SparkSession, root: str, day=None) -> DataFrame:
    lines = _lines(spark, root) if day is None else _day_lines(spark, root, day)
    return P.extract_id_tags(lines).where(F.size("tags") > 0)


def tag_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per distinct tag id over all lines."""
    return G.tag_vertices(_tagged(spark, root))


def pair_edges(spark: SparkSession, root: str) -> DataFrame:
    """One edge per pair of distinct tag ids per line occurrence."""
    return G.pair_edges(_tagged(spark, root))


def edge_support(spark: SparkSession, root: str) -> DataFrame:
    """Line occurrences per pair and day."""
    return G.edge_support(G.pair_edges(_tagged(spark, root), by=("dt",)), by=("dt",))


def frequent_edges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs seen in at least three lines of a day."""
    support = G.edge_support(G.pair_edges(_tagged(spark, root), by=("dt",)), by=("dt",))
    return G.frequent_edges(support, MIN_SUPPORT)


def build_graph(spark: SparkSession, root: str) -> DataFrame:
    """The first day's graph: vertices with their number of frequent neighbours."""
    vertices, edges = M.day_graph(_day_lines(spark, root, _days(spark, root)[0]), MIN_SUPPORT)
    return G.build_graph(vertices, edges)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of the first day's graph, run to convergence."""
    vertices, edges = M.day_graph(_day_lines(spark, root, _days(spark, root)[0]), MIN_SUPPORT)
    return G.connected_components(vertices, edges)


def connected_components_capped(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """Labels after a fixed number of min-label propagation rounds (first day)."""
    vertices, edges = M.day_graph(_day_lines(spark, root, _days(spark, root)[0]), MIN_SUPPORT)
    return G.connected_components_capped(vertices, edges, rounds)


def build_id_mapping_first_day(spark: SparkSession, root: str) -> DataFrame:
    """The first day's mapping, written as a snapshot and read back."""
    return _snapshot(spark, root, _days(spark, root)[0])


def update_id_mapping_daily(spark: SparkSession, root: str) -> DataFrame:
    """The last day's full snapshot after merging every day in order."""
    return _snapshot(spark, root, _days(spark, root)[-1])


def group_members(spark: SparkSession, root: str) -> DataFrame:
    """Member tag ids per guid of the first day's mapping."""
    return ID.group_members(_snapshot(spark, root, _days(spark, root)[0]))


def expand_members(spark: SparkSession, root: str) -> DataFrame:
    """Member lists of the first day's mapping turned back into rows."""
    return ID.expand_members(ID.group_members(_snapshot(spark, root, _days(spark, root)[0])))


def mapping_to_graph(spark: SparkSession, root: str) -> DataFrame:
    """Star edges of the first day's mapping."""
    return ID.mapping_to_graph(_snapshot(spark, root, _days(spark, root)[0]))


def union_history(spark: SparkSession, root: str) -> DataFrame:
    """The second day's frequent edges with the first day's star edges."""
    days = _days(spark, root)
    _, edges = M.day_graph(_day_lines(spark, root, days[1]), MIN_SUPPORT)
    return ID.union_history(edges, ID.mapping_to_graph(_snapshot(spark, root, days[0])))


def inherit_guid(spark: SparkSession, root: str) -> DataFrame:
    """Guids of the second day's combined graph inherited from the first day."""
    days = _days(spark, root)
    previous = _snapshot(spark, root, days[0])
    vertices, edges = M.day_graph(_day_lines(spark, root, days[1]), MIN_SUPPORT)
    all_edges = ID.union_history(edges, ID.mapping_to_graph(previous))
    all_vertices = vertices.select("id").unionByName(previous.select(F.col("tag_id").alias("id"))).distinct()
    return ID.inherit_guid(G.connected_components(all_vertices, all_edges), previous)


def backfill_guid(spark: SparkSession, root: str) -> DataFrame:
    """Valid app events of the first day with the guid of their first mapped identifier."""
    day = _days(spark, root)[0]
    app = _day_lines(spark, root, day).where(F.col("channel") == "app")
    events = P.valid_events(app)
    return (ID.backfill_guid(events, _snapshot(spark, root, day))
            .select("dt", "eventid", "uid", "imei", "mac", "imsi", "androidId", "uuid",
                    "sessionId", "timestamp", "guid"))


HUB_DEGREE = 25


def giant_component_guard(spark: SparkSession, root: str, max_degree: int = HUB_DEGREE) -> DataFrame:
    """Tags of every day with their degree that day, hub flag, guid by that day's lines alone with
    hubs kept out, and guid without that guard."""
    return M.hub_guard_report(_lines(spark, root), MIN_SUPPORT, max_degree)


def component_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Guids per number of tags in the final snapshot."""
    return R.component_sizes(_snapshot(spark, root, _days(spark, root)[-1]))


def new_guids_per_day(spark: SparkSession, root: str) -> DataFrame:
    """New, total and merged-away guids of each day's snapshot."""
    return R.new_guids_per_day(_snapshots(spark, root))


def guid_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Old guids that merged into another guid, per day."""
    return R.guid_merges(_snapshots(spark, root))


def mapping_changes_between_days(spark: SparkSession, root: str) -> DataFrame:
    """New and moved tags between consecutive snapshots."""
    return R.snapshot_changes(_snapshots(spark, root))


def hash_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Tag ids shared by different identifier texts."""
    return R.hash_collisions(_tagged(spark, root))


def hub_identifier_report(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """Identifiers with more than ``threshold`` frequent neighbours on a day."""
    tagged = _tagged(spark, root)
    support = G.edge_support(G.pair_edges(tagged, by=("dt",)), by=("dt",))
    frequent = G.frequent_edges(support, MIN_SUPPORT)
    return R.hub_identifiers(tagged, frequent, threshold)


def identifier_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    """Shortest hop counts from the tags of the first day's busiest device."""
    day = _days(spark, root)[0]
    lines = _day_lines(spark, root, day)
    parsed = (P.parse_lines(lines).where(F.col("is_object"))
              .select(P.field("deviceId").alias("deviceId"), P.id_tags().alias("tags")))
    busiest = (parsed.where(F.col("deviceId").isNotNull())
               .groupBy("deviceId").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("deviceId")).limit(1))
    sources = (parsed.join(busiest.select("deviceId"), "deviceId")
               .select(F.explode("tags").alias("tag"))
               .select(tag_id(F.col("tag")).alias("source")).distinct())
    _, edges = M.day_graph(lines, MIN_SUPPORT)
    return G.hop_distance(sources, edges).select("source", "id", F.col("hops").cast("int"))


# ---------------------------------------------------------------------------
# contact records


def _contact_components(spark: SparkSession, root: str):
    records = split_records(read_table(spark, root, "contact_lines"))
    edges = G.chain_edges(records)
    fields = records.select(F.explode("fields").alias("f")).where(
        F.coalesce(F.col("f").rlike(r"\P{javaWhitespace}"), F.lit(False)))
    vertices = fields.select(tag_id(F.col("f")).alias("id")).distinct()
    return records, G.connected_components(vertices, edges)


def chain_edges(spark: SparkSession, root: str) -> DataFrame:
    """Links between consecutive non-blank fields of each record (measure left out)."""
    return G.chain_edges(split_records(read_table(spark, root, "contact_lines")))


def label_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record prefixed with its person's group id."""
    records, comps = _contact_components(spark, root)
    return ID.label_records(records, comps)


def resolve_contact_records(spark: SparkSession, root: str) -> DataFrame:
    """Group id of each contact record."""
    records, comps = _contact_components(spark, root)
    return ID.label_records(records, comps).select("gid", "line")


# ---------------------------------------------------------------------------
# daily jobs and the warehouse


def preprocess_app_log_day(spark: SparkSession, root: str) -> DataFrame:
    """The first day's processed app events, written as its partition and read back."""
    day = _days(spark, root)[0]
    out = fresh_path(spark, "app-events")
    PP.write_app_log_day(_day_lines(spark, root, day), _geo_cells(spark, root),
                         _snapshot(spark, root, day), out, day)
    return sinks.read_day_partitions(spark, out).where(F.col("dt") == F.lit(day)).select(*schemas.EVENT_COLUMNS)


def preprocess_all_channels_day(spark: SparkSession, root: str) -> DataFrame:
    """The first day's processed events of every channel, written and read back."""
    day = _days(spark, root)[0]
    out = fresh_path(spark, "all-events")
    PP.write_all_channels_day(_day_lines(spark, root, day), _geo_cells(spark, root),
                              _snapshot(spark, root, day), out, day)
    return (sinks.read_day_partitions(spark, out).where(F.col("dt") == F.lit(day))
            .select("guid", "channel", *schemas.EVENT_COLUMNS[1:]))


def rebuild_warehouse_range(spark: SparkSession, root: str) -> DataFrame:
    """Processed app events of every day, built day by day with resume."""
    return W.read_events(spark, warehouse_root(spark, root))


def run_daily_batch(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Tags and events of every person after the nightly run of ``day`` (default: the last) on the
    warehouse that holds the days before it."""
    days = _days(spark, root)
    day = day or days[-1]
    earlier = [d for d in days if d < day]
    out = warehouse_root(spark, root, earlier[-1]) if earlier else _derived(spark, root, "warehouse")
    W.rebuild_warehouse_range(spark, _lines(spark, root), _scan_areas(spark, root), out, day, day, MIN_SUPPORT)
    return W.person_counts(spark, out, [day]).drop("dt")


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Channels of the first and the last event before each order line."""
    return FACTS.channel_attribution(ID.current_guid(_all_channel_events(spark, root), _final_mapping(spark, root)))


def guarded_mapping_daily(spark: SparkSession, root: str, max_degree: int = 50) -> DataFrame:
    """Every day's mapping with that day's hub links left out, beside the unguarded one."""
    days = _days(spark, root)
    pairs, _ = W.store_pair_tables(spark, _lines(spark, root), days)
    plain = W.read_snapshots(spark, _mapping_root(spark, root, pairs=pairs))
    out, previous, hubs = fresh_path(spark, "guarded-mapping"), None, None
    for day in days:
        own = pairs.where(F.col("dt") == F.lit(day)).drop("dt")
        found = G.checkpoint(M.strong_hubs(own, MIN_SUPPORT, max_degree), "hubs")
        kept = M.without_links_of(own, found)
        snapshot = M.mapping_from_pairs(kept, MIN_SUPPORT) if previous is None else M.update_from_pairs(kept, previous, MIN_SUPPORT)
        snapshot.write.parquet(W.day_folder(out, "mapping", day))
        previous = W.read_snapshot(spark, out, day)
        dated = found.select(F.lit(day).alias("dt"), F.col("id").alias("tag_id"), F.lit(True).alias("hub"))
        hubs = dated if hubs is None else hubs.unionByName(dated)
    return (W.read_snapshots(spark, out).join(plain.withColumnRenamed("guid", "unguarded_guid"), ["dt", "tag_id"])
            .join(hubs, ["dt", "tag_id"], "left")
            .select("dt", "tag_id", "guid", "unguarded_guid", F.coalesce("hub", F.lit(False)).alias("hub")))


def split_false_merges(spark: SparkSession, root: str, day=None, keep_days: int = 3) -> DataFrame:
    """The snapshot of ``day`` (default: the last) with persons taken apart along links whose tags have gone on
    without each other for ``keep_days``. The links and the mended snapshot are stored apart from the warehouse."""
    days = _days(spark, root)
    day = day or days[-1]
    pairs, stored = W.store_pair_tables(spark, _lines(spark, root), [d for d in days if d <= day])
    out = f"{_derived(spark, root, 'unlinked')}-{keep_days}"
    UN.link_history(pairs, MIN_SUPPORT).write.mode("overwrite").parquet(W.day_folder(out, "links", day))
    UN.tag_history(pairs).write.mode("overwrite").parquet(W.day_folder(out, "tags", day))
    remove_path(spark, stored)
    links, tags = (spark.read.parquet(W.day_folder(out, t, day)) for t in ("links", "tags"))
    mended = UN.split_by_links(_snapshot(spark, root, day), UN.mark_expired(links, tags, keep_days))
    mended.write.mode("overwrite").parquet(W.day_folder(out, "mapping", day))
    return spark.read.parquet(W.day_folder(out, "mapping", day))


def daily_active_guids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons and events per day and channel (and over all channels)."""
    return R.daily_active_guids(_all_channel_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and session."""
    return R.session_summary(_all_channel_events(spark, root))


def guid_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per person and UTC+8 event day activity."""
    events = _all_channel_events(spark, root)
    return R.guid_daily_summary(events.withColumn("event_day", local_day(F.col("timestamp"))))


def page_views_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Page views per day and unified page id."""
    return R.page_views_by_page(N.normalize_field_names(P.valid_events(_lines(spark, root))))


def top_active_guids(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most active persons of the warehouse's app events."""
    return R.top_active_guids(W.read_events(spark, warehouse_root(spark, root)), k)


def province_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Persons and events per province and day, with cumulative persons."""
    return R.province_daily_snapshot(W.read_events(spark, warehouse_root(spark, root)))


def _final_mapping(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root, _days(spark, root)[-1])


def user_profile_tags(spark: SparkSession, root: str) -> DataFrame:
    """Profile measures and segmentation tags per person over all channels and days,
    as of the last day."""
    return PROF.profile_tags(_all_channel_events(spark, root), _final_mapping(spark, root),
                             _days(spark, root)[-1])


def page_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Up to ``k`` unseen next pages per person, from page transitions in sessions."""
    return REC.recommend_pages(_all_channel_events(spark, root), _final_mapping(spark, root), k)


def frequent_page_paths(spark: SparkSession, root: str, min_sessions: int = 5) -> DataFrame:
    """Page paths that at least ``min_sessions`` sessions share, over all channels and days."""
    events = ID.current_guid(_all_channel_events(spark, root), _final_mapping(spark, root))
    return PATHS.frequent_paths(REC.page_views(events), min_sessions)


def product_interest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and product with favourite, cart and order milestones from the logs."""
    return FACTS.product_interest(_all_channel_events(spark, root), _final_mapping(spark, root))


def _order_lines(spark: SparkSession, root: str) -> DataFrame:
    return FACTS.order_lines(read_table(spark, root, "order_events"), _final_mapping(spark, root))


def accumulating_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line with the time of every milestone from favourite to refund."""
    return FACTS.accumulating_order_snapshot(_order_lines(spark, root), _all_channel_events(spark, root),
                                             _final_mapping(spark, root))


def person_topic_table(spark: SparkSession, root: str) -> DataFrame:
    """The topic table of persons: built for the days before the last one, then updated with that day."""
    days, out = _days(spark, root), fresh_path(spark, "topics")
    events, orders = _all_channel_events(spark, root), _order_lines(spark, root)
    for part in (days[:-1], days[-1:]):
        if part:
            table = T.update_person_topics(spark, out, events, _snapshot(spark, root, part[-1]), orders, part)
    return table


def operations_cube(spark: SparkSession, root: str) -> DataFrame:
    """Events, sessions and persons for every combination of day, channel, province and event type."""
    return R.operations_cube(ID.current_guid(_all_channel_events(spark, root), _final_mapping(spark, root)))


def purchase_propensity(spark: SparkSession, root: str, day=None, horizon: int = 3) -> DataFrame:
    """How likely each person is to order in the ``horizon`` days after ``day`` (default: that many before the last)."""
    day = day or _days(spark, root)[-1] - _dt.timedelta(horizon)
    mapping = _snapshot(spark, root, day)
    events = ID.current_guid(_all_channel_events(spark, root).where(F.col("dt") <= F.lit(day)), mapping)
    return BUY.purchase_propensity(events, read_table(spark, root, "order_events"), mapping, day, fresh_path(spark, "purchase-model"), horizon)


def sku_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and product: persons who favourited, carted and ordered, and conversion."""
    return FACTS.sku_funnel_daily(_all_channel_events(spark, root), _final_mapping(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of persons by the week of their first event."""
    return PROF.retention_cohorts(_all_channel_events(spark, root), _final_mapping(spark, root))


# ---------------------------------------------------------------------------
# approximate reports


def distinct_persons_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated persons of every range of days, and those of both its ends, from stored daily summaries."""
    out = fresh_path(spark, "daily-persons")
    AUD.daily_summaries(ID.current_guid(_all_channel_events(spark, root), _final_mapping(spark, root))).write.parquet(out)
    return AUD.persons_in_ranges(spark.read.parquet(out))


def approx_daily_active_guids(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per day (relative error 1%)."""
    events = W.read_events(spark, warehouse_root(spark, root))
    return events.groupBy("dt").agg(F.approx_count_distinct("guid", rsd=0.01).alias("approx_guids"))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration from a quantile sketch."""
    sessions = R.session_summary(_all_channel_events(spark, root))
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], 10000)
    return sessions.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


def approx_top_pages(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most viewed pages. Counts are exact partial aggregates (a hash
    aggregate spills instead of holding every page), which meets any error bound, and
    only the top ``k`` rows per task move to the final selection."""
    views = R.page_views_by_page(N.normalize_field_names(P.valid_events(_lines(spark, root))))
    totals = views.groupBy("pageid").agg(F.sum("views").cast("bigint").alias("views_est"))
    return totals.orderBy(F.col("views_est").desc(), F.col("pageid")).limit(k)


# ---------------------------------------------------------------------------
# member dimension


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_changes")


def build_member_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 member dimension, written as a table and read back."""
    out = fresh_path(spark, "member-dimension")
    D.write_member_dimension(D.build_member_history(_changes(spark, root)), out)
    return D.read_member_dimension(spark, out)


MEMBER_CUTOFF = "2026-03-09 00:00:00"


def member_dimension_upsert(spark: SparkSession, root: str, cutoff: str = MEMBER_CUTOFF) -> DataFrame:
    """The dimension built from rows loaded before ``cutoff``, then merged in place with
    the rows loaded from ``cutoff`` on."""
    changes = _changes(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    out = fresh_path(spark, "member-dimension")
    D.write_member_dimension(D.build_member_history(changes.where(loaded < cut)), out)
    D.upsert_member_dimension(spark, out, changes, changes.where(loaded >= cut))
    return D.read_member_dimension(spark, out)


def member_as_of_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of members with the member version valid on the event day."""
    events = N.normalize_timestamps(P.valid_events(_lines(spark, root)))
    history = D.build_member_history(_changes(spark, root))
    return (D.member_as_of(events, history)
            .select("dt", "channel", "uid", "event_day", "sessionId", "user_name", "user_cellphone"))
