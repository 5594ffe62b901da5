"""Physical plans stay JVM-side and keyed: no Python evaluation, no Cartesian product
or nested-loop join, and no window without a partition key except over a bounded top-k."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from loghaven import catalog, schemas
from loghaven.operators.geo import enrich_geo
from loghaven.operators.graph import checkpoint
from loghaven.operators.parsing import valid_events

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

# Windows over the k rows of a top-k report may be global.
BOUNDED_GLOBAL_WINDOWS = {"top_active_guids"}

QUERIES = [
    "reject_reason_counts", "valid_events_by_province", "enrich_geo", "enrich_business_area",
    "nearby_places_by_prefix", "edge_support", "frequent_edges", "hash_collision_report",
    "hub_identifier_report", "page_views_by_page", "late_arrival_report", "unknown_area_rate",
    "build_member_history", "member_as_of_lookup", "duplicate_line_report", "chain_edges",
    "daily_active_guids", "session_summary", "guid_daily_summary", "top_active_guids",
    "province_daily_snapshot", "user_profile_tags", "page_recommendations",
    "accumulating_order_snapshot", "backfill_guid", "mapping_changes_between_days",
    "product_interest_snapshot", "person_topic_table", "operations_cube", "sku_funnel_daily", "retention_cohorts", "giant_component_guard",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    """Every physical operator under ``node`` (the initial plan of an adaptive plan)."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.initialPlan()]
    else:
        seq = node.children()
        children = [seq.apply(i) for i in range(seq.size())]
    for child in children:
        yield from _nodes(child)


def _global_windows(df) -> list[str]:
    """Window operators that have no partition keys."""
    root = df._jdf.queryExecution().executedPlan()
    return [n.toString() for n in _nodes(root)
            if n.nodeName() == "Window" and n.partitionSpec().size() == 0]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_slow_or_unkeyed_operators(spark, small, name):
    df = getattr(catalog, name)(spark, small)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    if name in BOUNDED_GLOBAL_WINDOWS:
        assert "TakeOrderedAndProject" in plan
    else:
        assert _global_windows(df) == [], name


def test_log_scan_prunes_columns_and_pushes_filters(spark, small):
    from loghaven.sources.logs import scan_log_lines
    df = scan_log_lines(spark, small, channels=["app"]).select("line")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,app)]" in plan
    assert "ReadSchema: struct<channel:string,line:string>" in plan


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("k", F.col("id") % 2)
    ranked = df.select(F.row_number().over(Window.orderBy("id")).alias("r"))
    keyed = df.select(F.row_number().over(Window.partitionBy("k").orderBy("id")).alias("r"))
    assert len(_global_windows(ranked)) == 1
    assert _global_windows(keyed) == []


def test_identifier_pairs_are_counted_without_sorting(spark, small):
    from loghaven.plans.id_mapping import pair_table
    from loghaven.sources.logs import scan_log_lines
    plan = _plan(pair_table(scan_log_lines(spark, small), by=("dt",)))
    keys = [line.split("key=[")[1].split("]")[0] for line in plan.splitlines() if "SortAggregate" in line]
    assert "HashAggregate" in plan and not [k for k in keys if " b#" in k or "dst#" in k]


def test_lines_are_parsed_once_for_enriched_events(spark, small):
    from loghaven.plans.preprocess import preprocess_all_channels
    from loghaven.sources.logs import scan_log_lines
    cells = spark.createDataFrame([], "geo string, province string, city string, district string")
    mapping = spark.createDataFrame([], "tag_id bigint, guid bigint")
    # The returned plan reads stored events, which the guid lookup needs twice.
    assert "from_json" not in _plan(preprocess_all_channels(scan_log_lines(spark, small), cells, mapping))


def test_the_operations_cube_moves_no_row_per_subset_of_dimensions(spark):
    from loghaven.operators.reports import operations_cube
    events = spark.createDataFrame([("a", "x", "p", "e", "s1", 1), ("a", "y", None, "e", "s1", 1), ("b", "x", "p", "f", "s2", 1)],
                                   "dt string, channel string, province string, eventid string, sessionId string, guid bigint")
    cube = operations_cube(events)
    assert "distinct count" not in _plan(cube) and "count(distinct" not in _plan(cube)
    exchanges = [line for line in _plan(cube).splitlines() if "Exchange" in line and ("sessionId" in line or "guid" in line)]
    assert exchanges and not [line for line in exchanges if "_subset" in line or "spark_grouping_id" in line]
    whole = cube.where("dt is null and channel is null and province is null and eventid is null").first()
    assert (whole.events, whole.sessions, whole.persons) == (3, 2, 1)


def test_code_for_enriched_events_is_short_enough_to_be_compiled(spark):
    """The JVM only interprets methods of more than 8,000 bytes, which is many times slower."""
    columns = valid_events(spark.createDataFrame([], schemas.RAW_LOG)).withColumn("guid", F.lit(1).cast("bigint")).schema
    events = checkpoint(spark.createDataFrame([], columns))
    cells = checkpoint(spark.createDataFrame([("wx4g0", "p", "c", "d")], "geo string, province string, city string, district string"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code is listed for plans that are final
    try:
        listing = io.StringIO()
        with contextlib.redirect_stdout(listing):
            enrich_geo(events, cells).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    lengths = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", listing.getvalue())]
    assert lengths and max(lengths) <= 8000
