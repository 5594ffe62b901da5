"""Facts of shopping: order lines, interest in products, a daily funnel and channel attribution.

An order line (one product of one order) comes from the shop's feed of order events and carries
the time of every milestone reached so far, see :func:`order_lines`.

A product interest is one person's history with one product (``skuid``): it is opened by its
first ``favorite``, ``addCart`` or ``submitOrder`` event and completed by the first
``submitOrder`` at or after the first ``addCart`` (or by the first ``submitOrder`` when
the product was never put in the cart). Each row carries the time and local day of every milestone reached so far,
the lags between them and a status; rebuilding the fact after a new day fills in the
milestones that were reached that day, which is what makes it an accumulating snapshot.

Everything is grouped aggregation plus one keyed join, so no step collects a person's
events in one place: a bot with millions of cart events costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghaven.functions.hashing import HASH32, tag_id
from loghaven.functions.text import not_blank
from loghaven.functions.timecols import local_day, local_wall_time
from loghaven.operators.identity import current_guid
from loghaven.operators.joins import splittable_join

# Event types of the order line's milestones, in pipeline order.
FAVORITE, ADD_CART, SUBMIT_ORDER = "favorite", "addCart", "submitOrder"
PRODUCT_KEY = "skuid"


def shopping_events(events: DataFrame, product_key: str = PRODUCT_KEY) -> DataFrame:
    """``(guid, skuid, eventid, timestamp, price)`` of milestone events naming a product;
    ``price`` is the event's price as a number when it is one."""
    sku = F.col("event").getItem(product_key)
    price = F.col("event").getItem("price")
    return (events.where(F.col("eventid").isin(FAVORITE, ADD_CART, SUBMIT_ORDER) & not_blank(sku))
            .select("guid", sku.alias("skuid"), "eventid", "timestamp",
                    price.try_cast("double").alias("price")))


def _first(kind: str):
    return F.min(F.when(F.col("eventid") == kind, F.col("timestamp")))


def _count(kind: str):
    return F.count(F.when(F.col("eventid") == kind, 1))


def product_interest(events: DataFrame, mapping: DataFrame, product_key: str = PRODUCT_KEY) -> DataFrame:
    """One row per (current guid, skuid) with milestone times (epoch seconds), local
    days, counts, latest price, lags and ``status`` (ordered, in_cart or favorited)."""
    shop = current_guid(shopping_events(events, product_key), mapping)
    keys = ["guid", "skuid"]
    lines = shop.groupBy(*keys).agg(
        _first(FAVORITE).alias("favorite_ts"), _first(ADD_CART).alias("cart_ts"),
        _count(FAVORITE).alias("favorites"), _count(ADD_CART).alias("carts"),
        _count(SUBMIT_ORDER).alias("orders"),
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("timestamp"))).alias("last_price"),
        F.max("timestamp").alias("last_event_ts"))
    # The first order at or after the first cart event of the same line.
    orders = shop.where(F.col("eventid") == SUBMIT_ORDER).select(*keys, "timestamp")
    completed = (splittable_join(orders, lines.select(*keys, "cart_ts"), keys)
                 .where(F.col("cart_ts").isNull() | (F.col("timestamp") >= F.col("cart_ts")))
                 .groupBy(*keys).agg(F.min("timestamp").alias("order_ts")))
    out = lines.join(completed, keys, "left")
    status = (F.when(F.col("order_ts").isNotNull(), "ordered")
              .when(F.col("cart_ts").isNotNull(), "in_cart").otherwise("favorited"))
    return out.select(
        "guid", "skuid", status.alias("status"),
        "favorite_ts", "cart_ts", "order_ts",
        local_day(F.col("favorite_ts")).alias("favorite_day"),
        local_day(F.col("cart_ts")).alias("cart_day"),
        local_day(F.col("order_ts")).alias("order_day"),
        (F.col("order_ts") - F.col("cart_ts")).alias("cart_to_order_sec"),
        "favorites", "carts", "orders", "last_price", "last_event_ts")


#: Statuses of an order line, in the order in which they are normally reached.
ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "cancelled", "refunded")


def order_lines(order_events: DataFrame, mapping: DataFrame, key: str = HASH32) -> DataFrame:
    """One row per order line ``(order_id, skuid)``: its member and that member's guid (null when the
    member never logged in), the first time of each status, the status reached last and the amount.

    Events may come in any order and more than once. Of two statuses reached at the same time the later
    one in :data:`ORDER_STATUSES` counts.
    """
    step = F.array_position(F.array(*map(F.lit, ORDER_STATUSES)), F.col("status"))
    lines = order_events.groupBy("order_id", "skuid").agg(
        F.min("user_id").alias("user_id"), F.max("amount_fen").alias("amount_fen"),
        F.max_by("status", F.struct("event_time", step)).alias("last_status"),
        *(F.min(F.when(F.col("status") == s, F.col("event_time"))).alias(f"{s}_at") for s in ORDER_STATUSES))
    tagged = lines.withColumn("tag_id", tag_id(F.concat(F.lit("u"), F.col("user_id").cast("string")), key))
    return (tagged.join(mapping.select("tag_id", "guid"), "tag_id", "left")
            .select("order_id", "skuid", "user_id", "guid", F.col("last_status").alias("status"), "amount_fen",
                    *(f"{s}_at" for s in ORDER_STATUSES)))


def accumulating_order_snapshot(orders: DataFrame, events: DataFrame, mapping: DataFrame,
                                product_key: str = PRODUCT_KEY) -> DataFrame:
    """The order lines of :func:`order_lines` with the steps that led to them, and the seconds from one
    milestone to the next.

    ``favorite_at`` and ``cart_at`` are the local times at which the person first favourited the product
    and first put it in the cart; they are null when that happened after the order was opened.
    """
    steps = (current_guid(shopping_events(events, product_key), mapping).groupBy("guid", "skuid")
             .agg(_first(FAVORITE).alias("favorite_ts"), _first(ADD_CART).alias("cart_ts")))
    opened = F.least(*(f"{s}_at" for s in ORDER_STATUSES))

    def before_order(seconds: str):
        at = local_wall_time(F.col(seconds))
        return F.when(at <= opened, at)

    def lag(first: str, then: str):
        return F.timestamp_diff("SECOND", F.col(f"{first}_at"), F.col(f"{then}_at")).alias(f"{first}_to_{then}_sec")

    return splittable_join(orders, steps, ["guid", "skuid"], "left").select(
        "order_id", "skuid", "user_id", "guid", "status", "amount_fen",
        before_order("favorite_ts").alias("favorite_at"), before_order("cart_ts").alias("cart_at"),
        *(f"{s}_at" for s in ORDER_STATUSES),
        lag("created", "paid"), lag("paid", "shipped"), lag("shipped", "delivered"))


def sku_funnel_daily(events: DataFrame, mapping: DataFrame, product_key: str = PRODUCT_KEY) -> DataFrame:
    """Periodic snapshot of the shopping funnel: per local event day and product, the
    distinct persons (current guids) who favourited, carted and ordered it that day,
    the events of each step, and the share of carting persons who also ordered.

    Events are first reduced to one row per (stored guid, day, product, step) with
    map-side combining, and only those rows are re-keyed to current guids.
    """
    shop = shopping_events(events, product_key).withColumn("day", local_day(F.col("timestamp")))
    keys = ["day", "skuid", "eventid"]
    per_guid = shop.groupBy("guid", *keys).agg(F.count(F.lit(1)).alias("n"))
    persons = (current_guid(per_guid, mapping)
               .groupBy("guid", *keys).agg(F.sum("n").alias("n")))

    def persons_of(kind: str):
        return F.count(F.when(F.col("eventid") == kind, 1))

    def events_of(kind: str):
        return F.coalesce(F.sum(F.when(F.col("eventid") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    out = persons.groupBy("day", "skuid").agg(
        persons_of(FAVORITE).alias("favorite_persons"), persons_of(ADD_CART).alias("cart_persons"),
        persons_of(SUBMIT_ORDER).alias("order_persons"),
        events_of(FAVORITE).alias("favorites"), events_of(ADD_CART).alias("carts"),
        events_of(SUBMIT_ORDER).alias("orders"))
    # Persons who both carted and ordered the product that day.
    both = (persons.where(F.col("eventid").isin(ADD_CART, SUBMIT_ORDER))
            .groupBy("day", "skuid", "guid").agg(F.count_distinct("eventid").alias("steps"))
            .where(F.col("steps") == 2)
            .groupBy("day", "skuid").agg(F.count(F.lit(1)).alias("cart_and_order_persons")))
    joined = out.join(both, ["day", "skuid"], "left")
    converted = F.coalesce(F.col("cart_and_order_persons"), F.lit(0)).cast("bigint")
    return joined.select(
        "day", "skuid", "favorite_persons", "cart_persons", "order_persons",
        converted.alias("cart_and_order_persons"), "favorites", "carts", "orders",
        F.when(F.col("cart_persons") > 0, converted / F.col("cart_persons")).alias("cart_to_order_rate"))


#: Seconds of a bucket in which one person's touches are put in order.
TOUCH_BUCKET = 3600


def channel_attribution(events: DataFrame, product_key: str = PRODUCT_KEY) -> DataFrame:
    """One row per order line ``(guid, skuid, order_ts)`` with the channel and promotion channel of the
    person's earliest and latest event before it (null without one).

    Touches are reduced to one row per person and second first; of the same second the smallest channel,
    then promotion channel, counts, null last. They are put in order within an hour, and hours are
    linked by their last touch, so a bot's endless history is never sorted in one task.
    """
    nulls_last = F.min(F.struct(F.col("channel").isNull().alias("a"), "channel", F.col("promotion_ch").isNull().alias("b"), "promotion_ch"))
    touches = (events.groupBy("guid", "timestamp").agg(nulls_last.alias("touch"))
               .withColumn("bucket", F.floor(F.col("timestamp") / TOUCH_BUCKET)))
    before = touches.withColumn("last", F.lag("touch").over(Window.partitionBy("guid", "bucket").orderBy("timestamp")))
    buckets = touches.groupBy("guid", "bucket").agg(F.max_by("touch", "timestamp").alias("closing"), F.min_by("touch", "timestamp").alias("opening"))
    history = Window.partitionBy("guid").orderBy("bucket")
    buckets = buckets.select("guid", "bucket", F.lag("closing").over(history).alias("earlier"),
                             F.first("opening").over(history).alias("first"))
    orders = (events.where((F.col("eventid") == SUBMIT_ORDER) & F.col("event").getItem(product_key).isNotNull())
              .select("guid", F.col("event").getItem(product_key).alias("skuid"), "timestamp").distinct())
    reached = splittable_join(splittable_join(orders, before, ["guid", "timestamp"]), buckets, ["guid", "bucket"])
    last = F.coalesce("last", "earlier")
    first = F.when(last.isNotNull(), F.col("first"))  # else the order itself is the first event
    return reached.select("guid", "skuid", F.col("timestamp").alias("order_ts"),
                          first["channel"].alias("first_channel"), first["promotion_ch"].alias("first_promotion_ch"),
                          last["channel"].alias("last_channel"), last["promotion_ch"].alias("last_promotion_ch"))
