"""Attribute member orders to the contact adds (touches) within a lookback window.

Orders and touches are grouped by a shared timeline key and scanned in time order. This avoids a
many-to-many join, so cost grows with orders + touches rather than orders * touches, even for hot
keys such as house cards and kiosks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillmark.functions.clock import to_epoch_micros
from tillmark.functions.ids import row_hash
from tillmark.functions.measures import net_sales
from tillmark.operators.joins import fan_out_join, lookup_join
from tillmark.operators.sequences import asof_join, scan_sequences
from tillmark.plans.events import contact_adds
from tillmark.plans.lines import member_lines
from tillmark.plans.people import join_member_links, linked_member_numbers
from tillmark.run import Run
from tillmark.scratch import materialize

LOOKBACK = timedelta(days=30)
HALF_LIFE = timedelta(days=7)

_ORDER_KEYS = ["original_order_id", "member_number"]
_MICROSECOND = timedelta(microseconds=1)


def aggregate_member_orders(order_lines: DataFrame) -> DataFrame:
    """Aggregate effective lines by order id and member number into earliest ``paid_time`` and total ``net_sales``."""
    return (
        member_lines(order_lines)
        .dropna(subset="original_order_id")
        .groupBy(*_ORDER_KEYS)
        .agg(
            F.min("order_paid_time").alias("paid_time"), net_sales().alias("net_sales")
        )
    )


def get_contact_touches(event_log: DataFrame, run: Run) -> DataFrame:
    """Return the distinct completed contact adds that have a tracking id."""
    adds = contact_adds(event_log.dropna(subset="gio_id"), run, ["code_name"])
    return adds.select(
        "gio_id", "event_id", col("event_time").alias("touch_time"), "code_name"
    ).distinct()


def attribute_last_touch(
    orders: DataFrame,
    touches: DataFrame,
    identities: DataFrame,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Match each order to its buyer's latest touch within ``lookback`` of payment; ties go to the highest event id."""
    orders, touches = _assign_timelines(orders, touches, identities)
    touch_cols = ["touch_time", "event_id", "code_name"]
    touches = touches.select("timeline", *touch_cols)
    matched = asof_join(
        orders, touches, ["timeline"], "paid_time", "touch_time", within=lookback
    )
    order_cols = [*_ORDER_KEYS, "paid_time", "net_sales"]
    latest = matched.groupBy(*order_cols).agg(F.max(struct(*touch_cols)).alias("touch"))
    return latest.select(
        *order_cols, "touch.event_id", "touch.touch_time", "touch.code_name"
    )


def attribute_time_decay(
    orders: DataFrame,
    touches: DataFrame,
    identities: DataFrame,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Split each paid order with positive sales across its touches, and sum the credit per scan code.

    A touch's weight decays exponentially with the given ``half_life``. A forward scan computes each
    order's total weight, and a backward scan sums each touch's share of the orders.
    """
    paid_orders = orders.filter(isnotnull("paid_time") & (col("net_sales") > 0))
    orders, touches = _assign_timelines(paid_orders, touches, identities)
    orders = materialize(
        orders.withColumn("moment", to_epoch_micros(col("paid_time"))),
        "order-timelines",
    )
    touches = materialize(
        touches.withColumn("moment", to_epoch_micros(col("touch_time"))),
        "touch-timelines",
    )

    weights = (
        _compute_decayed_sums(
            orders, _ORDER_KEYS, touches, {"weight": lit(1.0)}, lookback, half_life
        )
        .groupBy(*_ORDER_KEYS)
        .agg(F.sum("weight").alias("weight"))
    )
    reversed_time = {"moment": -col("moment")}
    shares = {
        "credited_orders": 1 / col("weight"),
        "credited_sales": col("net_sales") / col("weight"),
    }
    orders = orders.join(weights, _ORDER_KEYS).withColumns(reversed_time)
    touches = touches.withColumns(reversed_time)
    return (
        _compute_decayed_sums(
            touches, ["event_id", "code_name"], orders, shares, lookback, half_life
        )
        .groupBy("code_name")
        .agg(
            F.sum("sources").alias("touches"),
            *(F.sum(name).alias(name) for name in shares),
        )
    )


def _assign_timelines(
    orders: DataFrame, touches: DataFrame, identities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``timeline`` key to both sides so that each linked order and touch share exactly one timeline.

    Each identity link replicates its smaller side: either the tracking id's touches to the member's
    timeline, or the member's orders to the tracking id's. This avoids replicating a hot tracking id,
    such as a kiosk, for every linked member.
    """
    orders = materialize(orders, "member-orders")
    touches = materialize(touches, "touches")
    touch_counts = touches.groupBy("gio_id").agg(count("*").alias("touches"))
    order_counts = orders.groupBy("member_number").agg(count("*").alias("orders"))
    links = join_member_links(identities, touch_counts, "gio_id")
    links = lookup_join(
        links,
        order_counts,
        ["member_number"],
        skew_probe=linked_member_numbers(identities),
    )
    links = materialize(links, "links")
    has_more_touches = col("touches") > col("orders")
    member_key = concat(lit("member "), "member_number")
    tracking_key = concat(lit("tracking id "), "gio_id")

    def map_timelines(condition: Column, join_key: str, timeline: Column) -> DataFrame:
        return links.filter(condition).select(join_key, timeline.alias("timeline"))

    replicated_orders = fan_out_join(
        orders,
        map_timelines(has_more_touches, "member_number", tracking_key),
        "member_number",
    )
    touch_timelines = map_timelines(~has_more_touches, "gio_id", member_key).union(
        map_timelines(has_more_touches, "gio_id", tracking_key).distinct()
    )
    return (
        orders.withColumn("timeline", member_key).unionByName(replicated_orders),
        fan_out_join(touches, touch_timelines, "gio_id"),
    )


def _compute_decayed_sums(
    points: DataFrame,
    id_cols: list[str],
    sources: DataFrame,
    values: dict[str, Column],
    lookback: timedelta,
    half_life: timedelta,
) -> DataFrame:
    """Sum the time-decayed ``values`` of source rows at most ``lookback`` before each point on its timeline.

    Time is split into blocks of length ``lookback``, so a point's window covers a prefix of its own
    block and a suffix of the previous one. Both are running sums, computed from opposite ends,
    which avoids subtraction and keeps exponents bounded. The result has up to two rows per point,
    one for each part that contains source rows.
    """
    block_micros = lookback // _MICROSECOND
    half_life_micros = half_life // _MICROSECOND
    offset = pmod("moment", lit(block_micros))
    is_point = col("is_point")
    is_tail = col("is_tail")
    source_rows = sources.select(
        "timeline",
        "moment",
        lit(False).alias("is_point"),
        row_hash(sources).alias("spread"),
        *(value.alias(name) for name, value in values.items()),
    )
    point_rows = points.select(
        "timeline",
        "moment",
        lit(True).alias("is_point"),
        xxhash64(*id_cols).alias("spread"),
        *id_cols,
    )
    combined = (
        source_rows.unionByName(point_rows, allowMissingColumns=True)
        .withColumn("is_tail", explode(array(lit(False), lit(True))))
        .withColumn(
            "block",
            col("moment")
            - offset
            - when(is_point & is_tail, block_micros).otherwise(0),
        )
        .withColumn("position", when(is_tail, -offset).otherwise(offset))
    )
    scale_factor = F.pow(2.0, (col("moment") - col("block")) / half_life_micros)
    running_sums = scan_sequences(
        combined,
        ["timeline", "block", "is_tail"],
        ["position", "is_point", "spread"],
        sum_before={
            "sources": when(~is_point, 1),
            **{name: col(name) * scale_factor for name in values},
        },
    )
    matched_points = running_sums.filter(is_point & (col("sources") > 0))
    return matched_points.select(
        *id_cols,
        "sources",
        *((col(name) / scale_factor).alias(name) for name in values),
    )
