"""Estimate reach, audience overlap, quantiles and frequent ids using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tillmark.functions.measures import is_effective, net_sales
from tillmark.plans.lines import attribute_lines, member_purchases, sale_lines
from tillmark.session import shuffle_partitions

# Log2 of the sketch sizes, giving standard errors of about 0.8% and 0.4%.
_REACH_PRECISION = 14
_AUDIENCE_PRECISION = 16
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_reach_sketches(
    order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KB) of purchasing members per sub-campaign and day."""
    campaign_cols = ["event_name", "sub_event_name"]
    return (
        attribute_lines(
            member_purchases(order_lines),
            calendar.dropna(subset=campaign_cols),
            campaign_cols,
        )
        .groupBy(*campaign_cols, "date_id")
        .agg(hll_sketch_agg("member_number", _REACH_PRECISION).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers overall (level 0), per campaign and per sub-campaign from any daily sketches."""
    level = 2 - grouping("event_name") - grouping("sub_event_name")
    return (
        sketches.rollup("event_name", "sub_event_name")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("shoppers"),
        )
        .select("level", "event_name", "sub_event_name", "shoppers")
    )


def estimate_audience_overlap(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of purchasing members for each pair of campaigns.

    Each audience is aggregated into a theta sketch before pairing, so after a single scan of the
    order lines the cost depends only on the calendar.
    """
    audiences = (
        attribute_lines(member_purchases(order_lines), calendar, ["event_name"])
        .groupBy("event_name")
        .agg(theta_sketch_agg("member_number", _AUDIENCE_PRECISION).alias("sketch"))
    )
    pairs = (
        calendar.agg(collect_set("event_name").alias("names"))
        .withColumn("event_name_a", explode("names"))
        .select("event_name_a", explode("names").alias("event_name_b"))
        .filter(col("event_name_a") < col("event_name_b"))
        .repartition(
            shuffle_partitions(calendar.sparkSession), "event_name_a", "event_name_b"
        )
    )
    for side in "ab":
        pairs = pairs.join(
            audiences.toDF(f"event_name_{side}", f"sketch_{side}"), f"event_name_{side}"
        )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _AUDIENCE_PRECISION)
    )
    overlap_size = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        "event_name_a",
        "event_name_b",
        union_size.alias("either_shoppers"),
        least(overlap_size, union_size).alias("shared_shoppers"),
    )


def estimate_order_value_quantiles(
    order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count effective orders and estimate their p50, p90 and p99 values per campaign and store type."""
    group_cols = ["event_name", "event_store_type"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lines = (
        sale_lines(order_lines)
        .filter(is_effective())
        .dropna(subset="original_order_id")
    )
    orders = (
        attribute_lines(lines, calendar, group_cols)
        .groupBy(*group_cols, "original_order_id")
        .agg(net_sales().alias("value"))
    )
    estimates = percentile_approx("value", list(quantiles.values()), _QUANTILE_ACCURACY)
    return orders.groupBy(*group_cols).agg(
        count("*").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_frequent_ids(ids: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a single-column DataFrame's non-null rows.

    The first pass finds candidates with no false negatives, using a few hundred counters per task.
    The second counts only those candidates, so the counts are exact and the raw ids are never shuffled.
    """
    non_null_ids = ids.toDF("id").dropna()
    candidates = non_null_ids.stat.freqItems(["id"], min_share / 2).first()[0]
    counts = non_null_ids.groupBy(
        when(col("id").isin(candidates), col("id")).alias("id")
    ).count()
    summary = counts.agg(
        collect_list(struct("id", "count")).alias("counts"),
        F.sum("count").alias("total_rows"),
    )
    return (
        summary.select(inline("counts"), "total_rows")
        .filter(isnotnull("id") & (col("count") / col("total_rows") >= min_share))
        .select(
            col("id").cast("string").alias("id_value"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
