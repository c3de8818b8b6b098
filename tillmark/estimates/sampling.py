"""Bootstrap confidence intervals and holdout groups. Sampling is hash-based, so reruns and retries are deterministic."""

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile,
    sequence,
    upper,
    when,
    xxhash64,
)

from tillmark.functions.ids import flag
from tillmark.functions.measures import net_sales, safe_divide
from tillmark.operators.joins import with_group_totals
from tillmark.operators.sequences import with_row_number
from tillmark.plans.lines import attribute_lines, member_lines
from tillmark.plans.people import members_with_number, campaign_signups
from tillmark.scratch import materialize
from tillmark.session import shuffle_partitions

# Cumulative distribution function (CDF) of Poisson(1).
_POISSON_BOUNDS = list(accumulate(exp(-1) / factorial(k) for k in range(16)))


def recruit_buyers(
    members: DataFrame, order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate ``sales`` and ``orders`` for new members with effective orders in their signup campaign."""
    member_sales = (
        attribute_lines(
            member_lines(order_lines).dropna(subset="original_order_id"),
            calendar,
            ["event_name"],
        )
        .groupBy("event_name", "member_number")
        .agg(
            net_sales().alias("sales"),
            count_distinct("original_order_id").alias("orders"),
        )
    )
    return member_sales.join(
        campaign_signups(members, calendar, "event_name"),
        ["event_name", "member_number"],
        "left_semi",
    )


def bootstrap_order_value_intervals(
    buyers: DataFrame, num_resamples: int = 2000, min_buyers: int = 10
) -> DataFrame:
    """Compute average order value per campaign, with a 95% bootstrap confidence interval resampled by buyer.

    The Poisson bootstrap weights each buyer independently, so each task can aggregate its buyers
    locally and only the per-resample totals are shuffled.
    """
    buyers = materialize(buyers, "buyers")
    campaigns = buyers.groupBy("event_name").agg(
        count("*").alias("buyers"),
        safe_divide(F.sum("sales"), F.sum("orders")).alias("order_value"),
    )
    # Sum whole cents so that totals are exact and independent of row order.
    cents = (col("sales") * 100).cast("double")
    weight = col("times")
    intervals = (
        buyers.select(
            "event_name",
            "orders",
            cents.alias("cents"),
            xxhash64("member_number").alias("buyer"),
        )
        .repartition(shuffle_partitions(buyers.sparkSession), "buyer")
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn("draw", xxhash64("buyer", "resample") / 2.0**64 + 0.5)
        .withColumn(
            "times", sum(flag(col("draw") > bound) for bound in _POISSON_BOUNDS)
        )
        .groupBy("event_name", "resample")
        .agg(
            safe_divide(
                F.sum(weight * col("cents")) / 100, F.sum(weight * col("orders"))
            ).alias("value")
        )
        .groupBy("event_name")
        .agg(
            percentile("value", 0.025).alias("low"),
            percentile("value", 0.975).alias("high"),
        )
    )
    masked_bounds = {
        bound: when(col("buyers") >= min_buyers, col(bound))
        for bound in ("low", "high")
    }
    return campaigns.join(intervals, "event_name", "left").withColumns(masked_bounds)


def assign_holdout(members: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Hold out exactly 1/``one_in_n`` of each store's members, rounded up. ``seed`` determines the sample."""
    strata = (
        members_with_number(members)
        .groupBy("member_number")
        .agg(F.min(upper("eff_reg_store")).alias("store"))
        .withColumn("lot", xxhash64(lit(seed), "member_number"))
    )
    with_counts = with_group_totals(strata, ["store"], store_members=count("*"))
    ranked = with_row_number(with_counts, ["store"], ["lot", "member_number"], "place")
    is_holdout = (col("place") - 1) * one_in_n < col("store_members")
    return ranked.select(
        "member_number", "store", "store_members", is_holdout.alias("is_holdout")
    )
