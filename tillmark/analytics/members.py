"""Member analytics: lifecycle segments, time to first purchase, retention, profiles and RFM scores.

Purchase histories are aggregated to one row per member and day before sorting or joining, so a
shared house card causes no more skew than a member who shops daily.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    flatten,
    floor,
    isnotnull,
    lag,
    lit,
    product,
    sequence,
    size,
    struct,
    upper,
    when,
)

from tillmark.functions.measures import (
    MONEY,
    is_purchase,
    money_total,
    net_sales,
    safe_divide,
)
from tillmark.operators.sequences import scan_sequences
from tillmark.plans.events import completed_events
from tillmark.plans.lines import (
    attribute_lines,
    member_daily_sales,
    member_lines,
    member_purchases,
    with_sub_campaigns,
)
from tillmark.plans.orders import SHOPPER_KEY
from tillmark.plans.people import (
    earliest_member_records,
    join_member_links,
    campaign_signups,
)
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import CONTACT_ADD


def segment_shoppers_by_lifecycle(
    order_lines: DataFrame, calendar: DataFrame, lapse_days: int = 180
) -> DataFrame:
    """Segment each sub-campaign's shoppers by the time since their previous purchase at any store."""
    shoppers = (
        attribute_lines(member_lines(order_lines), calendar)
        .groupBy(*SHOPPER_KEY)
        .agg(
            F.min(when(is_purchase(), col("date_id"))).alias("date_id"),
            net_sales().alias("sales"),
        )
    )
    previous_date = lag("date_id").over(
        Window.partitionBy("member_number").orderBy("date_id")
    )
    purchase_gaps = _get_purchase_dates(order_lines).withColumn(
        "pause", datediff("date_id", previous_date)
    )
    gap_days = col("pause")
    segment = (
        when(gap_days.isNull(), "first_ever")
        .when(gap_days > lapse_days, "reactivated")
        .otherwise("active")
    )
    return (
        shoppers.join(purchase_gaps, ["member_number", "date_id"])
        .groupBy("sub_event_name", segment.alias("segment"))
        .agg(count("*").alias("shoppers"), money_total("sales").alias("net_sales"))
    )


def compute_first_purchase_curve(
    members: DataFrame, order_lines: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days from signup to first purchase for each campaign."""
    signups = campaign_signups(members, calendar, "event_name").filter(
        col("join_date") < today
    )
    days_since_signup = datediff("date_id", "join_date")
    time_to_purchase = (
        signups.join(
            _get_purchase_dates(order_lines).filter(col("date_id") < today),
            "member_number",
            "left",
        )
        .groupBy("member_number", "event_name", "join_date")
        .agg(F.min(when(days_since_signup >= 0, days_since_signup)).alias("wait"))
    )
    observed_days = datediff(lit(today), "join_date") - 1
    durations = time_to_purchase.groupBy(
        "event_name", coalesce("wait", observed_days).alias("days")
    ).agg(count("*").alias("recruits"), count("wait").alias("buyers"))
    campaign_window = Window.partitionBy("event_name")
    survival = product(1 - safe_divide("buyers", "at_risk")).over(
        campaign_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("recruits").over(campaign_window.orderBy(desc("days")))
        )
        .filter(col("buyers") > 0)
        .select(
            "event_name", "days", "at_risk", "buyers", survival.alias("not_yet_bought")
        )
    )


def compute_cohort_retention(
    members: DataFrame,
    order_lines: DataFrame,
    calendar: DataFrame,
    today: date,
    period_days: int = 30,
) -> DataFrame:
    """Compute retention and sales per campaign cohort and period, counting only each member's completed periods."""

    def periods_since_signup(date_col: Column | str) -> Column:
        return floor(datediff(date_col, "join_date") / period_days).cast("int")

    signups = campaign_signups(members, calendar, "event_name").withColumn(
        "observed", periods_since_signup(lit(today))
    )
    signups = signups.filter(col("observed") > 0)
    cohorts = (
        signups.groupBy("event_name", "observed")
        .count()
        .withColumn("period", explode(sequence(lit(0), col("observed") - 1)))
        .groupBy("event_name", "period")
        .agg(F.sum("count").alias("recruits"))
    )
    activity = (
        signups.join(member_daily_sales(order_lines), "member_number")
        .withColumn("period", periods_since_signup("date_id"))
        .filter((col("period") >= 0) & (col("period") < col("observed")))
        .groupBy("event_name", "period")
        .agg(
            count_distinct(when(col("bought"), col("member_number"))).alias("active"),
            money_total("sales").alias("net_sales"),
        )
    )
    periods = cohorts.join(activity, ["event_name", "period"], "left").fillna(0)
    return periods.withColumn("retention", safe_divide("active", "recruits"))


def build_member_profiles(sources: Sources, run: Run) -> DataFrame:
    """Build one row per member number with first registration, tracking id, contact add and purchase metrics."""
    add_counts = (
        completed_events(sources.event_log, CONTACT_ADD, run)
        .groupBy("gio_id")
        .agg(count_distinct("event_id").alias("adds"))
    )
    tracking_counts = (
        join_member_links(sources.identities, add_counts, "gio_id", "left")
        .groupBy("member_number")
        .agg(count("*").alias("tracking_ids"), F.sum("adds").alias("contact_adds"))
    )
    order_counts = (
        member_purchases(sources.order_lines)
        .groupBy("member_number")
        .agg(count_distinct("original_order_id").alias("orders"))
    )
    profiles = earliest_member_records(sources.members)
    for metrics in (
        tracking_counts,
        order_counts,
        _summarize_purchase_history(sources.order_lines, sources.campaign_calendar),
    ):
        profiles = profiles.join(metrics, "member_number", "left")
    return profiles.fillna(0).select(
        "member_number",
        "join_time",
        "eff_reg_store",
        "tracking_ids",
        "contact_adds",
        "first_purchase",
        "last_purchase",
        "orders",
        "top_store",
        "sub_campaigns",
        "net_sales",
    )


def _summarize_purchase_history(
    order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    purchase_date = when(is_purchase(), col("date_id"))
    per_store = (
        with_sub_campaigns(member_lines(order_lines), calendar)
        .groupBy("member_number", upper("original_store_code").alias("store"))
        .agg(
            count(purchase_date).alias("purchases"),
            F.min(purchase_date).alias("first_day"),
            F.max(purchase_date).alias("last_day"),
            flatten(collect_set(when(is_purchase(), col("sub_campaigns")))).alias(
                "names"
            ),
            net_sales().alias("sales"),
        )
    )
    store_sort_key = when(
        isnotnull("store") & (col("purchases") > 0), struct(-col("purchases"), "store")
    )
    return per_store.groupBy("member_number").agg(
        F.min("first_day").alias("first_purchase"),
        F.max("last_day").alias("last_purchase"),
        F.min(store_sort_key)["store"].alias("top_store"),
        size(array_distinct(flatten(collect_set("names"))))
        .cast("bigint")
        .alias("sub_campaigns"),
        money_total("sales").alias("net_sales"),
    )


def compute_rfm_scores(
    order_lines: DataFrame, today: date, num_bins: int = 5
) -> DataFrame:
    """Score buyers on recency, frequency and spend by the exact fraction of buyers who rank strictly lower.

    Only the distinct values of each metric are ranked. The minimum value in each bin gives a
    small set of thresholds that every member is then compared against.
    """
    purchase_date = when(col("bought"), col("date_id"))
    buyers = (
        member_daily_sales(order_lines)
        .filter(col("date_id") < today)
        .groupBy("member_number")
        .agg(
            datediff(lit(today), F.max(purchase_date)).alias("recency_days"),
            count(purchase_date).alias("purchase_days"),
            money_total("sales").alias("net_sales"),
        )
    )
    buyers = materialize(buyers.filter(col("purchase_days") > 0), "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchase_days"),
        "m_score": col("net_sales"),
    }

    values = buyers.select(
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    )
    histogram = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = scan_sequences(
        histogram, ["score"], ["merit"], sum_before={"worse": col("count")}
    )
    grade = 1 + call_function(
        "div", col("worse") * num_bins, lit(max(buyers.count(), 1))
    )
    thresholds = (
        ranked.groupBy("score", grade.cast("int").alias("grade"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def assign_grade(name: str) -> Column:
        grades_met = (
            when(metrics[name] >= row.lowest, row.grade)
            for row in thresholds
            if row.score == name
        )
        return array_max(array(lit(1), *grades_met))

    return buyers.withColumns({name: assign_grade(name) for name in metrics})


def _get_purchase_dates(order_lines: DataFrame) -> DataFrame:
    return member_purchases(order_lines).select("member_number", "date_id").distinct()
