"""Conversion funnels (contact add, registration, purchase) and point-in-time venue attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    nullif,
    sort_array,
    upper,
    when,
)

from tillmark.functions.clock import seconds_between
from tillmark.functions.measures import safe_divide
from tillmark.operators.calendar import (
    campaign_windows,
    join_windows,
    join_distinct_labels,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import asof_join
from tillmark.plans.events import (
    SCANNED_STORE_JOIN_KEYS,
    completed_events,
    contact_adds,
)
from tillmark.plans.lines import member_purchases
from tillmark.plans.people import join_member_links, stand_tag_sets
from tillmark.plans.tags import TAG_COLUMN, tags_after_changes
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import IN_STORE, OFF_SITE, REGISTRATION


def build_purchase_funnel(
    sources: Sources, run: Run, step_limit: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count the tracking ids per sub-campaign that added a contact, then registered, then purchased.

    The funnel starts at an id's first contact add in the sub-campaign. Each subsequent step must
    occur within ``step_limit`` of the previous one, at any store.
    """
    adds = contact_adds(sources.event_log.dropna(subset="gio_id"), run, ["store_codes"])
    windows = campaign_windows(sources.campaign_calendar, named="sub_event_name")
    first_adds = (
        join_distinct_labels(
            adds, windows, SCANNED_STORE_JOIN_KEYS, "event_time", ["sub_event_name"]
        )
        .groupBy("sub_event_name", "gio_id")
        .agg(F.min("event_time").alias("added_at"))
    )
    signups = completed_events(sources.event_log, REGISTRATION, run).withColumnRenamed(
        "event_time", "registered_at"
    )
    purchases = member_purchases(sources.order_lines)

    def join_next_step(
        df: DataFrame,
        prev_time_col: str,
        next_events: DataFrame,
        join_key: str,
        next_time_col: str,
    ) -> DataFrame:
        return asof_join(
            df,
            next_events.select(join_key, next_time_col),
            [join_key],
            prev_time_col,
            next_time_col,
            forward=True,
            within=step_limit,
        )

    steps = materialize(
        join_next_step(first_adds, "added_at", signups, "gio_id", "registered_at"),
        "funnel-steps",
    )
    registered = steps.dropna(subset="registered_at")
    registered_members = join_member_links(sources.identities, registered, "gio_id")
    purchaser_counts = (
        join_next_step(
            registered_members,
            "registered_at",
            purchases,
            "member_number",
            "order_paid_time",
        )
        .dropna(subset="order_paid_time")
        .groupBy("sub_event_name")
        .agg(count_distinct("gio_id").alias("purchased"))
    )
    return (
        steps.groupBy("sub_event_name")
        .agg(count("*").alias("added"), count("registered_at").alias("registered"))
        .join(purchaser_counts, "sub_event_name", "left")
        .fillna({"purchased": 0})
        .join(_compute_median_wait(registered), "sub_event_name", "left")
    )


def _compute_median_wait(registered: DataFrame) -> DataFrame:
    """Compute the exact median time to register from a histogram with at most one row per second of the step limit."""
    seconds = seconds_between(col("added_at"), col("registered_at"))
    histogram = registered.groupBy("sub_event_name", seconds.alias("seconds")).count()
    window_spec = Window.partitionBy("sub_event_name")
    midpoint = col("half")
    cumulative_count = col("through")
    return (
        histogram.withColumns(
            {
                "half": F.sum("count").over(window_spec) / 2,
                "through": F.sum("count").over(window_spec.orderBy("seconds")),
            }
        )
        .filter(
            (cumulative_count >= midpoint)
            & (cumulative_count - col("count") <= midpoint)
        )
        .groupBy("sub_event_name")
        .agg(avg("seconds").alias("median_seconds_to_register"))
    )


def compute_associate_metrics(
    event_log: DataFrame,
    calendar: DataFrame,
    run: Run,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count adds, distinct contacts and adds that led to a registration per sub-campaign, store and associate.

    Each registration is attributed to its tracking id's latest add within ``lookback``, so repeated
    scans lower the rate instead of inflating it. Adds with no associate are grouped under a null ``staff_no``.
    """
    fields = ["store_codes", "unionId", "staff_no"]
    adds = contact_adds(event_log, run, fields).select(
        "event_id", "gio_id", "event_time", *fields
    )
    adds = materialize(adds.distinct(), "contact-adds")
    signups = completed_events(event_log, REGISTRATION, run).select(
        "gio_id", col("event_time").alias("signed_up")
    )
    touches = adds.select("gio_id", "event_time", "event_id")
    last_touches = asof_join(
        signups.distinct(),
        touches,
        ["gio_id"],
        "signed_up",
        "event_time",
        within=lookback,
    )
    windows = campaign_windows(calendar, named="sub_event_name")
    return (
        join_distinct_labels(
            adds, windows, SCANNED_STORE_JOIN_KEYS, "event_time", ["sub_event_name"]
        )
        .join(
            last_touches.select("event_id", lit(True).alias("won")).distinct(),
            "event_id",
            "left",
        )
        .withColumns({name: nullif(name, lit("")) for name in ("unionId", "staff_no")})
        .groupBy("sub_event_name", upper("store_codes").alias("store"), "staff_no")
        .agg(
            count("*").alias("adds"),
            count_distinct("unionId").alias("contacts"),
            count("won").alias("adds_registered"),
        )
        .withColumn("registration_rate", safe_divide("adds_registered", "adds"))
    )


def resolve_venues_at_event_time(sources: Sources, run: Run) -> DataFrame:
    """Resolve each campaign contact add's venue using both the tag at event time and the current tag."""
    calendar = sources.campaign_calendar
    raw_adds = contact_adds(sources.event_log, run, ["store_codes", "unionId"])
    off_site_tag = when(col("event_store_type") == OFF_SITE, col("wecom_tag"))
    adds = (
        join_windows(
            raw_adds,
            campaign_windows(calendar, named="sub_event_name"),
            SCANNED_STORE_JOIN_KEYS,
            "event_time",
        )
        .groupBy("event_id", "sub_event_name", "unionId", "event_time")
        .agg(sort_array(collect_set(off_site_tag)).alias("stand_tags"))
    )
    tag_history = tags_after_changes(sources.tag_changes).withColumnsRenamed(
        {"union_id": "unionId", TAG_COLUMN: "tag_at_event"}
    )
    tagged_adds = asof_join(adds, tag_history, ["unionId"], "event_time", "changed_at")
    off_site_conditions = {
        "venue_at_event": array_contains("stand_tags", col("tag_at_event")),
        "venue_now": arrays_overlap("stand_tags", "tags_held"),
    }
    return lookup_join(
        tagged_adds,
        stand_tag_sets(sources.contact_tags, calendar, "unionId"),
        ["unionId"],
        "left",
    ).select(
        "event_id",
        "sub_event_name",
        "unionId",
        "tag_at_event",
        *(
            when(condition, OFF_SITE).otherwise(IN_STORE).alias(name)
            for name, condition in off_site_conditions.items()
        ),
    )
