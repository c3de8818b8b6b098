"""Predict which new members will purchase soon after signup, using features known at signup time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lit,
    log1p,
    struct,
    upper,
    weekday,
    when,
)

from tillmark.functions.ids import flag
from tillmark.functions.measures import is_purchase
from tillmark.functions.payload import with_payload_fields
from tillmark.models.classifier import (
    load_current_model,
    fit_classifier,
    publish_model,
    scan_location,
    with_probability,
)
from tillmark.operators.calendar import END, campaign_windows
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import asof_join, scan_sequences
from tillmark.plans.lines import sale_lines
from tillmark.plans.people import join_member_links, joined_in_campaign
from tillmark.plans.tags import TAG_COLUMN, is_valid_change
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import CONTACT_ADD, OFF_SITE, REGISTRATION

CONVERSION_WINDOW_DAYS = 14
FEATURES = (
    "store",
    "weekday",
    "weeks_left",
    "browsing",
    "has_browsed",
    "spot",
    "add_way",
    "channel",
    "earlier_lines",
)


def build_new_member_features(sources: Sources) -> DataFrame:
    """Build one row per new member, as of their first campaign signup, with ``FEATURES`` and the ``bought`` label.

    Features use only events, tag changes and order lines that had arrived before ``join_time``.
    """
    calendar = sources.campaign_calendar
    signup = struct(
        "join_time",
        upper("eff_reg_store").alias("store"),
        (datediff(END, "join_date") / 7).alias("weeks_left"),
    )
    signups = joined_in_campaign(sources.members, calendar).dropna(
        subset=["event_name", "member_number"]
    )
    signups = (
        signups.groupBy("member_number")
        .agg(F.min(signup).alias("joining"))
        .select("member_number", "joining.*")
    )
    signups = materialize(signups, "recruits")
    signup_times = signups.select("member_number", "join_time")

    in_window = datediff("date_id", col("join_time").cast("date")).between(
        0, CONVERSION_WINDOW_DAYS - 1
    )
    purchase_stats = (
        lookup_join(sale_lines(sources.order_lines), signup_times, ["member_number"])
        .groupBy("member_number")
        .agg(
            F.min(when(is_purchase() & in_window, col("loaded_at"))).alias(
                "purchase_known_at"
            ),
            log1p(count_if(col("loaded_at") < col("join_time"))).alias("earlier_lines"),
        )
    )
    activity = _with_channel(
        _build_pre_signup_features(sources, signup_times), sources.tag_changes, calendar
    )
    features = signups.join(purchase_stats, "member_number", "left").join(
        activity.drop("join_time"), "member_number", "left"
    )
    derived_cols = {
        "weekday": weekday(col("join_time").cast("date")).cast("string"),
        "has_browsed": col("browsing") > 0,
        "bought": flag(isnotnull("purchase_known_at")),
    }
    return materialize(features.fillna(0).withColumns(derived_cols), "recruit-features")


def is_outcome_observed(as_of_date: date) -> Column:
    """Return whether the member's conversion window ended before ``as_of_date``."""
    return date_add(col("join_time").cast("date"), CONVERSION_WINDOW_DAYS) <= as_of_date


def fit_propensity(features: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on outcomes known before ``cutoff`` and publish the model to ``model_path``."""
    label_at_cutoff = flag(col("purchase_known_at").cast("date") < cutoff)
    train_df = features.filter(is_outcome_observed(cutoff)).withColumn(
        "bought", label_at_cutoff
    )
    publish_model(
        features.sparkSession, fit_classifier(train_df, FEATURES, "bought"), model_path
    )


def score_new_members(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each new member's conversion ``probability`` with the current model."""
    scored = with_probability(
        load_current_model(features.sparkSession, model_path), features
    )
    return scored.select("member_number", "join_time", "bought", "probability")


def _build_pre_signup_features(sources: Sources, signup_times: DataFrame) -> DataFrame:
    """Compute browsing activity and the last contact add before signup from running aggregates per tracking id."""
    member_links = materialize(
        join_member_links(sources.identities, signup_times, "member_number"),
        "recruit-links",
    )
    event_key = col("event_key")
    event_cols = ["gio_id", "event_id", "received_at"]
    add_details = struct(
        "received_at", "event_id", "unionId", "add_way", scan_location().alias("spot")
    )
    contact_adds = with_payload_fields(
        sources.event_log.filter(event_key == CONTACT_ADD),
        ["unionId", "add_way", "code_name"],
    )
    browse_events = sources.event_log.filter(~event_key.isin(CONTACT_ADD, REGISTRATION))
    events = contact_adds.select(*event_cols, add_details.alias("add")).unionByName(
        browse_events.select(*event_cols, lit(1).alias("browsed")),
        allowMissingColumns=True,
    )
    tracking_ids = member_links.select("gio_id")
    events = lookup_join(
        events, tracking_ids, ["gio_id"], "left_semi", skew_probe=sources.event_log
    ).distinct()
    # Signup rows have a null event id, so they sort before events received at exactly the signup time.
    timeline = events.unionByName(
        member_links.withColumn("received_at", col("join_time")),
        allowMissingColumns=True,
    )
    scanned = scan_sequences(
        timeline,
        ["gio_id"],
        ["received_at", "event_id", "member_number"],
        sum_before={"browsed": col("browsed")},
        last_before={"add": col("add")},
    )
    return (
        scanned.dropna(subset="member_number")
        .groupBy("member_number", "join_time")
        .agg(log1p(F.sum("browsed")).alias("browsing"), F.max("add").alias("add"))
        .select(
            "member_number",
            "join_time",
            "browsing",
            "add.unionId",
            "add.add_way",
            "add.spot",
        )
    )


def _with_channel(
    new_members: DataFrame, tag_changes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the last tag received before signup. Off-site tags vary by campaign, so they map to one channel."""
    off_site_tags = campaign_windows(calendar, OFF_SITE).select(
        col("wecom_tag").alias(TAG_COLUMN), lit(OFF_SITE).alias("stand")
    )
    tags = lookup_join(
        tag_changes.filter(is_valid_change()),
        off_site_tags.distinct(),
        [TAG_COLUMN],
        "left",
    ).select(
        col("union_id").alias("unionId"),
        (col("received_at") + timedelta(microseconds=1)).alias("known_from"),
        coalesce("stand", TAG_COLUMN).alias("channel"),
    )
    return asof_join(new_members, tags, ["unionId"], "join_time", "known_from").drop(
        "unionId", "known_from"
    )
