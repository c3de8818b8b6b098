"""Predict whether a contact add came from an off-site stand, using scan features rather than the contact's tag."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    datediff,
    hour,
    sort_array,
    weekday,
)

from tillmark.models.classifier import fit_classifier, scan_location, with_probability
from tillmark.operators.calendar import START, campaign_windows, join_windows
from tillmark.operators.joins import lookup_join
from tillmark.plans.events import SCANNED_STORE_JOIN_KEYS, contact_adds
from tillmark.plans.people import stand_tag_sets
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.vocabulary import OFF_SITE

FEATURES = ("spot", "code_name", "add_way", "hour", "weekday", "weeks_running")


def infer_venues(
    event_log: DataFrame,
    contact_tags: DataFrame,
    calendar: DataFrame,
    training_cutoff: date,
    run: Run,
) -> DataFrame:
    """Score contact adds made while a stand was open, training on tagged adds before ``training_cutoff``.

    The ``is_offsite`` label comes from the current tags and is null for untagged contacts. Training
    rows are excluded from the result.
    """
    add_events = contact_adds(
        event_log, run, ["store_codes", "unionId", "add_way", "code_name"]
    )
    event_date = col("event_time").cast("date")
    campaign_adds = (
        join_windows(
            add_events,
            campaign_windows(calendar, OFF_SITE),
            SCANNED_STORE_JOIN_KEYS,
            "event_time",
        )
        .groupBy("event_id", "event_time", "unionId", "add_way", "code_name")
        .agg(
            sort_array(collect_set("wecom_tag")).alias("stand_tags"),
            F.max(START).alias("opened"),
        )
    )
    tags = stand_tag_sets(contact_tags, calendar, "unionId")
    is_offsite = arrays_overlap("stand_tags", "tags_held").cast("int")
    labelled = lookup_join(
        materialize(campaign_adds, "stand-adds"), tags, ["unionId"], "left"
    ).withColumns(
        {
            "is_offsite": is_offsite,
            "is_example": is_offsite.isNotNull() & (event_date < training_cutoff),
            "spot": scan_location(),
            "hour": hour("event_time").cast("string"),
            "weekday": weekday(event_date).cast("string"),
            "weeks_running": datediff(event_date, "opened") / 7,
        }
    )
    labelled = materialize(
        labelled.select("event_id", "is_offsite", "is_example", *FEATURES), "scans"
    )
    model = fit_classifier(labelled.filter("is_example"), FEATURES, "is_offsite")
    return with_probability(model, labelled.filter("NOT is_example")).select(
        "event_id", "is_offsite", "probability"
    )
