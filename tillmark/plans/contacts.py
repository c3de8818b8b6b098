"""The contact-add report: who added a store contact during a campaign, and at which venue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from tillmark.functions.payload import with_payload_fields
from tillmark.operators.calendar import (
    CAMPAIGN_COLUMNS,
    CAMPAIGN_SCHEMA,
    campaign_windows,
    join_windows,
)
from tillmark.operators.joins import fan_out_join, lookup_join
from tillmark.plans.events import (
    SCANNED_STORE_JOIN_KEYS,
    completed_events,
    contact_adds,
)
from tillmark.plans.people import identity_values, stand_tags
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.vocabulary import CONTACT_ADD, IN_STORE, MEMBER_LINK, OFF_SITE, VENUES

CONTACT_ADDS_SCHEMA = {
    "event_store_type": "string",
    **CAMPAIGN_SCHEMA,
    "unionId": "string",
    "crm_member_id": "string",
    "event_time": "timestamp_ntz",
    "store_codes": "string",
}

_PERSON_CAMPAIGN_KEY = ("unionId", "sub_event_name")


def contact_adds_report(
    event_log: DataFrame,
    identities: DataFrame,
    contact_tags: DataFrame,
    calendar: DataFrame,
    run: Run,
) -> DataFrame:
    """Return distinct contact adds per calendar row, with one row per member id linked to the tracking id."""
    skew_probe = contact_adds(event_log, run, ["unionId"])
    adds = _distinct_adds(event_log, identities, calendar, run)
    return assign_venues(adds, contact_tags, calendar, skew_probe=skew_probe).select(
        *CONTACT_ADDS_SCHEMA
    )


def adds_in_campaigns(
    event_log: DataFrame, identities: DataFrame, calendar: DataFrame, run: Run
) -> DataFrame:
    """Return distinct completed contact adds matching any campaign's store and dates, with their member ids.

    The result is materialized so that reusing it does not read and parse the event log again.
    """
    return materialize(
        _distinct_adds(event_log, identities, calendar, run), "contact-adds"
    )


def _distinct_adds(
    event_log: DataFrame, identities: DataFrame, calendar: DataFrame, run: Run
) -> DataFrame:
    raw_events = completed_events(event_log, CONTACT_ADD, run)
    adds = with_payload_fields(raw_events, ["store_codes", "unionId"])
    adds = join_windows(
        adds,
        campaign_windows(calendar, *VENUES),
        SCANNED_STORE_JOIN_KEYS,
        "event_time",
        "left_semi",
    )
    adds = adds.select("gio_id", "unionId", "event_epoch", "event_time", "store_codes")
    member_ids = identity_values(identities, MEMBER_LINK, "crm_member_id")
    resolved_df = fan_out_join(
        adds, member_ids, "gio_id", "left", skew_probe=raw_events, distinct=True
    )
    return resolved_df.drop("gio_id").distinct()


def assign_venues(
    adds: DataFrame,
    contact_tags: DataFrame,
    calendar: DataFrame,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Attribute contact adds to the off-site stand if the person currently has its tag, otherwise to the store.

    Tags are a current snapshot, so a later run can reassign past adds to another venue. Adds and tags are
    read once: matches for both venues are materialized, then off-site contacts are excluded from the in-store rows.
    """
    person_tags = (
        stand_tags(contact_tags, calendar, "unionId")
        .distinct()
        .withColumn("holds_tag", lit(True))
    )
    probe_df = adds if skew_probe is None else skew_probe
    is_off_site = col("event_store_type") == OFF_SITE
    flagged_df = lookup_join(
        join_adds_to_campaigns(adds, calendar, *VENUES),
        person_tags,
        ["unionId", "wecom_tag"],
        "left",
        skew_probe=probe_df,
    )
    matches = materialize(
        flagged_df.filter(~is_off_site | col("holds_tag")).drop("holds_tag"),
        "venue-matches",
    )
    return lookup_join(
        matches,
        matches.filter(is_off_site).select(*_PERSON_CAMPAIGN_KEY),
        _PERSON_CAMPAIGN_KEY,
        "left_anti",
        where=~is_off_site,
    )


def join_adds_to_campaigns(
    adds: DataFrame, calendar: DataFrame, *venues: str
) -> DataFrame:
    """Join contact adds to the distinct campaigns of the given venues on store and date, ignoring tags."""
    windows = campaign_windows(calendar, *venues).select(
        "event_store_type",
        *CAMPAIGN_COLUMNS,
        upper("event_reg_store_code").alias("event_reg_store_code")
    )
    return join_windows(
        adds, windows.distinct(), SCANNED_STORE_JOIN_KEYS, "event_time"
    ).drop("event_reg_store_code")


def off_site_adds(
    adds: DataFrame, contact_tags: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return contact adds by people with the off-site stand's tag. Tags must match exactly, unlike store codes."""
    person_tags = stand_tags(contact_tags, calendar, "unionId")
    candidates = join_adds_to_campaigns(adds, calendar, OFF_SITE)
    return lookup_join(
        candidates, person_tags, ["unionId", "wecom_tag"], "left_semi", skew_probe=adds
    )


def in_store_adds(
    adds: DataFrame, off_site_df: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return contact adds by people with no off-site add in the same sub-campaign. Anonymous adds are always kept."""
    candidates = join_adds_to_campaigns(adds, calendar, IN_STORE)
    return lookup_join(
        candidates,
        off_site_df.select(*_PERSON_CAMPAIGN_KEY),
        _PERSON_CAMPAIGN_KEY,
        "left_anti",
        skew_probe=adds,
    )
