"""Event log parsing and identity resolution for contact adds and registrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.functions.clock import from_epoch, is_completed
from tillmark.functions.payload import with_payload_fields
from tillmark.operators.joins import fan_out_join
from tillmark.plans.people import (
    identity_values,
    linked_member_numbers,
    members_with_number,
    tags_by_person,
)
from tillmark.run import Run
from tillmark.vocabulary import (
    CONTACT_ADD,
    CONTACT_ADD_FIELDS,
    MEMBER_LINK,
    REGISTRATION,
    UNION_LINK,
)

SCANNED_STORE_JOIN_KEYS = {"store_codes": "event_reg_store_code"}


def completed_events(event_log: DataFrame, event_key: str, run: Run) -> DataFrame:
    """Return events of one type from before the run date, without deduplicating them.

    ``event_time`` becomes a timestamp in the run's time zone, and ``event_epoch`` keeps the epoch seconds.
    """
    events = event_log.filter((col("event_key") == event_key) & is_completed(run))
    epoch_seconds = col("event_time")
    return events.withColumns(
        {
            "event_epoch": epoch_seconds,
            "event_time": from_epoch(epoch_seconds, run.zone),
        }
    )


def contact_adds(event_log: DataFrame, run: Run, fields: Sequence[str]) -> DataFrame:
    """Return completed contact-add events, including duplicates, with the given payload fields as columns."""
    return with_payload_fields(completed_events(event_log, CONTACT_ADD, run), fields)


def resolved_contact_adds(
    event_log: DataFrame, identities: DataFrame, contact_tags: DataFrame, run: Run
) -> DataFrame:
    """Enrich all contact adds with payload fields, member id and current tag, one row per lookup match."""
    raw_events = completed_events(event_log, CONTACT_ADD, run).select(
        "gio_id", "event_key", "event_time", "attributes"
    )
    adds = with_payload_fields(raw_events, CONTACT_ADD_FIELDS)
    member_ids = identity_values(identities, MEMBER_LINK, "crm_member_id")
    resolved_df = fan_out_join(
        adds, member_ids, "gio_id", "left", skew_probe=raw_events
    ).drop("gio_id")
    return fan_out_join(
        resolved_df,
        tags_by_person(contact_tags, "unionId"),
        "unionId",
        "left",
        skew_probe=adds,
    )


def resolved_registrations(
    event_log: DataFrame,
    identities: DataFrame,
    contact_tags: DataFrame,
    members: DataFrame,
    run: Run,
) -> DataFrame:
    """Enrich all registrations with union id, current tag and member record, one row per lookup match."""
    events = completed_events(event_log, REGISTRATION, run).select(
        "gio_id", "event_key", "event_time"
    )
    union_ids = identity_values(identities, UNION_LINK, "union_id")
    member_numbers = linked_member_numbers(identities)
    tagged_ids = fan_out_join(
        union_ids, tags_by_person(contact_tags, "union_id"), "union_id", "left"
    )
    member_records = fan_out_join(
        member_numbers, members_with_number(members), "member_number", "left"
    )
    resolved_df = fan_out_join(
        events, tagged_ids, "gio_id", "left", lookup_probe=union_ids
    )
    return fan_out_join(
        resolved_df,
        member_records,
        "gio_id",
        "left",
        skew_probe=events,
        lookup_probe=member_numbers,
    ).select(
        "event_key",
        "event_time",
        "union_id",
        "gio_id",
        "latest_wecom_channel_source",
        "eff_reg_store",
        "join_time",
        "member_detail_id",
    )
