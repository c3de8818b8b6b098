"""Views of each report join before aggregation, showing which rows matched."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.ids import member_number
from tillmark.operators.calendar import campaign_windows, join_windows
from tillmark.operators.joins import fan_out_join, lookup_join
from tillmark.plans import people
from tillmark.plans.events import (
    SCANNED_STORE_JOIN_KEYS,
    completed_events,
    contact_adds,
)
from tillmark.plans.lines import join_lines_to_windows, sale_lines
from tillmark.plans.orders import SHOPPER_KEY, first_paid_dates
from tillmark.plans.registrations import (
    as_untracked_registrations,
    off_site_registrants,
)
from tillmark.plans.traffic import COUNTER_STORE_JOIN_KEYS, filter_reportable_counts
from tillmark.run import Run
from tillmark.sources.tables import Sources
from tillmark.vocabulary import (
    IN_STORE,
    MEMBER_LINK,
    OFF_SITE,
    REGISTRATION,
    UNION_LINK,
)

_CAMPAIGN_ADD_KEY = ("event_id", "unionId", "sub_event_name")


def counter_rows_with_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join counter rows to in-store campaigns by store and date."""
    sources = Sources(spark, data_dir)
    windows = campaign_windows(sources.campaign_calendar, IN_STORE)
    joined = join_windows(
        filter_reportable_counts(sources.store_daily),
        windows,
        COUNTER_STORE_JOIN_KEYS,
        "date_id",
        "left",
    )
    return joined.select("counter_id", "date_id", "traffic_amt", "sub_event_name")


def adds_in_store_windows(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join contact adds to in-store campaigns by store and date."""
    sources = Sources(spark, data_dir)
    return _join_adds_to_venue_windows(sources, IN_STORE, run or Run()).select(
        *_CAMPAIGN_ADD_KEY
    )


def adds_with_stand_tag(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join contact adds to off-site stands by store and date, keeping rows where the person has the stand's tag."""
    sources = Sources(spark, data_dir)
    stand_tags = people.stand_tags(
        sources.contact_tags, sources.campaign_calendar, "unionId"
    )
    adds = _join_adds_to_venue_windows(sources, OFF_SITE, run or Run()).select(
        *_CAMPAIGN_ADD_KEY, "wecom_tag"
    )
    return lookup_join(adds, stand_tags, ["unionId", "wecom_tag"], "left_semi")


def adds_not_at_stand(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return in-store campaign contact adds, excluding people matched to the same sub-campaign's stand."""
    run = run or Run()
    join_keys = ["unionId", "sub_event_name"]
    stand_contacts = adds_with_stand_tag(spark, data_dir, run).select(*join_keys)
    return lookup_join(
        adds_in_store_windows(spark, data_dir, run),
        stand_contacts,
        join_keys,
        "left_anti",
    )


def adds_at_either_venue(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the deduplicated union of each sub-campaign's in-store and off-site contact adds."""
    run = run or Run()
    stand_adds = adds_with_stand_tag(spark, data_dir, run).select(*_CAMPAIGN_ADD_KEY)
    return (
        adds_in_store_windows(spark, data_dir, run).unionByName(stand_adds).distinct()
    )


def adds_with_tags(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Left join contact adds to all tags for the union id in their payload."""
    sources = Sources(spark, data_dir)
    adds = contact_adds(sources.event_log, run or Run(), ["unionId"]).select(
        "event_id", "unionId"
    )
    return fan_out_join(
        adds, people.tags_by_person(sources.contact_tags, "unionId"), "unionId", "left"
    )


def lines_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sale lines to calendar rows by store, POS terminal and business day."""
    sources = Sources(spark, data_dir)
    lines = join_lines_to_windows(
        sale_lines(sources.order_lines), campaign_windows(sources.campaign_calendar)
    )
    return lines.select(
        "original_order_id", "line_no", "date_id", *SHOPPER_KEY, "event_store_type"
    )


def lines_with_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join campaign lines to each of the buyer's join dates in the sub-campaign's new-member cohort."""
    sources = Sources(spark, data_dir)
    cohort = people.new_member_cohort(sources.members, sources.campaign_calendar)
    signups = cohort.select(
        member_number("member_detail_id").alias("member_number"),
        "sub_event_name",
        "join_date",
    )
    return lookup_join(lines_in_windows(spark, data_dir), signups, SHOPPER_KEY, "left")


def lines_with_first_paid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join campaign lines, effective or not, to the buyer's first paid date per sub-campaign and raw member id."""
    sources = Sources(spark, data_dir)
    first_dates = first_paid_dates(
        sources.order_lines, sources.campaign_calendar, per_spelling=True
    )
    return lookup_join(
        lines_in_windows(spark, data_dir), first_dates, SHOPPER_KEY, "left"
    )


def joiners_of_selling_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join member records to the campaigns they signed up under, keeping only campaigns with a selling store."""
    sources = Sources(spark, data_dir)
    signups = people.joined_in_campaign(sources.members, sources.campaign_calendar)
    return signups.dropna(subset="event_original_store_code").select(
        "member_detail_id", "join_date", "sub_event_name"
    )


def joiners_not_at_any_stand(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return campaign signups whose member number has no off-site registration in any campaign."""
    sources = Sources(spark, data_dir)
    signups = people.joined_in_campaign(sources.members, sources.campaign_calendar)
    stand_registrants = off_site_registrants(sources, run or Run()).select(
        "member_number"
    )
    return lookup_join(
        signups.select("member_detail_id", *SHOPPER_KEY),
        stand_registrants,
        ["member_number"],
        "left_anti",
    )


def registrations_with_union_ids(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Left join registrations to all union ids linked to their tracking id."""
    sources = Sources(spark, data_dir)
    events = completed_events(sources.event_log, REGISTRATION, run or Run()).select(
        "event_id", "gio_id"
    )
    return fan_out_join(
        events,
        people.identity_values(sources.identities, UNION_LINK, "union_id"),
        "gio_id",
        "left",
    )


def links_with_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join linked member ids to member records by member number, ignoring leading zeros."""
    sources = Sources(spark, data_dir)
    member_ids = people.identity_values(
        sources.identities, MEMBER_LINK, "crm_member_id"
    )
    parsed_ids = member_ids.withColumn("member_number", member_number("crm_member_id"))
    return fan_out_join(
        parsed_ids, people.members_with_number(sources.members), "member_number", "left"
    )


def joins_and_registrations(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the deduplicated union of campaign signups (day precision) and off-site registrations (second precision)."""
    sources = Sources(spark, data_dir)
    columns = [
        "sub_event_name",
        "union_id",
        "member_detail_id",
        "join_time",
        "event_time",
    ]
    signups = as_untracked_registrations(
        people.joined_in_campaign(sources.members, sources.campaign_calendar)
    )
    return (
        signups.select(*columns)
        .unionByName(off_site_registrants(sources, run or Run()).select(*columns))
        .distinct()
    )


def _join_adds_to_venue_windows(sources: Sources, venue: str, run: Run) -> DataFrame:
    adds = contact_adds(sources.event_log, run, ["store_codes", "unionId"])
    return join_windows(
        adds,
        campaign_windows(sources.campaign_calendar, venue),
        SCANNED_STORE_JOIN_KEYS,
        "event_time",
    )
