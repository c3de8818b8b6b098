"""Views of the reports' intermediate tables: cohorts and per-venue results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.functions.ids import member_number
from tillmark.operators.calendar import CAMPAIGN_COLUMNS, campaign_windows, join_windows
from tillmark.plans import contacts, orders, people, registrations
from tillmark.plans.events import resolved_registrations
from tillmark.plans.lines import sale_lines
from tillmark.plans.transactions import order_metrics
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import IN_STORE, OFF_SITE

_REGISTRANT_COLUMNS = (
    "union_id",
    "member_detail_id",
    "join_time",
    "event_time",
    "eff_reg_store",
    "latest_wecom_channel_source",
)


def new_member_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that the transactions report counts as new, with the campaign they signed up under."""
    sources = Sources(spark, data_dir)
    return people.new_member_cohort(sources.members, sources.campaign_calendar)


def order_metrics_offsite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions report's off-site order metrics."""
    sources = Sources(spark, data_dir)
    windows = campaign_windows(sources.campaign_calendar, OFF_SITE)
    return order_metrics(
        sources.order_lines, windows, new_member_cohort(spark, data_dir)
    )


def order_metrics_instore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions report's in-store order metrics, which use the legacy calendar."""
    sources = Sources(spark, data_dir)
    windows = campaign_windows(sources.legacy_calendar, IN_STORE)
    return order_metrics(
        sources.order_lines, windows, new_member_cohort(spark, data_dir)
    )


def contact_adds_all(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return contact adds during in-store campaigns before they are split by venue, labelled ``all``."""
    sources = Sources(spark, data_dir)
    adds = contacts.join_adds_to_campaigns(
        _get_campaign_adds(sources, run or Run()), sources.campaign_calendar, IN_STORE
    )
    return adds.withColumn("event_store_type", lit("all")).select(
        *contacts.CONTACT_ADDS_SCHEMA
    )


def contact_adds_offsite(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the contact adds attributed to an off-site stand."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    stand_adds = contacts.off_site_adds(
        _get_campaign_adds(sources, run),
        sources.contact_tags,
        sources.campaign_calendar,
    )
    return stand_adds.select(*contacts.CONTACT_ADDS_SCHEMA)


def contact_adds_instore(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return in-store contact adds, excluding people attributed to the off-site stand."""
    sources = Sources(spark, data_dir)
    adds = _get_campaign_adds(sources, run or Run())
    calendar = sources.campaign_calendar
    in_store_adds = contacts.in_store_adds(
        adds, contacts.off_site_adds(adds, sources.contact_tags, calendar), calendar
    )
    return in_store_adds.select(*contacts.CONTACT_ADDS_SCHEMA)


def registrations_offsite(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return registrations attributed to an off-site stand, including duplicates from replays and join fan-out."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    events = resolved_registrations(
        sources.event_log,
        sources.identities,
        sources.contact_tags,
        sources.members,
        run,
    )
    windows = campaign_windows(sources.campaign_calendar, OFF_SITE)
    return (
        join_windows(events, windows, people.REGISTRATION_STORE_JOIN_KEYS, "event_time")
        .filter(col("latest_wecom_channel_source") == col("wecom_tag"))
        .select(
            "event_store_type",
            *CAMPAIGN_COLUMNS,
            "event_reg_store_code",
            *_REGISTRANT_COLUMNS
        )
        .withColumns(registrations.membership_flags())
    )


def campaign_window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who signed up during a campaign at its registration store, whether or not it has a selling store."""
    sources = Sources(spark, data_dir)
    signups = people.joined_in_campaign(sources.members, sources.campaign_calendar)
    member_columns = [
        "member_detail_id",
        col("join_date").alias("join_time"),
        "eff_reg_store",
    ]
    return signups.select(
        *CAMPAIGN_COLUMNS, "event_reg_store_code", *member_columns
    ).distinct()


def registrations_instore(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the campaign signups with no off-site registration."""
    return (
        _get_in_store_registrants(Sources(spark, data_dir), run or Run())
        .withColumn("latest_wecom_channel_source", lit(None).cast("string"))
        .select("event_store_type", *CAMPAIGN_COLUMNS, *_REGISTRANT_COLUMNS)
        .withColumns(registrations.membership_flags())
    )


def first_campaign_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first paid date per sub-campaign and raw member id. Guests and void orders share a null id."""
    sources = Sources(spark, data_dir)
    lines = orders.nullify_void_ids(
        orders.campaign_lines(
            sale_lines(sources.order_lines), sources.campaign_calendar
        )
    )
    first_date = F.min("order_paid_time").alias("initial_order_paid_time")
    return lines.groupBy("sub_event_name", "crm_member_id").agg(first_date)


def conversion_instore(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return in-store registrants with their campaign orders at either venue."""
    sources = Sources(spark, data_dir)
    registrants = materialize(
        _get_in_store_registrants(sources, run or Run()), "registrants"
    )
    return registrations.with_conversions(
        registrants, sources.order_lines, sources.campaign_calendar
    )


def conversion_offsite(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return off-site registrations, including duplicates, with the member's campaign orders at either venue."""
    sources = Sources(spark, data_dir)
    stand_registrations = materialize(
        registrations_offsite(spark, data_dir, run), "registrants"
    )
    registrants = stand_registrations.withColumn(
        "member_number", member_number("member_detail_id")
    )
    return registrations.with_conversions(
        registrants, sources.order_lines, sources.campaign_calendar
    )


def _get_campaign_adds(sources: Sources, run: Run) -> DataFrame:
    return contacts.adds_in_campaigns(
        sources.event_log, sources.identities, sources.campaign_calendar, run
    )


def _get_in_store_registrants(sources: Sources, run: Run) -> DataFrame:
    stand_registrants = registrations.off_site_registrants(sources, run)
    return registrations.in_store_registrants(
        sources.members, sources.campaign_calendar, stand_registrants
    )
