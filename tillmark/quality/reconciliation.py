"""Reconcile related totals across the reports and their sources."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillmark.functions.measures import MONEY, is_effective, money_total, net_sales
from tillmark.operators.compare import DELETE, INSERT, compare_versions
from tillmark.plans.contacts import adds_in_campaigns, assign_venues
from tillmark.plans.events import completed_events
from tillmark.plans.lines import attribute_lines, sale_lines
from tillmark.plans.people import join_member_links, members_with_number
from tillmark.run import Run
from tillmark.sources.tables import Sources
from tillmark.vocabulary import REGISTRATION


def reconcile_sales(
    sources: Sources, transactions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compare order line sales with the transactions and registrations report totals, per sub-campaign.

    The transactions report differs from the lines because of the legacy calendar and duplicate lookup
    rows. The registrations report includes only registrants' effective orders, once per registration.
    """
    is_member = col("member_number").isNotNull()
    line_totals = (
        attribute_lines(sale_lines(sources.order_lines), sources.campaign_calendar)
        .groupBy("sub_event_name")
        .agg(
            net_sales().alias("line_sales"),
            net_sales(~is_effective()).alias("non_effective_sales"),
            net_sales(is_effective() & ~is_member).alias("guest_sales"),
            net_sales(is_effective() & is_member).alias("member_sales"),
        )
    )
    totals = [
        line_totals,
        transactions.groupBy("sub_event_name").agg(
            money_total("sales").alias("transactions_sales")
        ),
        registrations.groupBy("sub_event_name").agg(
            money_total("sales").alias("registrations_sales")
        ),
    ]
    sub_campaigns = sources.campaign_calendar.select("sub_event_name").union(
        sources.legacy_calendar.select("sub_event_name")
    )
    joined = reduce(
        lambda left, right: left.join(right, "sub_event_name", "left"),
        totals,
        sub_campaigns.dropna().distinct(),
    )
    return joined.fillna(0).withColumns(
        {
            "transactions_gap": (col("transactions_sales") - col("line_sales")).cast(
                MONEY
            ),
            "registrations_gap": (
                col("registrations_sales") - col("member_sales")
            ).cast(MONEY),
        }
    )


def reconcile_registrations(
    members: DataFrame,
    event_log: DataFrame,
    identities: DataFrame,
    tracked_since: date,
    run: Run,
) -> DataFrame:
    """Return members whose first join date and first tracked registration date differ, with the reason.

    Only members with either date between ``tracked_since`` and the day before the run are included.
    """
    join_dates = (
        members_with_number(members)
        .groupBy("member_number")
        .agg(
            F.min("join_time").cast("date").alias("join_date"),
            lit(True).alias("has_record"),
        )
    )
    registrations = completed_events(event_log, REGISTRATION, run)
    tracked_dates = (
        join_member_links(
            identities,
            registrations.groupBy("gio_id").agg(F.min("event_time").alias("first")),
            "gio_id",
        )
        .groupBy("member_number")
        .agg(F.min("first").cast("date").alias("tracked_date"))
    )
    join_date = col("join_date")
    tracked_date = col("tracked_date")
    joined_in_range, tracked_in_range = (
        (day >= tracked_since) & (day < run.day) for day in (join_date, tracked_date)
    )
    status = (
        when(isnull("has_record"), "no_member")
        .when(join_date.isNull(), "no_join_time")
        .when(tracked_date.isNull(), "not_tracked")
        .otherwise("other_day")
    )
    return (
        join_dates.join(tracked_dates, "member_number", "full")
        .filter(
            (joined_in_range | tracked_in_range) & ~join_date.eqNullSafe(tracked_date)
        )
        .select("member_number", status.alias("status"), join_date, tracked_date)
    )


def zone_shift(sources: Sources, run: Run, local_zone: str) -> DataFrame:
    """Compare the contact-add report built with UTC dates against one built with ``local_zone`` dates.

    Both versions cover the same calendar dates, and their events are compared as instants.
    """
    calendar = sources.campaign_calendar

    def build_report(zone: str) -> DataFrame:
        contact_adds = adds_in_campaigns(
            sources.event_log, sources.identities, calendar, Run(run.time, zone)
        )
        return assign_venues(contact_adds, sources.contact_tags, calendar).drop(
            "event_time"
        )

    utc_report = build_report("UTC")
    local_report = build_report(local_zone)
    change_type = col("row_change")
    return (
        compare_versions(utc_report, local_report, utc_report.columns)
        .groupBy("sub_event_name", "event_store_type")
        .agg(
            count_if(change_type != INSERT).alias("utc_rows"),
            count_if(change_type != DELETE).alias("local_rows"),
            count_if(change_type == DELETE).alias("only_utc"),
            count_if(change_type == INSERT).alias("only_local"),
        )
    )
