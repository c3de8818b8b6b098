"""The registration report: who registered during a campaign, at which venue, and whether they converted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exists,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillmark.functions.ids import flag
from tillmark.functions.measures import MONEY, total
from tillmark.operators.calendar import (
    CAMPAIGN_SCHEMA,
    campaign_windows,
    in_window,
    join_windows,
)
from tillmark.operators.joins import attach_details, fan_out_join, lookup_join
from tillmark.plans.events import completed_events
from tillmark.plans.orders import SHOPPER_KEY, member_campaign_orders
from tillmark.plans.people import (
    REGISTRATION_STORE_JOIN_KEYS,
    identity_values,
    joined_in_campaign,
    linked_member_numbers,
    members_with_number,
    stand_tags,
)
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import OFF_SITE, REGISTRATION, UNION_LINK, VENUES

_REGISTRANT_SCHEMA = {
    "event_store_type": "string",
    **CAMPAIGN_SCHEMA,
    "union_id": "string",
    "member_detail_id": "string",
    "join_time": "timestamp_ntz",
    "event_time": "timestamp_ntz",
    "eff_reg_store": "string",
}

REGISTRATIONS_SCHEMA = {
    **_REGISTRANT_SCHEMA,
    "original_order_id": "string",
    "order_paid_time": "date",
    "initial_order_paid_time": "date",
    "sales": MONEY,
    "is_member": "int",
    "is_event_new_member": "int",
    "is_0_1_shopper": "int",
}


def registrations_report(sources: Sources, run: Run) -> DataFrame:
    """Return one row per registrant and campaign order, or a single row for a registrant with no orders."""
    return with_conversions(
        campaign_registrants(sources, run),
        sources.order_lines,
        sources.campaign_calendar,
    )


def campaign_registrants(sources: Sources, run: Run) -> DataFrame:
    """Return the distinct registrants of both venues with their ``member_number``, materialized for cheap reuse."""
    signups = _joiners(sources.members, sources.campaign_calendar)
    registrants = materialize(
        signups.unionByName(off_site_registrants(sources, run)), "registrants"
    )
    return _not_also_at_stand(
        registrants,
        registrants.filter(col("event_store_type") == OFF_SITE),
        skew_probe=registrants,
    )


def off_site_registrants(sources: Sources, run: Run) -> DataFrame:
    """Return tracked registrations during an off-site stand's window by members of its store who have its tag.

    Matching uses the event time, so an existing member who registers again is included.
    """
    raw_events = completed_events(sources.event_log, REGISTRATION, run).select(
        "gio_id", "event_time"
    )
    tagged_registrations = fan_out_join(
        raw_events.distinct(),
        _members_with_stand_tags(sources),
        "gio_id",
        skew_probe=raw_events,
        lookup_probe=linked_member_numbers(sources.identities),
        distinct=True,
    )
    off_site_windows = campaign_windows(sources.campaign_calendar, OFF_SITE)
    return (
        join_windows(
            tagged_registrations,
            off_site_windows,
            REGISTRATION_STORE_JOIN_KEYS,
            "event_time",
        )
        .filter(col("tag_held") == col("wecom_tag"))
        .select(*_REGISTRANT_SCHEMA, "member_number")
        .distinct()
    )


def _members_with_stand_tags(sources: Sources) -> DataFrame:
    """Return member records for tracking ids with an off-site stand tag. The tag join is selective, so it runs first."""
    person_tags = stand_tags(
        sources.contact_tags, sources.campaign_calendar, "union_id"
    ).distinct()
    union_ids = identity_values(sources.identities, UNION_LINK, "union_id")
    member_numbers = linked_member_numbers(sources.identities)
    tagged_ids = lookup_join(
        union_ids, person_tags.withColumnRenamed("wecom_tag", "tag_held"), ["union_id"]
    )
    linked_df = fan_out_join(
        member_numbers, tagged_ids, "gio_id", lookup_probe=union_ids, distinct=True
    )
    return fan_out_join(
        linked_df,
        members_with_number(sources.members),
        "member_number",
        skew_probe=member_numbers,
        distinct=True,
    )


def in_store_registrants(
    members: DataFrame, calendar: DataFrame, off_site_df: DataFrame
) -> DataFrame:
    """Return members who signed up during a campaign and are not off-site registrants of any campaign."""
    return _not_also_at_stand(
        _joiners(members, calendar),
        off_site_df,
        skew_probe=members_with_number(members),
    )


def _joiners(members: DataFrame, calendar: DataFrame) -> DataFrame:
    signups = as_untracked_registrations(joined_in_campaign(members, calendar))
    return signups.select(*_REGISTRANT_SCHEMA, "member_number").distinct()


def _not_also_at_stand(
    registrants: DataFrame, off_site_df: DataFrame, skew_probe: DataFrame
) -> DataFrame:
    off_site_members = off_site_df.select("member_number")
    is_in_store = col("event_store_type") != OFF_SITE
    return lookup_join(
        registrants,
        off_site_members,
        ["member_number"],
        "left_anti",
        is_in_store,
        skew_probe,
    )


def as_untracked_registrations(members: DataFrame) -> DataFrame:
    """Convert member records to registrations with null union id and event time, and ``join_time`` at midnight."""
    return members.withColumns(
        {
            "union_id": lit(None).cast("string"),
            "join_time": col("join_time").cast("date").cast("timestamp_ntz"),
            "event_time": lit(None).cast("timestamp_ntz"),
        }
    )


def membership_flags() -> dict[str, Column]:
    """Return flags for whether a registrant has a member id and whether they signed up in the campaign window."""
    return {
        "is_member": flag(isnotnull("member_detail_id")),
        "is_event_new_member": flag(in_window(col("join_time"))),
    }


def with_conversions(
    registrants: DataFrame, order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each registrant to their orders at either venue of the sub-campaign and add the report's flags.

    ``is_0_1_shopper`` marks an order paid within the registrant's own window. Orders are duplicated for
    every registration of the member, so ``sales`` must not be summed across registrations.
    ``registrants`` is read twice, because it also filters the orders before aggregation.
    """
    orders = member_campaign_orders(order_lines, calendar, registrants)
    joined_df = attach_details(
        registrants,
        orders,
        SHOPPER_KEY,
        initial_order_paid_time=F.min("order_paid_time"),
    )
    is_converted = flag(in_window(col("order_paid_time")))
    return joined_df.withColumns(
        {**membership_flags(), "is_0_1_shopper": is_converted}
    ).select(*REGISTRATIONS_SCHEMA)


def registrant_outcomes(sources: Sources, run: Run) -> DataFrame:
    """Aggregate the report per registrant: ``report_rows``, total ``sales`` and whether any order converted.

    Report totals are computed from this to avoid the registration-by-order fan-out
    for members with many registrations and many orders.
    """
    registrants = campaign_registrants(sources, run)
    order_totals = (
        member_campaign_orders(
            sources.order_lines, sources.campaign_calendar, registrants
        )
        .groupBy(*SHOPPER_KEY)
        .agg(
            count("*").alias("report_rows"),
            F.sum("sales").alias("sales"),
            collect_set("order_paid_time").alias("paid_days"),
        )
    )
    return (
        lookup_join(registrants, order_totals, SHOPPER_KEY, "left")
        .fillna({"report_rows": 1})
        .withColumn("is_0_1_shopper", flag(exists("paid_days", in_window)))
        .drop("paid_days")
    )


def registrant_counts(outcomes: DataFrame) -> DataFrame:
    """Count report rows, distinct registrants and distinct converted registrants for each venue and for ``all``."""
    venue_filters = {venue: col("event_store_type") == venue for venue in VENUES} | {
        "all": lit(True)
    }

    def sum_metrics(condition: Column) -> Column:
        row_count, conversions = (
            F.sum(when(condition, col(name)))
            for name in ("report_rows", "is_0_1_shopper")
        )
        return struct(row_count.alias("rows"), conversions.alias("conversions"))

    member_totals = outcomes.groupBy("member_detail_id").agg(
        *(sum_metrics(venue_filters[name]).alias(name) for name in venue_filters)
    )
    has_member_id = col("member_detail_id").isNotNull()
    venue_metrics = [
        struct(
            lit(name).alias("event_store_type"),
            total(col(name)["rows"]).alias("report_rows"),
            count_if(has_member_id & (col(name)["rows"] > 0)).alias("registrants"),
            count_if(has_member_id & (col(name)["conversions"] > 0)).alias("converted"),
        )
        for name in venue_filters
    ]
    return member_totals.agg(array(*venue_metrics).alias("figures")).select(
        inline("figures")
    )
