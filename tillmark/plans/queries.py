"""Entry points that build the reports, their base tables and their variants from a folder of source tables.

Queries that write output accept a ``target``, which defaults to a new shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import events, orders, people, registrations, reports, transactions
from tillmark.plans.transactions import NewMemberRule
from tillmark.run import Run
from tillmark.scratch import output_folder, scratch_scope
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources


def campaign_traffic_daily(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish and return visitors per store and day, labelled with each in-store campaign."""
    return reports.TRAFFIC.publish(
        Sources(spark, data_dir), output_folder(spark, target), run or Run()
    ).read()


def campaign_transactions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish and return sales and units per campaign order, for new and existing members."""
    return reports.TRANSACTIONS.publish(
        Sources(spark, data_dir), output_folder(spark, target), run or Run()
    ).read()


def campaign_contact_adds(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish and return store contact adds during campaigns, by venue."""
    return reports.CONTACT_ADDS.publish(
        Sources(spark, data_dir), output_folder(spark, target), run or Run()
    ).read()


def campaign_registrations(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish and return campaign registrants with their orders and conversion flag."""
    return reports.REGISTRATIONS.publish(
        Sources(spark, data_dir), output_folder(spark, target), run or Run()
    ).read()


def publish_new_member_cohort(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the new member cohort, overwriting any table at ``target`` regardless of its schema."""
    sources = Sources(spark, data_dir)
    sources.check("members", "campaign_calendar")
    cohort_table = PublishedTable(spark, output_folder(spark, target))
    cohort_table.create_or_replace(
        people.new_member_cohort(sources.members, sources.campaign_calendar)
    )
    return cohort_table.read()


def contact_add_events(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return all contact adds, in a campaign or not, with payload fields, member id and current tag."""
    sources = Sources(spark, data_dir)
    return events.resolved_contact_adds(
        sources.event_log, sources.identities, sources.contact_tags, run or Run()
    )


def registration_events(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return all registrations, in a campaign or not, with union id, current tag and member record."""
    sources = Sources(spark, data_dir)
    return events.resolved_registrations(
        sources.event_log,
        sources.identities,
        sources.contact_tags,
        sources.members,
        run or Run(),
    )


def campaign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per campaign order at either venue, with the buyer's first paid date."""
    sources = Sources(spark, data_dir)
    return orders.orders_in_campaigns(sources.order_lines, sources.campaign_calendar)


def sort_campaign_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all campaign orders to files that are globally sorted when read in file name order."""
    export_table = PublishedTable(spark, output_folder(spark, target))
    with scratch_scope():
        export_table.replace_rows(
            orders.sorted_orders(campaign_orders(spark, data_dir))
        )
    return export_table.read().orderBy("sort_rank", "original_order_id")


def window_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each member's orders within a sub-campaign by paid time."""
    sources = Sources(spark, data_dir)
    return orders.purchase_ranks(sources.order_lines, sources.campaign_calendar)


def semi_repeat_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaign orders of members who paid on more than one day of any sub-campaign."""
    return orders.repeat_shopper_orders(campaign_orders(spark, data_dir))


def agg_member_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct member orders and shoppers per sub-campaign and venue."""
    sources = Sources(spark, data_dir)
    windows = transactions.selling_windows(
        sources.campaign_calendar, sources.legacy_calendar
    )
    return transactions.member_order_counts(sources.order_lines, windows)


def agg_registrant_count(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Count distinct registrants per venue and overall, for reconciliation with other systems."""
    return registrations.registrant_counts(
        registrations.registrant_outcomes(Sources(spark, data_dir), run or Run())
    )


def new_shopper_offsite_only(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compare new and existing members at off-site stands, counting only off-site registrants as new."""
    sources = Sources(spark, data_dir)
    registrants = registrations.off_site_registrants(sources, run or Run())
    return transactions.off_site_member_split(
        sources.order_lines, sources.campaign_calendar, registrants
    )


def new_shopper_same_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and existing members, counting a member as new only at their registration store."""
    return _member_split(Sources(spark, data_dir), NewMemberRule.SAME_STORE)


def new_shopper_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and existing members, counting an in-store buyer as new only on their signup date."""
    return _member_split(Sources(spark, data_dir), NewMemberRule.SAME_DAY)


def _member_split(sources: Sources, rule: NewMemberRule) -> DataFrame:
    report = transactions.transactions_report(
        sources.order_lines,
        sources.members,
        sources.campaign_calendar,
        sources.legacy_calendar,
        rule,
    )
    return transactions.new_member_split(report)
