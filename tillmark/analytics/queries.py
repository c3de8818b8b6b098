"""Analytics queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.analytics import (
    adjustments,
    baskets,
    campaigns,
    funnels,
    identity,
    invitations,
    members,
    stores,
    touches,
)
from tillmark.plans.registrations import campaign_registrants, registrant_outcomes
from tillmark.plans.reports import CONTACT_ADDS, TRAFFIC, TRANSACTIONS
from tillmark.run import Run
from tillmark.sources.tables import Sources


def campaign_scorecard(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Summarise visitors, contacts, registrants, conversions, orders and sales per sub-campaign."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return campaigns.build_scorecard(
        sources.campaign_calendar,
        traffic=TRAFFIC.rows(sources, run),
        transactions=TRANSACTIONS.rows(sources, run),
        contacts=CONTACT_ADDS.rows(sources, run),
        registrations=registrant_outcomes(sources, run),
    )


def campaign_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up campaign sales without double-counting order lines in subtotals."""
    sources = Sources(spark, data_dir)
    return campaigns.build_sales_rollup(sources.order_lines, sources.campaign_calendar)


def campaign_daily_pacing(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute daily sales and newly reached shoppers per sub-campaign, including days with no sales."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return campaigns.compute_daily_pacing(
        sources.order_lines, sources.campaign_calendar, run.day
    )


def venue_cross_shopping(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Report where each venue's registrants made their subsequent purchases."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return campaigns.compute_cross_shopping(
        campaign_registrants(sources, run),
        sources.order_lines,
        sources.campaign_calendar,
    )


def campaign_top_scan_codes(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return each campaign's top ten scan codes by contacts acquired."""
    sources = Sources(spark, data_dir)
    return campaigns.get_top_scan_codes(
        sources.event_log, sources.campaign_calendar, run or Run()
    )


def campaign_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least three campaign orders at a venue."""
    sources = Sources(spark, data_dir)
    return baskets.find_frequent_pairs(sources.order_lines, sources.campaign_calendar)


def campaign_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's share of units sold in a campaign with its non-campaign baseline."""
    sources = Sources(spark, data_dir)
    return baskets.compute_product_lift(sources.order_lines, sources.campaign_calendar)


def campaign_associate_results(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute contacts acquired and their registration rate per associate and sub-campaign."""
    sources = Sources(spark, data_dir)
    return funnels.compute_associate_metrics(
        sources.event_log, sources.campaign_calendar, run or Run()
    )


def campaign_returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute later returns to the sub-campaign of the original sale."""
    sources = Sources(spark, data_dir)
    return adjustments.attribute_returns(sources.order_lines, sources.campaign_calendar)


def overlap_apportioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate sales across overlapping sub-campaigns, exact to the cent."""
    sources = Sources(spark, data_dir)
    return adjustments.apportioned_sales(sources.order_lines, sources.campaign_calendar)


def store_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders per visitor for each store, on both campaign and non-campaign days."""
    sources = Sources(spark, data_dir)
    return stores.compute_daily_conversion(
        sources.store_daily, sources.order_lines, sources.campaign_calendar
    )


def campaign_traffic_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic during each sub-campaign with the store's same-weekday baseline from earlier weeks."""
    sources = Sources(spark, data_dir)
    return stores.compute_traffic_lift(sources.store_daily, sources.campaign_calendar)


def campaign_sales_vs_control(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate each sub-campaign's sales lift per store, using stores without a campaign as the control."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return stores.compare_sales_to_control(
        sources.order_lines, sources.campaign_calendar, run.day
    )


def campaign_pull_forward(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate incremental sales per sub-campaign and store, net of any dip in the next period of equal length."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return stores.compute_pull_forward(
        sources.order_lines, sources.campaign_calendar, run.day
    )


def contact_adds_tag_at_event(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Resolve each campaign contact add's venue from both the tag at event time and the current tag."""
    return funnels.resolve_venues_at_event_time(Sources(spark, data_dir), run or Run())


def contact_to_purchase_funnel(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Count people per sub-campaign at each funnel stage: contact add, registration and purchase."""
    return funnels.build_purchase_funnel(Sources(spark, data_dir), run or Run())


def last_touch_attribution(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Attribute each member order to the buyer's last contact add in the thirty days before payment."""
    sources = Sources(spark, data_dir)
    orders = touches.aggregate_member_orders(sources.order_lines)
    adds = touches.get_contact_touches(sources.event_log, run or Run())
    return touches.attribute_last_touch(orders, adds, sources.identities)


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Attribute orders and sales to scan codes, splitting each order across the buyer's recent contact adds."""
    sources = Sources(spark, data_dir)
    orders = touches.aggregate_member_orders(sources.order_lines)
    adds = touches.get_contact_touches(sources.event_log, run or Run())
    return touches.attribute_time_decay(orders, adds, sources.identities)


def campaign_shopper_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sub-campaign's shoppers into first-time, reactivated and already active."""
    sources = Sources(spark, data_dir)
    return members.segment_shoppers_by_lifecycle(
        sources.order_lines, sources.campaign_calendar
    )


def days_to_first_purchase(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate time to first purchase for each campaign's new members, treating non-buyers as censored."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return members.compute_first_purchase_curve(
        sources.members, sources.order_lines, sources.campaign_calendar, run.day
    )


def campaign_cohort_retention(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute retention and sales of each campaign's new members by thirty-day period since signup."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return members.compute_cohort_retention(
        sources.members, sources.order_lines, sources.campaign_calendar, run.day
    )


def member_profile(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build one profile record per member from all sources."""
    return members.build_member_profiles(Sources(spark, data_dir), run or Run())


def member_rfm_scores(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Score each purchasing member from 1 to 5 on recency, frequency and spend."""
    run = run or Run()
    return members.compute_rfm_scores(Sources(spark, data_dir).order_lines, run.day)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracking ids into people or households by following shared ids transitively."""
    return identity.cluster_tracking_ids(Sources(spark, data_dir).identities)


def recruits_already_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sub-campaign's new members whose household already had a membership."""
    sources = Sources(spark, data_dir)
    return identity.count_existing_household_signups(
        sources.members, sources.identities, sources.campaign_calendar
    )


def invitation_test_results(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate each campaign's incremental spend per invited member versus the holdout, with its standard error."""
    sources = Sources(spark, data_dir)
    run = run or Run()
    outcomes = invitations.compute_trial_outcomes(
        sources.campaign_invitations, sources.order_lines, run.day
    )
    return invitations.estimate_invitation_effects(outcomes, "event_name")


def invitation_effects_by_audience(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate invitation effects across all campaigns, by contact route and whether the member recently bought."""
    sources = Sources(spark, data_dir)
    run = run or Run()
    outcomes = invitations.compute_trial_outcomes(
        sources.campaign_invitations, sources.order_lines, run.day
    )
    audiences = outcomes.withColumn("bought_before", col("earlier_spend") > 0)
    return invitations.estimate_invitation_effects(
        audiences, "contact_route", "bought_before"
    )
