"""Control totals for each report measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from tillmark.functions.measures import (
    is_effective,
    money_total,
    net_sales,
    reported_sales,
    total,
)
from tillmark.plans.lines import attribute_lines, sale_lines
from tillmark.plans.orders import first_paid_dates
from tillmark.plans.people import member_links
from tillmark.plans.traffic import store_day_traffic
from tillmark.plans.transactions import transactions_report
from tillmark.sources.tables import Sources


def traffic_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor counts per store and day, summed across door counters."""
    return store_day_traffic(Sources(spark, data_dir).store_daily)


def sales_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sales net of returns and its reported sales, which are null if the order has no amounts."""
    lines_by_order = sale_lines(Sources(spark, data_dir).order_lines).groupBy(
        "original_order_id"
    )
    return lines_by_order.agg(
        net_sales().alias("net_sales"), reported_sales().alias("reported_sales")
    )


def sales_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member sales per sub-campaign, in total and split by new and existing members."""
    sales_aggs = (
        money_total(name).alias(name)
        for name in ("mbr_sales", "new_mbr_sales", "existing_mbr_sales")
    )
    return (
        _build_transactions_report(spark, data_dir)
        .groupBy("sub_event_name")
        .agg(*sales_aggs)
    )


def units_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold to members net of returns per sub-campaign, in total and split by new and existing members."""
    unit_aggs = (
        total(name).alias(name)
        for name in ("pieces", "new_mbr_pieces", "existing_mbr_pieces")
    )
    return (
        _build_transactions_report(spark, data_dir)
        .groupBy("sub_event_name")
        .agg(*unit_aggs)
    )


def shoppers_per_sub_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of member ids with an effective order per sub-campaign, across both venues."""
    sources = Sources(spark, data_dir)
    shopper_count = count_distinct(when(is_effective(), col("crm_member_id"))).alias(
        "shoppers"
    )
    return (
        attribute_lines(sale_lines(sources.order_lines), sources.campaign_calendar)
        .groupBy("sub_event_name")
        .agg(shopper_count)
    )


def first_paid_date_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest payment date per member number and sub-campaign."""
    sources = Sources(spark, data_dir)
    return first_paid_dates(sources.order_lines, sources.campaign_calendar)


def distinct_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of tracking id and member number."""
    return member_links(Sources(spark, data_dir).identities)


def _build_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return transactions_report(
        sources.order_lines,
        sources.members,
        sources.campaign_calendar,
        sources.legacy_calendar,
    )
