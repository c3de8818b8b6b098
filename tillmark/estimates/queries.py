"""Estimation queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.estimates import sampling, sketches
from tillmark.functions.ids import member_number
from tillmark.scratch import output_folder
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches of each sub-campaign's shoppers, and use them to estimate reach at every rollup level."""
    sources = Sources(spark, data_dir)
    sources.check("order_lines", "campaign_calendar")
    sketch_table = PublishedTable(spark, output_folder(spark, target))
    sketch_table.replace_rows(
        sketches.build_daily_reach_sketches(
            sources.order_lines, sources.campaign_calendar
        )
    )
    return sketches.estimate_reach(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shoppers shared by each pair of campaigns."""
    sources = Sources(spark, data_dir)
    return sketches.estimate_audience_overlap(
        sources.order_lines, sources.campaign_calendar
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per campaign and venue."""
    sources = Sources(spark, data_dir)
    return sketches.estimate_order_value_quantiles(
        sources.order_lines, sources.campaign_calendar
    )


def approx_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member numbers and tracking ids that appear in at least 1% of rows, such as house cards and kiosks."""
    sources = Sources(spark, data_dir)
    member_ids = sketches.find_frequent_ids(
        sources.order_lines.select(member_number("crm_member_id"))
    )
    tracking_ids = sketches.find_frequent_ids(sources.event_log.select("gio_id"))
    return member_ids.select(lit("member").alias("id_kind"), "*").union(
        tracking_ids.select(lit("tracking"), "*")
    )


def recruit_order_value_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average order value of each campaign's new members, with a 95% bootstrap confidence interval."""
    sources = Sources(spark, data_dir)
    buyers = sampling.recruit_buyers(
        sources.members, sources.order_lines, sources.campaign_calendar
    )
    return sampling.bootstrap_order_value_intervals(buyers)


def member_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a reproducible 10% random sample of each store's members as the next campaign's holdout."""
    return sampling.assign_holdout(Sources(spark, data_dir).members)
