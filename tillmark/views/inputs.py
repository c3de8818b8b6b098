"""Views of the reports' input rows after each scan and filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from tillmark.functions.clock import is_completed, audit_columns
from tillmark.functions.measures import is_effective
from tillmark.operators.calendar import END, START, campaign_windows, in_window
from tillmark.plans.lines import POS_JOIN_KEYS, join_lines_to_windows, sale_lines
from tillmark.plans.people import identity_values
from tillmark.plans.traffic import (
    filter_reportable_counts,
    store_day_traffic,
    traffic_rows,
)
from tillmark.run import Run
from tillmark.scratch import output_folder
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources
from tillmark.vocabulary import (
    MEMBER_LINK,
    OFF_SITE,
    REGISTRATION,
    TRAFFIC_REPORT_START,
)


def validated_source_table(
    spark: SparkSession, data_dir: str, table: str = "members"
) -> DataFrame:
    """Validate that a source table's files have its declared columns, then read those columns."""
    sources = Sources(spark, data_dir)
    sources.check(table)
    return sources.table(table)


def events_by_type(
    spark: SparkSession, data_dir: str, event_key: str = REGISTRATION
) -> DataFrame:
    """Return the raw events of one type, including duplicates."""
    return Sources(spark, data_dir).event_log.filter(col("event_key") == event_key)


def venue_calendar_usage(
    spark: SparkSession, data_dir: str, venue: str | None = OFF_SITE
) -> DataFrame:
    """Return each calendar row for ``venue`` (all venues if None) with the number of sale lines it covers."""
    sources = Sources(spark, data_dir)
    calendar = sources.campaign_calendar
    venue_calendar = (
        calendar if venue is None else calendar.filter(col("event_store_type") == venue)
    )
    venue_calendar = venue_calendar.withColumn(
        "coverage", struct(*POS_JOIN_KEYS, START, END)
    )
    windows = (
        campaign_windows(venue_calendar)
        .select("coverage", *POS_JOIN_KEYS.values(), START, END)
        .distinct()
    )
    counts = (
        join_lines_to_windows(sale_lines(sources.order_lines), windows)
        .groupBy("coverage")
        .agg(count("*").alias("lines"))
    )
    return (
        venue_calendar.join(counts, "coverage", "left")
        .drop("coverage")
        .fillna({"lines": 0})
    )


def linked_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw member ids linked to each tracking id, including duplicates."""
    return identity_values(
        Sources(spark, data_dir).identities, MEMBER_LINK, "crm_member_id"
    )


def counted_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose type counts as a sale."""
    return sale_lines(Sources(spark, data_dir).order_lines).drop("member_number")


def reported_counter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable counter rows, dropping those whose distributor is excluded or unknown."""
    return filter_reportable_counts(Sources(spark, data_dir).store_daily)


def counter_rows_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable counter rows on or after the traffic report's start date."""
    return reported_counter_rows(spark, data_dir).filter(
        col("date_id") >= TRAFFIC_REPORT_START
    )


def traffic_rows_with_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the counter rows used in the traffic analyses, with the store each is attributed to."""
    return traffic_rows(Sources(spark, data_dir).store_daily)


def lines_paid_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effective campaign lines paid within the window, which can count as a registrant's conversion."""
    sources = Sources(spark, data_dir)
    lines = join_lines_to_windows(
        sale_lines(sources.order_lines), campaign_windows(sources.campaign_calendar)
    )
    paid_lines = lines.filter(is_effective() & in_window(col("order_paid_time")))
    return paid_lines.select(
        "sub_event_name", "original_order_id", "line_no", "date_id", "order_paid_time"
    )


def events_of_completed_days(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the raw events that occurred before the run date."""
    run = run or Run()
    return (
        Sources(spark, data_dir)
        .event_log.filter(is_completed(run))
        .select("event_id", "event_key", "event_time")
    )


def members_without_join_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member records with an id but no join time, which cannot be attributed to a campaign."""
    return Sources(spark, data_dir).members.filter(
        isnotnull("member_detail_id") & isnull("join_time")
    )


def store_traffic_with_audit_columns(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return traffic per store and day with the run's audit columns."""
    return store_day_traffic(Sources(spark, data_dir).store_daily).withColumns(
        audit_columns(run or Run())
    )


def publish_store_traffic(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the target table with traffic per store and day, including audit columns, and read it back."""
    table = PublishedTable(spark, output_folder(spark, target))
    table.replace_rows(store_traffic_with_audit_columns(spark, data_dir, run or Run()))
    return table.read()
