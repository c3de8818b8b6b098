"""The traffic report and daily store traffic aggregates for downstream analyses."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, upper, weekday

from tillmark.operators.calendar import (
    CAMPAIGN_COLUMNS,
    campaign_windows,
    join_windows,
    join_distinct_labels,
    with_in_window_flag,
)
from tillmark.vocabulary import (
    IN_STORE,
    TRAFFIC_AGG_TYPE,
    TRAFFIC_REPORT_START,
    EXCLUDED_DISTRIBUTOR,
)

TRAFFIC_SCHEMA = {
    "event_name": "string",
    "sub_event_name": "string",
    "event_store_type": "string",
    "wecom_tag": "string",
    "event_start_dt": "date",
    "event_end_dt": "date",
    "event_brand_store_code": "string",
    "event_original_store_code": "string",
    "event_store_city": "string",
    "event_store_distributor_name": "string",
    "date_id": "date",
    "brand_store_code": "string",
    "traffic": "double",
}

# Despite the column name, a door counter's brand_store_code is a store code, not a POS code.
COUNTER_STORE_JOIN_KEYS = {"brand_store_code": "event_original_store_code"}
STORE_JOIN_KEYS = {"store": "event_original_store_code"}


def filter_reportable_counts(
    store_daily: DataFrame,
    agg_type: str = TRAFFIC_AGG_TYPE,
    excluded_distributor: str = EXCLUDED_DISTRIBUTOR,
) -> DataFrame:
    """Keep counter rows of the given aggregation type whose distributor is neither null nor excluded."""
    return store_daily.filter(
        (col("agg_type") == agg_type) & (col("distributor") != excluded_distributor)
    )


def traffic_report(
    store_daily: DataFrame,
    calendar: DataFrame,
    start_date: date = TRAFFIC_REPORT_START,
    agg_type: str = TRAFFIC_AGG_TYPE,
    excluded_distributor: str = EXCLUDED_DISTRIBUTOR,
) -> DataFrame:
    """Return visitors per store, day and active in-store campaign. Store-days with no campaign appear once.

    Overlapping campaigns each get full attribution, and a duplicated calendar row doubles its
    traffic. Counters are aggregated before the calendar join, so only store-days are shuffled.
    """
    store_days = (
        filter_reportable_counts(store_daily, agg_type, excluded_distributor)
        .filter(col("date_id") >= start_date)
        .groupBy("date_id", "brand_store_code")
        .agg(F.sum("traffic_amt").alias("visitors"))
    )
    windows = (
        campaign_windows(calendar, IN_STORE)
        .groupBy(*CAMPAIGN_COLUMNS, "event_store_city", "event_store_distributor_name")
        .agg(count("*").alias("copies"))
    )
    joined = join_windows(
        store_days, windows, COUNTER_STORE_JOIN_KEYS, "date_id", "left"
    )
    traffic = col("visitors").cast("double") * coalesce("copies", lit(1))
    return joined.withColumns(
        {"event_store_type": lit(IN_STORE), "traffic": traffic}
    ).select(*TRAFFIC_SCHEMA)


def traffic_rows(store_daily: DataFrame) -> DataFrame:
    """Return reportable rows with a date, amount and store code, adding the uppercased code as ``store``."""
    valid_rows = filter_reportable_counts(store_daily).dropna(
        subset=["date_id", "brand_store_code", "traffic_amt"]
    )
    return valid_rows.withColumn("store", upper("brand_store_code"))


def store_day_traffic(store_daily: DataFrame) -> DataFrame:
    """Sum ``traffic`` per ``store`` and ``date_id``. Days without a count are omitted, not zero-filled."""
    return (
        traffic_rows(store_daily)
        .groupBy("store", "date_id")
        .agg(F.sum("traffic_amt").alias("traffic"))
    )


def same_weekday_window(partition_col: str, weeks: int) -> WindowSpec:
    """Build a window over a store's or counter's daily rows for the same weekday in the preceding ``weeks``."""
    same_weekday = Window.partitionBy(partition_col, weekday("date_id"))
    return same_weekday.orderBy(unix_date("date_id")).rangeBetween(-7 * weeks, -7)


def with_campaign_flag(store_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``in_campaign``: whether any in-store campaign ran at ``store`` on ``date_id``."""
    return with_in_window_flag(
        store_days,
        campaign_windows(calendar, IN_STORE),
        STORE_JOIN_KEYS,
        "date_id",
        "in_campaign",
    )


def join_sub_campaigns(store_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join store-days to their active in-store sub-campaigns, one row per store-day and sub-campaign."""
    windows = campaign_windows(calendar, IN_STORE, named="sub_event_name")
    return join_distinct_labels(
        store_days, windows, STORE_JOIN_KEYS, "date_id", ["sub_event_name"]
    )
