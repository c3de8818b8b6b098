"""Sales filters and campaign attribution for order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillmark.functions.ids import member_number
from tillmark.functions.measures import is_effective, is_purchase, net_sales
from tillmark.operators.calendar import (
    campaign_windows,
    join_windows,
    join_distinct_labels,
    with_label_set,
)

# A line belongs to a venue when both its store and its POS terminal match.
POS_JOIN_KEYS = {
    "original_store_code": "event_original_store_code",
    "brand_store_code": "event_brand_store_code",
}


def sale_lines(order_lines: DataFrame) -> DataFrame:
    """Return lines that count as sales or returns, with their ``member_number`` (null for guests)."""
    sales = order_lines.filter(col("is_rrp_sales_type") == 1)
    return sales.withColumn("member_number", member_number("crm_member_id"))


def member_lines(order_lines: DataFrame) -> DataFrame:
    """Return effective sale lines that have a member number, including returns."""
    return sale_lines(order_lines).filter(
        is_effective() & col("member_number").isNotNull()
    )


def member_purchases(order_lines: DataFrame) -> DataFrame:
    """Return effective, dated purchase lines for members."""
    return member_lines(order_lines).filter(is_purchase())


def member_daily_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate effective net ``sales`` and a ``bought`` flag per member number and business day."""
    return (
        member_lines(order_lines)
        .dropna(subset="date_id")
        .groupBy("member_number", "date_id")
        .agg(net_sales().alias("sales"), (count_if(is_purchase()) > 0).alias("bought"))
    )


def join_lines_to_windows(
    lines: DataFrame, windows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines to calendar rows on POS terminal and business day. Duplicate calendar rows cause fan-out."""
    return join_windows(lines, windows, POS_JOIN_KEYS, "date_id", how)


def attribute_lines(
    lines: DataFrame, calendar: DataFrame, labels: Sequence[str] = ("sub_event_name",)
) -> DataFrame:
    """Join each line to the distinct ``labels`` of its matching calendar rows. The first label must be non-null."""
    return join_distinct_labels(
        lines,
        campaign_windows(calendar, named=labels[0]),
        POS_JOIN_KEYS,
        "date_id",
        labels,
    )


def with_sub_campaigns(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``sub_campaigns``, the sorted sub-campaign names the line is attributed to; empty if there are none."""
    return with_label_set(
        lines,
        campaign_windows(calendar),
        POS_JOIN_KEYS,
        "date_id",
        "sub_event_name",
        "sub_campaigns",
    )
