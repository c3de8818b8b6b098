"""Report completeness checks: late-arriving rows and sales unattributed due to space-padded store codes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    trim,
    when,
)

from tillmark.functions.clock import from_epoch, has_plausible_time
from tillmark.functions.measures import net_sales, safe_divide
from tillmark.plans.lines import (
    POS_JOIN_KEYS,
    attribute_lines,
    sale_lines,
    with_sub_campaigns,
)
from tillmark.sources.tables import Sources


def arrival_curves(sources: Sources, cutoff_date: date) -> DataFrame:
    """Compute the cumulative share of rows received by arrival delay in days, for each fact table.

    This shows how long a published day keeps changing. Only days before ``cutoff_date`` are
    used, because recent days are still missing late-arriving rows and would overstate completeness.
    """
    event_day = when(has_plausible_time(), from_epoch(col("event_time")).cast("date"))
    arrivals = (
        sources.store_daily.select(
            lit("store_daily").alias("source_table"), "date_id", "loaded_at"
        )
        .union(sources.order_lines.select(lit("order_lines"), "date_id", "loaded_at"))
        .union(sources.event_log.select(lit("event_log"), event_day, "received_at"))
    )
    days_late = greatest(datediff(col("loaded_at").cast("date"), "date_id"), lit(0))
    table_window = Window.partitionBy("source_table")
    row_count = F.sum("arrived_rows")
    return (
        arrivals.filter(col("date_id") < cutoff_date)
        .groupBy("source_table", days_late.alias("days_late"))
        .agg(count("*").alias("arrived_rows"))
        .withColumn(
            "share_complete",
            safe_divide(
                row_count.over(table_window.orderBy("days_late")),
                row_count.over(table_window),
            ),
        )
    )


def sales_lost_to_padding(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the sales each sub-campaign would gain if store codes were trimmed in both order lines and calendar."""
    trimmed_keys = {key: trim(key) for key in POS_JOIN_KEYS}
    lines = with_sub_campaigns(sale_lines(order_lines), calendar)
    is_lost = ~array_contains("sub_campaigns", col("sub_event_name"))
    return (
        attribute_lines(
            lines.withColumns(trimmed_keys), calendar.withColumns(trimmed_keys)
        )
        .groupBy("sub_event_name")
        .agg(
            count_if(is_lost).alias("lost_lines"),
            net_sales(is_lost).alias("lost_sales"),
            net_sales(~is_lost).alias("credited_sales"),
        )
        .filter(col("lost_lines") > 0)
    )
