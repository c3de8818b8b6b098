"""Detect door counter outages and anomalies. Rows are first aggregated per counter and day to bound window sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    sort_array,
    when,
)

from tillmark.functions.measures import total
from tillmark.operators.calendar import END, START, campaign_windows, disjoint_windows
from tillmark.operators.joins import lookup_join
from tillmark.plans.traffic import same_weekday_window, traffic_rows
from tillmark.vocabulary import IN_STORE


def counter_outages(store_daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find date gaps between each counter's positive readings and count the campaign days in each gap."""
    readings = (
        traffic_rows(store_daily)
        .filter(col("traffic_amt") > 0)
        .groupBy("counter_id", "date_id")
        .agg(F.min("store").alias("store"))
    )
    counter_window = Window.partitionBy("counter_id")
    outages = readings.select(
        "counter_id",
        F.min("store").over(counter_window).alias("store"),
        date_add(lag("date_id").over(counter_window.orderBy("date_id")), 1).alias(
            "first_day"
        ),
        date_sub("date_id", 1).alias("last_day"),
    ).filter(col("first_day") <= col("last_day"))

    campaigns = campaign_windows(calendar, IN_STORE).withColumnRenamed(
        "event_original_store_code", "store"
    )
    overlaps = (col(START) <= col("last_day")) & (col(END) >= col("first_day"))
    overlap_days = datediff(least(END, "last_day"), greatest(START, "first_day")) + 1
    return (
        lookup_join(
            outages,
            disjoint_windows(campaigns, ["store"]),
            ["store"],
            "left",
            where=overlaps,
        )
        .groupBy(
            *outages.columns, (datediff("last_day", "first_day") + 1).alias("days")
        )
        .agg(total(when(overlaps, overlap_days)).cast("int").alias("campaign_days"))
    )


def counter_anomalies(
    store_daily: DataFrame, weeks: int = 8, min_history: int = 4, factor: float = 3
) -> DataFrame:
    """Find counter-days more than ``factor`` times above or below the trailing median for the same weekday."""
    daily_traffic = (
        traffic_rows(store_daily)
        .groupBy("counter_id", "date_id")
        .agg(F.sum("traffic_amt").alias("traffic"))
    )
    history = sort_array(
        collect_list("traffic").over(same_weekday_window("counter_id", weeks))
    )
    size = F.size("history")
    lower, upper = (
        get("history", floor(index / 2).cast("int")).cast("double")
        for index in (size - 1, size)
    )
    traffic = col("traffic").cast("double")
    baseline = col("usual")
    anomaly_type = when(traffic > baseline * factor, "spike").when(
        traffic * factor < baseline, "drop"
    )
    return (
        daily_traffic.withColumn("history", history)
        .filter(size >= min_history)
        .withColumn("usual", (lower + upper) / 2)
        .select("counter_id", "date_id", "traffic", "usual", anomaly_type.alias("kind"))
        .filter((baseline > 0) & isnotnull("kind"))
    )
