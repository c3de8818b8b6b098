"""Daily store traffic forecast: a store's recent level multiplied by a weekday and campaign factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    median,
    row_number,
    sequence,
    unix_date,
    weekday,
    when,
)

from tillmark.plans.traffic import store_day_traffic, with_campaign_flag
from tillmark.scratch import materialize

_DAY_TYPE_COLUMNS = ["weekday", "in_campaign"]
_LEVEL_DAYS = 28
# Prior weight, in days, used to shrink each store's effect towards the chain-wide effect.
_PRIOR_DAYS = 8


def forecast_traffic(
    store_daily: DataFrame,
    calendar: DataFrame,
    origin: date,
    horizon_days: int = 28,
    min_history_days: int = 56,
) -> DataFrame:
    """Forecast daily traffic from ``origin`` for stores with at least ``min_history_days`` observed before it.

    Medians keep the forecast robust to spikes and failed traffic counters. Missing days are
    ignored. ``actual_traffic`` is included for comparison only.
    """
    traffic = materialize(store_day_traffic(store_daily), "store-days")
    history = _with_day_type(traffic.filter(col("date_id") < origin), calendar)
    store_effects = _estimate_day_type_effects(history)

    store_window = Window.partitionBy("store")
    recent = history.withColumns(
        {
            "counted": count("*").over(store_window),
            "age": row_number().over(store_window.orderBy(desc("date_id"))),
        }
    ).filter((col("counted") >= min_history_days) & (col("age") <= _LEVEL_DAYS))
    level = median(col("traffic") / col("factor"))
    levels = (
        _with_factor(recent, store_effects).groupBy("store").agg(level.alias("level"))
    )

    dates = explode(
        sequence(lit(origin), lit(origin + timedelta(days=horizon_days - 1)))
    )
    forecast_days = _with_factor(
        _with_day_type(levels.withColumn("date_id", dates), calendar), store_effects
    )
    forecast = F.round(greatest(col("level") * col("factor"), lit(0.0)), 4)
    return forecast_days.join(
        traffic.filter(col("date_id") >= origin), ["store", "date_id"], "left"
    ).select(
        "store",
        "date_id",
        col("traffic").alias("actual_traffic"),
        forecast.alias("forecast"),
    )


def _with_day_type(store_days: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_campaign_flag(store_days, calendar).withColumn(
        "weekday", weekday("date_id")
    )


def _estimate_day_type_effects(history: DataFrame) -> DataFrame:
    """Compute the median log ratio of traffic to its rolling non-campaign average, per store and day type."""
    rolling_window = (
        Window.partitionBy("store").orderBy(unix_date("date_id")).rangeBetween(-24, 24)
    )
    baseline = avg(when(~col("in_campaign"), col("traffic"))).over(rolling_window)
    store_effects = (
        history.filter(col("traffic") > 0)
        .withColumn("effect", log(col("traffic") / baseline))
        .groupBy("store", *_DAY_TYPE_COLUMNS)
        .agg(median("effect").alias("own_effect"), count("effect").alias("own_days"))
    )
    return materialize(store_effects.filter(col("own_days") > 0), "store-patterns")


def _with_factor(store_days: DataFrame, store_effects: DataFrame) -> DataFrame:
    weighted_effect = col("own_effect") * col("own_days")
    # Safe to broadcast: at most two rows per weekday.
    chain_effects = broadcast(
        store_effects.groupBy(*_DAY_TYPE_COLUMNS).agg(
            (F.sum(weighted_effect) / F.sum("own_days")).alias("effect")
        )
    )
    joined = store_days.join(store_effects, ["store", *_DAY_TYPE_COLUMNS], "left").join(
        chain_effects, _DAY_TYPE_COLUMNS, "left"
    )
    smoothed_effect = (weighted_effect + col("effect") * _PRIOR_DAYS) / (
        col("own_days") + _PRIOR_DAYS
    )
    return joined.withColumn(
        "factor", exp(coalesce(smoothed_effect, "effect", lit(0.0)))
    )
