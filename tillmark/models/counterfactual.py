"""Estimate baseline traffic on campaign days from store size and chain-wide date effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    posexplode,
    sort_array,
    struct,
)

from tillmark.functions.measures import safe_divide
from tillmark.functions.vectors import vector_literal
from tillmark.models.factors import fit_date_factors, store_factor
from tillmark.operators.components import connected_components
from tillmark.operators.joins import lookup_join
from tillmark.plans.traffic import (
    join_sub_campaigns,
    store_day_traffic,
    with_campaign_flag,
)
from tillmark.scratch import materialize


def counterfactual_traffic(store_daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare actual traffic per sub-campaign with a baseline fitted on non-campaign store-days.

    A campaign store-day is included only if a path of non-campaign store-days connects its store
    to its date. Otherwise the product of their factors is not identifiable.
    """
    traffic = with_campaign_flag(
        store_day_traffic(store_daily).filter(col("traffic") > 0), calendar
    )
    traffic = materialize(traffic, "store-days")
    dates = _index_dates(traffic.filter(~col("in_campaign")))
    store_days = lookup_join(traffic, dates.drop("total"), ["date_id"])
    stores = (
        store_days.filter(~col("in_campaign"))
        .groupBy("store")
        .agg(
            sort_array(collect_list("day")).alias("days"),
            F.sum("traffic").alias("total"),
        )
    )
    stores = materialize(stores.withColumn("first_day", array_min("days")), "stores")

    date_factors = fit_date_factors(
        stores, np.array([row.total for row in dates.orderBy("day").collect()], float)
    )
    store_factors = stores.select(
        "store", "first_day", store_factor(date_factors).alias("store_factor")
    )
    expected_traffic = col("store_factor") * get(vector_literal(date_factors), "day")
    return (
        _filter_connected_store_days(
            lookup_join(
                join_sub_campaigns(store_days, calendar), store_factors, ["store"]
            ),
            stores,
        )
        .groupBy("sub_event_name")
        .agg(
            count("*").alias("store_days"),
            F.sum("traffic").alias("traffic"),
            F.sum(expected_traffic).alias("expected_traffic"),
        )
        .withColumn("lift_ratio", safe_divide("traffic", "expected_traffic"))
    )


def _index_dates(store_days: DataFrame) -> DataFrame:
    """Return one row per date with its ``total`` traffic and its zero-based index ``day``."""
    daily_totals = store_days.groupBy("date_id").agg(F.sum("traffic").alias("total"))
    sorted_dates = daily_totals.agg(
        sort_array(collect_list(struct("date_id", "total"))).alias("dates")
    )
    return materialize(
        sorted_dates.select(posexplode("dates").alias("day", "date")).select(
            "day", "date.*"
        ),
        "dates",
    )


def _filter_connected_store_days(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep rows whose ``day`` and store ``first_day`` are in the same connected component of the store-date graph."""
    components = connected_components(
        stores.select(col("first_day").alias("a"), explode("days").alias("b"))
    )
    for day_col in ("day", "first_day"):
        store_days = lookup_join(
            store_days, components.toDF(day_col, f"{day_col}_group"), [day_col], "left"
        )
    return store_days.filter(
        coalesce("day_group", "day") == coalesce("first_day_group", "first_day")
    )
