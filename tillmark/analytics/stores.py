"""Campaign impact on store traffic and sales. Window functions run over one row per store and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    least,
    sequence,
    unix_date,
    upper,
    when,
)

from tillmark.functions.measures import is_purchase, money_total, net_sales, safe_divide
from tillmark.operators.calendar import END, START, campaign_windows, window_days
from tillmark.operators.joins import lookup_join
from tillmark.plans.lines import sale_lines
from tillmark.plans.traffic import (
    join_sub_campaigns,
    same_weekday_window,
    store_day_traffic,
    with_campaign_flag,
)
from tillmark.scratch import materialize
from tillmark.vocabulary import IN_STORE

_PERIOD_COLUMNS = [START, END]


def compute_daily_conversion(
    store_daily: DataFrame, order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute daily and trailing seven-day conversion rates (orders per visitor) for each store."""
    orders = (
        sale_lines(order_lines)
        .filter(is_purchase() & isnotnull("original_store_code"))
        .groupBy(upper("original_store_code").alias("store"), "date_id")
        .agg(count_distinct("original_order_id").alias("orders"))
    )
    daily = (
        store_day_traffic(store_daily)
        .join(orders, ["store", "date_id"], "full")
        .fillna({"orders": 0})
    )
    orders_with_traffic, visitors = (
        when(col("traffic") > 0, col(name)) for name in ("orders", "traffic")
    )
    window_7d = (
        Window.partitionBy("store").orderBy(unix_date("date_id")).rangeBetween(-6, 0)
    )
    rates = {
        "conversion": safe_divide("orders", visitors),
        "conversion_7d": safe_divide(
            F.sum(orders_with_traffic).over(window_7d), F.sum(visitors).over(window_7d)
        ),
    }
    return with_campaign_flag(daily.withColumns(rates), calendar)


def compute_traffic_lift(
    store_daily: DataFrame, calendar: DataFrame, weeks: int = 8
) -> DataFrame:
    """Compare campaign traffic with the store's mean non-campaign traffic on the same weekday in earlier weeks."""
    campaign_stores = campaign_windows(calendar, IN_STORE).select(
        upper("event_original_store_code").alias("store")
    )
    daily = with_campaign_flag(
        lookup_join(
            store_day_traffic(store_daily), campaign_stores, ["store"], "left_semi"
        ),
        calendar,
    )
    baseline = avg(when(~col("in_campaign"), col("traffic"))).over(
        same_weekday_window("store", weeks)
    )
    return (
        join_sub_campaigns(
            daily.withColumn("baseline", baseline).dropna(subset="baseline"), calendar
        )
        .groupBy("sub_event_name", "store")
        .agg(
            count("*").alias("days"),
            F.sum("traffic").alias("traffic"),
            F.sum("baseline").alias("baseline"),
        )
        .withColumn("lift_ratio", safe_divide("traffic", "baseline"))
    )


def compare_sales_to_control(
    order_lines: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Compare store sales in each completed campaign with pre-period sales scaled by the control stores' trend."""
    return (
        _aggregate_sales_by_phase(order_lines, calendar, today, ["before", "during"])
        .withColumn("expected_sales", _expected_sales("during"))
        .withColumn("lift_ratio", safe_divide("store_during", "expected_sales"))
    )


def compute_pull_forward(
    order_lines: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Compute incremental store sales during and after each campaign. A dip afterwards indicates pull-forward.

    Other campaigns at the same store in the pre- or post-period confound the comparison.
    """
    sales = _aggregate_sales_by_phase(
        order_lines, calendar, today, ["before", "during", "after"]
    )
    during, after = (
        col(f"store_{phase}") - _expected_sales(phase) for phase in ("during", "after")
    )
    return sales.withColumns(
        {
            "extra_during": during,
            "extra_after": after,
            "net_extra_sales": during + after,
        }
    )


def _expected_sales(phase: str) -> Column:
    """Scale the store's pre-period sales by the control stores' growth; null unless all three amounts are positive."""
    control = col(f"control_{phase}")
    expected = safe_divide(
        col("store_before").cast("double") * control, "control_before"
    )
    return when(least("store_before", "control_before", control) > 0, expected)


def _aggregate_sales_by_phase(
    order_lines: DataFrame, calendar: DataFrame, today: date, phases: list[str]
) -> DataFrame:
    """Aggregate ``store_<phase>`` and ``control_<phase>`` sales for in-store campaigns whose phases have all ended.

    Phases are consecutive periods of equal length, and the second is the campaign itself. Control
    sales cover the whole chain except the few stores with a campaign in any phase, which avoids
    joining every control store to every campaign.
    """
    windows = campaign_windows(calendar, IN_STORE).withColumn(
        "store", upper("event_original_store_code")
    )
    windows = windows.dropna(subset="store")
    phase_days = datediff(END, START) + 1
    first_day = date_sub(START, phase_days)
    last_day = date_add(END, phase_days * (len(phases) - 2))
    completed = (
        windows.filter(last_day < today)
        .select("sub_event_name", "store", *_PERIOD_COLUMNS)
        .dropna()
        .distinct()
    )
    period_dates = (
        completed.select(*_PERIOD_COLUMNS)
        .distinct()
        .withColumn("date_id", explode(sequence(first_day, last_day)))
    )
    treated_stores = period_dates.join(
        window_days(windows, ["store"], today), "date_id"
    ).select(*_PERIOD_COLUMNS, "store")

    phase_index = floor(datediff("date_id", first_day) / phase_days)
    sales = col("sales")
    per_store = (
        _aggregate_daily_sales(order_lines, windows)
        .join(period_dates, "date_id")
        .groupBy(*_PERIOD_COLUMNS, "store")
        .agg(
            *(
                money_total(when(phase_index == i, sales)).alias(f"store_{phase}")
                for i, phase in enumerate(phases)
            )
        )
    )
    control = (
        per_store.join(
            treated_stores.distinct(), [*_PERIOD_COLUMNS, "store"], "left_anti"
        )
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            *(
                money_total(f"store_{phase}").alias(f"control_{phase}")
                for phase in phases
            )
        )
    )
    return (
        completed.join(per_store, [*_PERIOD_COLUMNS, "store"], "left")
        .join(control, _PERIOD_COLUMNS, "left")
        .fillna(0)
        .select(
            *completed.columns,
            *(f"{group}_{phase}" for group in ("store", "control") for phase in phases),
        )
    )


def _aggregate_daily_sales(order_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum daily net sales per ``store`` in ``stores``, grouping all others under null to bound the result size."""
    lines = (
        sale_lines(order_lines)
        .withColumn("code", upper("original_store_code"))
        .dropna(subset="code")
    )
    joined = lookup_join(
        lines,
        stores.select(col("store").alias("code"), "store").distinct(),
        ["code"],
        "left",
    )
    return materialize(
        joined.groupBy("store", "date_id").agg(net_sales().alias("sales")),
        "daily-sales",
    )
