"""Campaign sales adjustments for overlapping campaigns and subsequent returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    last,
    posexplode,
    size,
    unix_date,
    when,
)

from tillmark.functions.ids import flag
from tillmark.functions.measures import is_purchase, money_total, net_amount, net_sales
from tillmark.plans.lines import sale_lines, with_sub_campaigns


def apportioned_sales(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Allocate each order line equally across its sub-campaigns so their totals sum to actual sales.

    Remainder cents are assigned one each to the first sub-campaigns in name order.
    """
    lines = with_sub_campaigns(sale_lines(order_lines), calendar).select(
        "sales_qty",
        "order_rrp_amt",
        size("sub_campaigns").alias("sharers"),
        posexplode("sub_campaigns").alias("place", "sub_event_name"),
    )
    cents = (F.abs(net_amount()) * 100).cast("bigint")
    num_sub_campaigns = col("sharers")
    allocated_cents = call_function("div", cents, num_sub_campaigns) + flag(
        col("place") < cents % num_sub_campaigns
    )
    signed_cents = when(net_amount() < 0, -allocated_cents).otherwise(allocated_cents)
    return lines.groupBy("sub_event_name").agg(
        count("*").alias("lines"),
        count_if(num_sub_campaigns > 1).alias("shared_lines"),
        net_sales().alias("full_sales"),
        money_total(signed_cents.cast("decimal(18,0)") / 100).alias(
            "apportioned_sales"
        ),
    )


def attribute_returns(
    order_lines: DataFrame, calendar: DataFrame, lookback_days: int = 60
) -> DataFrame:
    """Attribute returns to the sub-campaigns of the member's most recent prior purchase of the product.

    ``missed_amount`` is the amount returned outside the sub-campaign and therefore still included
    in its reported sales. Lines are pre-aggregated by member, product and day, so window partition
    size scales with the number of days, even for a hot key such as a shared store card.
    """
    is_return = col("sales_qty") < 0
    lines = sale_lines(order_lines).dropna(
        subset=["member_number", "sku_code", "date_id"]
    )
    daily_totals = (
        with_sub_campaigns(lines.filter(is_return | is_purchase()), calendar)
        .groupBy("member_number", "sku_code", "date_id", "sub_campaigns")
        .agg(
            bool_or(is_purchase()).alias("bought"),
            count_if(is_return).alias("returns"),
            (-F.sum(when(is_return, col("sales_qty")))).alias("units"),
            (-net_sales(is_return)).alias("amount"),
        )
    )
    history_window = Window.partitionBy("member_number", "sku_code").orderBy(
        unix_date("date_id")
    )
    same_day_campaigns = collect_list(when(col("bought"), col("sub_campaigns"))).over(
        history_window.rangeBetween(0, 0)
    )
    purchase_campaigns = when(size("sellers") > 0, array_distinct(flatten("sellers")))
    prior_purchase_campaigns = last("sold_by", ignorenulls=True).over(
        history_window.rangeBetween(-lookback_days, -1)
    )
    is_outside_campaign = ~array_contains("sub_campaigns", col("sub_event_name"))
    return (
        daily_totals.withColumn("sellers", same_day_campaigns)
        .withColumn("sold_by", purchase_campaigns)
        .withColumn("origin", prior_purchase_campaigns)
        .filter(col("returns") > 0)
        .withColumn("sub_event_name", explode("origin"))
        .groupBy("sub_event_name")
        .agg(
            F.sum("returns").alias("return_lines"),
            F.sum("units").alias("returned_units"),
            money_total("amount").alias("returned_amount"),
            money_total(when(is_outside_campaign, col("amount"))).alias(
                "missed_amount"
            ),
        )
    )
