"""Campaign orders at either venue, and per-member purchase rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from tillmark.functions.measures import is_effective, reported_sales
from tillmark.operators.calendar import campaign_windows
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import scan_sequences, with_row_number
from tillmark.plans.lines import (
    join_lines_to_windows,
    attribute_lines,
    member_lines,
    sale_lines,
)
from tillmark.scratch import materialize

SHOPPER_KEY = ("member_number", "sub_event_name")

_ORDER_KEY = (
    "event_name",
    "sub_event_name",
    "event_store_type",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "event_brand_store_code",
    "event_original_store_code",
    "event_reg_store_code",
    "crm_member_id",
    "original_order_id",
    "original_store_code",
    "brand_store_code",
    "order_paid_time",
)


def campaign_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join lines to every matching calendar row and truncate ``order_paid_time`` to a date."""
    joined_df = join_lines_to_windows(lines, campaign_windows(calendar))
    dated_df = joined_df.withColumn(
        "order_paid_time", col("order_paid_time").cast("date")
    )
    return dated_df.select(
        *_ORDER_KEY, "member_number", "if_eff_order_tag", "sales_qty", "order_rrp_amt"
    )


def nullify_void_ids(lines: DataFrame) -> DataFrame:
    """Set the member and order ids of non-effective lines to null so they are not attributed to anyone."""
    id_cols = ("crm_member_id", "original_order_id")
    return lines.withColumns(
        {name: when(is_effective(), col(name)) for name in id_cols}
    )


def first_paid_dates(
    order_lines: DataFrame, calendar: DataFrame, per_spelling: bool = False
) -> DataFrame:
    """Return each member's earliest paid date per sub-campaign, over effective lines at any venue.

    With ``per_spelling``, return one date for each raw ``crm_member_id`` variant of a member number.
    """
    return (
        campaign_lines(member_lines(order_lines), calendar)
        .dropna(subset="sub_event_name")
        .groupBy(*SHOPPER_KEY, *["crm_member_id"] * per_spelling)
        .agg(F.min("order_paid_time").alias("initial_order_paid_time"))
        .drop("crm_member_id")
    )


def orders_in_campaigns(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate reported sales per calendar row, order and paid date, with the buyer's first paid date.

    Non-effective lines are grouped under null ids but keep their own member's first paid date.
    A member with several raw id variants has a first date for each, and their lines count once per variant.
    """
    # Campaign lines are a fraction of all lines and are used twice, so filter and materialize them once.
    lines = join_lines_to_windows(
        sale_lines(order_lines), campaign_windows(calendar), "left_semi"
    )
    lines = materialize(
        lines.drop("line_no", "distributor_name", "sku_code", "loaded_at"),
        "campaign-lines",
    )
    attributed_lines = nullify_void_ids(campaign_lines(lines, calendar))
    first_dates = first_paid_dates(lines, calendar, per_spelling=True)
    joined_df = lookup_join(
        attributed_lines, first_dates, SHOPPER_KEY, "left", skew_probe=lines
    )
    return joined_df.groupBy(*_ORDER_KEY, "initial_order_paid_time").agg(
        reported_sales().alias("sales")
    )


def member_campaign_orders(
    order_lines: DataFrame, calendar: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Return the distinct combinations of order id, paid date and sales for ``shoppers`` in their sub-campaigns."""
    lines = member_lines(order_lines)
    return (
        lookup_join(
            campaign_lines(lines, calendar),
            shoppers.select(*SHOPPER_KEY),
            SHOPPER_KEY,
            "left_semi",
            skew_probe=lines,
        )
        .groupBy(*_ORDER_KEY, "member_number")
        .agg(reported_sales().alias("sales"))
        .select(*SHOPPER_KEY, "original_order_id", "order_paid_time", "sales")
        .distinct()
    )


def repeat_shopper_orders(orders: DataFrame) -> DataFrame:
    """Return all campaign orders of members who paid again after their first paid date in any sub-campaign."""
    member_orders = materialize(orders.dropna(subset="crm_member_id"), "member-orders")
    repeat_orders = member_orders.filter(
        col("order_paid_time") != col("initial_order_paid_time")
    )
    return lookup_join(
        member_orders,
        repeat_orders.select("crm_member_id"),
        ["crm_member_id"],
        "left_semi",
    )


def purchase_ranks(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rank each member's orders within a sub-campaign by paid time, unpaid last, breaking ties by order id."""
    lines = sale_lines(order_lines).dropna(
        subset=["member_number", "original_order_id"]
    )
    orders = (
        attribute_lines(lines, calendar)
        .groupBy("sub_event_name", "member_number", "original_order_id")
        .agg(F.min("order_paid_time").alias("paid_time"))
        .withColumn("unpaid", isnull("paid_time"))
    )
    ranked_df = with_row_number(
        orders,
        SHOPPER_KEY,
        ["unpaid", "paid_time", "original_order_id"],
        "shopper_rank",
    )
    return ranked_df.drop("unpaid")


def sorted_orders(orders: DataFrame) -> DataFrame:
    """Sort campaign orders by sub-campaign, member id and paid date, nulls last, and add ``sort_rank``.

    Tied rows share a rank. Output files preserve the sort order when read in file name order.
    """
    sort_cols = ["sub_event_name", "crm_member_id", "order_paid_time"]
    sort_exprs = [
        expr
        for name in sort_cols
        for expr in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    output_cols = [*sort_cols, "event_store_type", "original_order_id", "sales"]
    keyed_df = materialize(orders.select(*output_cols), "orders").withColumn(
        "position", struct(*sort_exprs)
    )
    tie_counts = keyed_df.groupBy("position").agg(count("*").alias("tied"))
    ranks = scan_sequences(
        tie_counts, [], ["position"], sum_before={"earlier": col("tied")}
    )
    ranks = ranks.select("position", (col("earlier") + 1).alias("sort_rank"))
    ranked_df = lookup_join(keyed_df, ranks, ["position"]).select(
        "sort_rank", *output_cols
    )
    return ranked_df.orderBy("sort_rank", "original_order_id")
