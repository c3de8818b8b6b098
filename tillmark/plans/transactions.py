"""The transactions report: sales and units per campaign order, split by new and existing members."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tillmark.functions.ids import flag, member_number
from tillmark.functions.measures import (
    MONEY,
    is_effective,
    money_total,
    net_sales,
    safe_divide,
    reported_sales,
    total,
)
from tillmark.operators.calendar import (
    CAMPAIGN_COLUMNS,
    CAMPAIGN_SCHEMA,
    campaign_windows,
)
from tillmark.operators.joins import lookup_join
from tillmark.plans.lines import join_lines_to_windows, sale_lines
from tillmark.plans.people import new_member_cohort
from tillmark.vocabulary import IN_STORE, OFF_SITE

_ORDER_SCHEMA = {
    "brand_store_code": "string",
    "original_store_code": "string",
    "date_id": "date",
    "crm_member_id": "string",
    "distributor_name": "string",
    "if_eff_order_tag": "boolean",
    "original_order_id": "string",
}
_KEY_SCHEMA = {
    "event_store_type": "string",
    **CAMPAIGN_SCHEMA,
    **_ORDER_SCHEMA,
    "join_time": "date",
}

TRANSACTIONS_KEY = tuple(_KEY_SCHEMA)
TRANSACTIONS_SCHEMA = {
    **_KEY_SCHEMA,
    "is_member": "string",
    "is_new_member": "string",
    "sales": MONEY,
    "mbr_sales": MONEY,
    "new_mbr_sales": MONEY,
    "existing_mbr_sales": MONEY,
    "ttl_member_shopper": "bigint",
    "pieces": "bigint",
    "new_mbr_pieces": "bigint",
    "existing_mbr_pieces": "bigint",
}


class NewMemberRule(Enum):
    """Which orders count as new-member orders for a member who joined during a sub-campaign."""

    ANY_ORDER = "any order in the sub-campaign"
    SAME_STORE = "only at a till whose code is exactly their registration store's"
    SAME_DAY = "in the store, only on the day they joined"


def selling_windows(
    calendar: DataFrame, in_store_calendar: DataFrame | None = None
) -> DataFrame:
    """Union off-site windows from ``calendar`` with in-store ones from ``in_store_calendar`` (default: ``calendar``)."""
    in_store_windows = campaign_windows(
        calendar if in_store_calendar is None else in_store_calendar, IN_STORE
    )
    columns = ["event_store_type", *CAMPAIGN_COLUMNS]
    return (
        campaign_windows(calendar, OFF_SITE)
        .select(*columns)
        .unionByName(in_store_windows.select(*columns))
    )


def transactions_report(
    order_lines: DataFrame,
    members: DataFrame,
    calendar: DataFrame,
    in_store_calendar: DataFrame | None = None,
    rule: NewMemberRule = NewMemberRule.ANY_ORDER,
) -> DataFrame:
    """Return sales and units per venue, calendar row and order.

    In-store orders are attributed using ``in_store_calendar`` if given; the published report
    passes the legacy calendar. The new-member cohort always comes from ``calendar``.
    """
    windows = selling_windows(calendar, in_store_calendar)
    return order_metrics(
        order_lines, windows, new_member_cohort(members, calendar), rule
    )


def order_metrics(
    order_lines: DataFrame,
    windows: DataFrame,
    cohort: DataFrame,
    rule: NewMemberRule = NewMemberRule.ANY_ORDER,
) -> DataFrame:
    """Compute report rows for the given calendar ``windows`` in a single pass over the order lines.

    Lines are aggregated per order first. Each duplicate calendar or cohort row counts the order
    again, so duplicate counts are applied as multipliers to avoid grouping the wide rows.
    ``sales`` includes guests, while ``pieces`` covers members only.
    """
    lines = sale_lines(order_lines)
    window_counts = windows.groupBy("event_store_type", *CAMPAIGN_COLUMNS).agg(
        count("*").alias("window_copies")
    )
    orders = (
        join_lines_to_windows(lines, windows, "left_semi")
        .groupBy(*_ORDER_SCHEMA)
        .agg(
            reported_sales().alias("order_sales"),
            F.sum("sales_qty").alias("order_units"),
        )
        .withColumn("member_number", member_number("crm_member_id"))
    )
    campaign_orders = _with_join_dates(
        join_lines_to_windows(orders, window_counts), cohort, rule, skew_probe=lines
    )

    multiplier = col("window_copies") * coalesce("cohort_copies", lit(1))
    sales = (col("order_sales") * multiplier).cast(MONEY)
    units = col("order_units") * multiplier
    is_member = col("crm_member_id").isNotNull()
    is_new = col("cohort_copies").isNotNull()
    is_existing = is_member & ~is_new
    return campaign_orders.withColumns(
        {
            "join_time": col("join_date"),
            "is_member": flag(is_member).cast("string"),
            "is_new_member": flag(is_new).cast("string"),
            "sales": sales,
            "mbr_sales": when(is_member, sales).otherwise(0),
            "new_mbr_sales": when(is_new, sales).otherwise(0),
            "existing_mbr_sales": when(is_existing, sales).otherwise(0),
            "ttl_member_shopper": flag(is_member & is_effective()).cast("bigint"),
            "pieces": when(is_member, units).otherwise(0),
            "new_mbr_pieces": when(is_new, units).otherwise(0),
            "existing_mbr_pieces": when(is_existing, units).otherwise(0),
        }
    ).select(*TRANSACTIONS_SCHEMA)


def _with_join_dates(
    orders: DataFrame, cohort: DataFrame, rule: NewMemberRule, skew_probe: DataFrame
) -> DataFrame:
    join_keys = ["member_number", "sub_event_name"]
    new_members = cohort.withColumn("member_number", member_number("member_detail_id"))
    condition = None
    if rule is NewMemberRule.SAME_STORE:
        new_members = new_members.withColumnRenamed("eff_reg_store", "brand_store_code")
        join_keys.append("brand_store_code")
    elif rule is NewMemberRule.SAME_DAY:
        condition = (col("event_store_type") == OFF_SITE) | (
            col("join_date") == col("date_id")
        )
    join_dates = new_members.groupBy(*join_keys, "join_date").agg(
        count("*").alias("cohort_copies")
    )
    return lookup_join(
        orders, join_dates, join_keys, "left", where=condition, skew_probe=skew_probe
    )


def new_member_split(transactions: DataFrame) -> DataFrame:
    """Aggregate a transactions report into new- and existing-member totals per sub-campaign and venue."""
    new_shopper = when(
        (col("is_new_member") == "1") & is_effective(), member_number("crm_member_id")
    )
    return transactions.groupBy("sub_event_name", "event_store_type").agg(
        count_distinct(new_shopper).alias("new_shoppers"),
        *(
            money_total(name).alias(name)
            for name in ("new_mbr_sales", "existing_mbr_sales")
        ),
        *(
            total(name).alias(name)
            for name in ("new_mbr_pieces", "existing_mbr_pieces")
        ),
    )


def off_site_member_split(
    order_lines: DataFrame, calendar: DataFrame, registrants: DataFrame
) -> DataFrame:
    """Split off-site sales by new and existing members, counting only member numbers in ``registrants`` as new."""
    lines = sale_lines(order_lines)
    shoppers = (
        join_lines_to_windows(lines, campaign_windows(calendar, OFF_SITE))
        .groupBy(
            "sub_event_name",
            "event_store_type",
            "member_number",
            isnotnull("crm_member_id").alias("is_member"),
        )
        .agg(
            net_sales().alias("sales"),
            F.sum("sales_qty").alias("units"),
            bool_or(is_effective()).alias("bought"),
        )
    )
    new_members = registrants.select(
        "member_number", lit(True).alias("registered")
    ).distinct()
    is_new = col("registered").isNotNull()
    is_existing = col("is_member") & ~is_new
    return (
        shoppers.join(new_members, "member_number", "left")
        .groupBy("sub_event_name", "event_store_type")
        .agg(
            count_if(is_new & col("bought")).alias("new_shoppers"),
            money_total(when(is_new, col("sales"))).alias("new_mbr_sales"),
            money_total(when(is_existing, col("sales"))).alias("existing_mbr_sales"),
            total(when(is_new, col("units"))).alias("new_mbr_pieces"),
            total(when(is_existing, col("units"))).alias("existing_mbr_pieces"),
        )
    )


def member_order_counts(order_lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Count distinct effective member orders and shoppers per sub-campaign and venue, using raw ids.

    The report's ``ttl_member_shopper`` is a 0/1 flag per order, so summing it gives neither count.
    """
    is_eligible = is_effective() & col("crm_member_id").isNotNull()
    return (
        join_lines_to_windows(sale_lines(order_lines), windows)
        .groupBy("sub_event_name", "event_store_type")
        .agg(
            count_distinct(when(is_eligible, col("original_order_id"))).alias(
                "mbr_order_cnt"
            ),
            count_distinct(when(is_eligible, col("crm_member_id"))).alias(
                "ttl_member_shopper"
            ),
        )
        .withColumn(
            "orders_per_shopper", safe_divide("mbr_order_cnt", "ttl_member_shopper")
        )
    )
