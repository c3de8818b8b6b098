"""How campaigns performed: scorecard, sales rollup, pacing, venues and scan codes."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    sequence,
    when,
)

from tillmark.functions.ids import member_number
from tillmark.functions.measures import (
    MONEY,
    is_effective,
    is_purchase,
    money_total,
    net_sales,
    safe_divide,
)
from tillmark.operators.calendar import (
    campaign_windows,
    join_distinct_labels,
    window_days,
)
from tillmark.operators.joins import attach_details, with_group_totals
from tillmark.plans.events import SCANNED_STORE_JOIN_KEYS, contact_adds
from tillmark.plans.lines import (
    POS_JOIN_KEYS,
    attribute_lines,
    member_lines,
    sale_lines,
)
from tillmark.plans.orders import SHOPPER_KEY
from tillmark.run import Run

ROLLUP_LEVELS = ("event_name", "city_cn", "sub_event_name", "event_store_type")


def build_scorecard(
    calendar: DataFrame,
    traffic: DataFrame,
    transactions: DataFrame,
    contacts: DataFrame,
    registrations: DataFrame,
) -> DataFrame:
    """One line per sub-campaign from the four reports. Each is totalled first, so none multiplies another."""
    registrant = member_number("member_detail_id")
    totals = [
        traffic.groupBy("sub_event_name").agg(F.sum("traffic").alias("traffic")),
        contacts.groupBy("sub_event_name").agg(
            count_distinct("unionId").alias("contacts")
        ),
        registrations.groupBy("sub_event_name").agg(
            count_distinct(registrant).alias("registrants"),
            count_distinct(when(col("is_0_1_shopper") == 1, registrant)).alias(
                "converted"
            ),
        ),
        transactions.groupBy("sub_event_name").agg(
            count_distinct("original_order_id").alias("orders"),
            money_total("sales").alias("sales"),
            money_total("new_mbr_sales").alias("new_mbr_sales"),
        ),
    ]
    names = calendar.select("sub_event_name").dropna().distinct()
    joined = reduce(
        lambda left, right: left.join(right, "sub_event_name", "left"), totals, names
    )
    return joined.fillna(0).withColumns(
        {
            "conversion_rate": safe_divide("converted", "registrants"),
            "sales_per_visitor": safe_divide("sales", "traffic"),
        }
    )


def build_sales_rollup(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Campaign sales from the grand total (level 0) down through campaign, city, sub-campaign and venue.

    A plain ``rollup`` would count a line twice in a subtotal where campaigns overlap. Instead the
    calendar is rolled up, and a line joins each of its groups once. Groups travel through the
    shuffle as two small numbers and get their names back afterwards.
    """
    level = col("level")
    windows = (
        campaign_windows(calendar)
        .withColumnRenamed("event_store_city", "city_cn")
        .withColumn("level", explode(sequence(lit(0), lit(len(ROLLUP_LEVELS)))))
        .withColumns(
            {
                name: when(level > depth, col(name))
                for depth, name in enumerate(ROLLUP_LEVELS)
            }
        )
        .withColumn(
            "group_no",
            dense_rank().over(Window.partitionBy("level").orderBy(*ROLLUP_LEVELS)),
        )
    )
    group = ["level", "group_no"]
    totals = (
        join_distinct_labels(
            sale_lines(order_lines), windows, POS_JOIN_KEYS, "date_id", group
        )
        .groupBy(*group)
        .agg(
            count("*").alias("lines"),
            count_distinct("original_order_id").alias("orders"),
            count_distinct(when(is_effective(), col("member_number"))).alias(
                "shoppers"
            ),
            net_sales().alias("net_sales"),
        )
    )
    return (
        windows.select(*group, *ROLLUP_LEVELS)
        .distinct()
        .join(totals, group)
        .drop("group_no")
    )


def compute_daily_pacing(
    order_lines: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Sales and newly reached shoppers on every past day of each sub-campaign, with running totals."""
    days = window_days(
        campaign_windows(calendar, named="sub_event_name"), ["sub_event_name"], today
    )
    # One pass gives a row per day, with its sales, and a row per member, with their first purchase.
    per_day_and_member = (
        attribute_lines(sale_lines(order_lines), calendar)
        .withColumn("purchase_day", when(is_purchase(), col("date_id")))
        .groupingSets(
            [["sub_event_name", "date_id"], list(SHOPPER_KEY)], "date_id", *SHOPPER_KEY
        )
        .agg(net_sales().alias("sales"), F.min("purchase_day").alias("first_day"))
    )
    daily = per_day_and_member.groupBy(
        "sub_event_name", coalesce("date_id", "first_day").alias("day")
    ).agg(
        money_total(when(isnotnull("date_id"), col("sales"))).alias("net_sales"),
        count("member_number").alias("first_time_shoppers"),
    )
    so_far = Window.partitionBy("sub_event_name").orderBy("date_id")
    return (
        days.join(
            daily.withColumnRenamed("day", "date_id"),
            ["sub_event_name", "date_id"],
            "left",
        )
        .fillna(0)
        .select(
            "sub_event_name",
            "date_id",
            row_number().over(so_far).alias("day_no"),
            "net_sales",
            "first_time_shoppers",
            F.sum("net_sales").over(so_far).cast(MONEY).alias("cum_net_sales"),
            F.sum("first_time_shoppers").over(so_far).alias("cum_shoppers"),
        )
    )


def compute_cross_shopping(
    registrants: DataFrame, order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Registration venue against purchase venue per sub-campaign; ``none`` for those who did not buy."""
    people = (
        registrants.select(*SHOPPER_KEY, col("event_store_type").alias("reg_venue"))
        .dropna()
        .distinct()
    )
    orders = (
        attribute_lines(
            member_lines(order_lines), calendar, ["sub_event_name", "event_store_type"]
        )
        .groupBy(*SHOPPER_KEY, "event_store_type", "original_order_id")
        .agg(net_sales().alias("sales"))
    )
    buy_venue = when(isnull("sales"), "none").otherwise(col("event_store_type"))
    return (
        attach_details(people, orders, SHOPPER_KEY)
        .groupBy("sub_event_name", "reg_venue", buy_venue.alias("buy_venue"))
        .agg(
            count_distinct("member_number").alias("members"),
            count_distinct("original_order_id").alias("orders"),
            money_total("sales").alias("net_sales"),
        )
    )


def get_top_scan_codes(
    event_log: DataFrame, calendar: DataFrame, run: Run, top: int = 10
) -> DataFrame:
    """The scan codes that won the most contacts in each campaign; ties go by adds, then by name."""
    adds = contact_adds(event_log, run, ["store_codes", "unionId", "code_name"]).dropna(
        subset="code_name"
    )
    codes = (
        join_distinct_labels(
            adds,
            campaign_windows(calendar, named="event_name"),
            SCANNED_STORE_JOIN_KEYS,
            "event_time",
            ["event_name"],
        )
        .groupBy("event_name", "code_name")
        .agg(
            count_distinct(nullif("unionId", lit(""))).alias("contacts"),
            count_distinct("event_id").alias("adds"),
        )
    )
    # Spark keeps only each task's best codes before it shuffles for this window.
    best_first = Window.partitionBy("event_name").orderBy(
        desc("contacts"), desc("adds"), "code_name"
    )
    return (
        with_group_totals(codes, ["event_name"], all_adds=F.sum("adds"))
        .withColumn("code_rank", row_number().over(best_first))
        .filter(col("code_rank") <= top)
        .withColumn("add_share", safe_divide("adds", "all_adds"))
        .select("event_name", "code_rank", "code_name", "contacts", "adds", "add_share")
    )
