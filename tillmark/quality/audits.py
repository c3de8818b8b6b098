"""Audits of lookup join fan-out, unattributed sales and payload schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    trunc,
    upper,
    when,
)

from tillmark.functions.ids import member_number
from tillmark.functions.measures import net_sales, safe_divide, total
from tillmark.functions.payload import payload_shapes, with_payload_fields
from tillmark.operators.calendar import END, START, campaign_windows
from tillmark.operators.joins import lookup_join, with_group_totals
from tillmark.plans.lines import POS_JOIN_KEYS, join_lines_to_windows, sale_lines
from tillmark.plans.people import identity_values
from tillmark.scratch import materialize
from tillmark.sources.tables import Sources
from tillmark.vocabulary import CONTACT_ADD, MEMBER_LINK, OFF_SITE, UNION_LINK


def lookup_fanout(
    name: str, source_keys: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    """Return one row of match and fan-out statistics for a left join of two single-column key tables.

    Both sides are counted per key first, so the audit's own join never fans out.
    """
    source_counts = source_keys.toDF("key").groupBy("key").agg(count("*").alias("rows"))
    lookup_counts = (
        lookup_keys.toDF("key").groupBy("key").agg(count("*").alias("matches"))
    )
    row_count = col("rows")
    match_count = coalesce("matches", lit(0))
    has_key = isnotnull("key")
    return source_counts.join(lookup_counts, "key", "left").agg(
        lit(name).alias("lookup"),
        total(row_count).alias("source_rows"),
        total(when(~has_key, row_count)).alias("null_key_rows"),
        total(when(has_key & (match_count == 0), row_count)).alias("unmatched_rows"),
        total(when(match_count == 1, row_count)).alias("single_rows"),
        total(when(match_count > 1, row_count)).alias("multiplied_rows"),
        total(row_count * greatest(match_count, lit(1))).alias("result_rows"),
        coalesce(F.max(match_count), lit(0)).alias("max_matches"),
        coalesce(F.max(when(has_key, row_count)), lit(0)).alias("hottest_key_rows"),
    )


def report_lookup_fanouts(sources: Sources) -> DataFrame:
    """Run :func:`lookup_fanout` for each of the four lookup joins used by the reports."""
    events = sources.event_log
    contact_adds = with_payload_fields(
        events.filter(col("event_key") == CONTACT_ADD), ["unionId"]
    )
    member_ids, union_ids = (
        identity_values(sources.identities, key, "id")
        for key in (MEMBER_LINK, UNION_LINK)
    )
    audits = [
        lookup_fanout(
            "event_member", events.select("gio_id"), member_ids.select("gio_id")
        ),
        lookup_fanout(
            "event_union", events.select("gio_id"), union_ids.select("gio_id")
        ),
        lookup_fanout(
            "contact_tag",
            contact_adds.select("unionId"),
            sources.contact_tags.select("union_id"),
        ),
        lookup_fanout(
            "line_member",
            sources.order_lines.select(member_number("crm_member_id")),
            sources.members.select(member_number("member_detail_id")),
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def unattributed_stand_sales(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate off-site POS sales outside all campaign windows by nearest sub-campaign and distance in days.

    ``days_outside`` is positive after a window and negative before it. Ties go to a window that
    has ended, then to the name that sorts first.
    """
    off_site_windows = (
        campaign_windows(calendar, OFF_SITE, named="sub_event_name")
        .groupBy(
            *(
                upper(calendar_col).alias(line_col)
                for line_col, calendar_col in POS_JOIN_KEYS.items()
            )
        )
        .agg(collect_set(struct("sub_event_name", START, END)).alias("windows"))
    )
    lines = (
        sale_lines(order_lines)
        .dropna(subset="date_id")
        .withColumns({key: upper(key) for key in POS_JOIN_KEYS})
    )
    unattributed = join_lines_to_windows(
        lookup_join(lines, off_site_windows, list(POS_JOIN_KEYS)),
        campaign_windows(calendar),
        "left_anti",
    )

    def distance_to(window: Column) -> Column:
        is_upcoming = col("date_id") < window[START]
        days = datediff(
            "date_id", when(is_upcoming, window[START]).otherwise(window[END])
        )
        return struct(
            F.abs(days),
            is_upcoming,
            window["sub_event_name"].alias("name"),
            days.alias("days"),
        )

    return (
        unattributed.withColumn("nearest", array_min(transform("windows", distance_to)))
        .groupBy(
            col("nearest.name").alias("sub_event_name"),
            col("nearest.days").alias("days_outside"),
        )
        .agg(
            count("*").alias("lines"),
            count_distinct("original_order_id").alias("orders"),
            net_sales().alias("net_sales"),
        )
    )


def payload_drift(event_log: DataFrame) -> DataFrame:
    """Count events by top-level payload key and value type, per event key and arrival month."""
    month = trunc(col("received_at").cast("date"), "month")
    shape_counts = (
        event_log.select(
            "event_id",
            "event_key",
            month.alias("month"),
            explode(payload_shapes()).alias("shape"),
        )
        .groupBy("event_key", "month", "shape")
        .agg(count_distinct("event_id").alias("events"))
    )
    return (
        with_group_totals(
            materialize(shape_counts, "payload-shapes"),
            ["event_key", "month"],
            readable=F.sum("events"),
        )
        .select("event_key", "month", inline("shape"), "events", "readable")
        .groupBy("event_key", "month", "payload_key", "value_type")
        .agg(
            F.sum("events").alias("events"),
            safe_divide(F.sum("events"), F.max("readable")).alias("share"),
        )
    )
