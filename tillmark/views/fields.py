"""Source values beside the columns that the reports derive from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, upper, when

from tillmark.functions.clock import (
    batch_date,
    from_epoch,
    has_plausible_time,
    seconds_between,
    timestamp_ntz_literal,
)
from tillmark.functions.ids import flag, member_number
from tillmark.functions.measures import is_effective, net_amount
from tillmark.functions.payload import with_payload_fields
from tillmark.operators.calendar import campaign_windows, in_window
from tillmark.plans.lines import join_lines_to_windows, sale_lines
from tillmark.plans.orders import nullify_void_ids
from tillmark.plans.people import tags_by_person
from tillmark.plans.registrations import as_untracked_registrations
from tillmark.plans.traffic import store_day_traffic
from tillmark.run import Run
from tillmark.sources.tables import Sources
from tillmark.vocabulary import CONTACT_ADD_FIELDS, IN_STORE

_LINE_KEY = ("original_order_id", "line_no")


def tags_with_report_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag snapshot under the column names that contact adds carry it by."""
    return tags_by_person(Sources(spark, data_dir).contact_tags, "unionId")


def traffic_with_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per store and day with its venue, which is always the store, as stands have no counters."""
    return store_day_traffic(Sources(spark, data_dir).store_daily).withColumn(
        "event_store_type", lit(IN_STORE)
    )


def members_as_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records in the shape of tracked registrations, with nulls for what only an event can tell."""
    return as_untracked_registrations(Sources(spark, data_dir).members)


def line_effective_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's stored order flag beside how it is read, with unknown as not effective."""
    return Sources(spark, data_dir).order_lines.select(
        *_LINE_KEY, "if_eff_order_tag", is_effective().alias("effective")
    )


def line_member_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line counts as a member's: any member id does, even one without a number."""
    is_member = flag(isnotnull("crm_member_id"))
    return Sources(spark, data_dir).order_lines.select(
        *_LINE_KEY, "crm_member_id", is_member.alias("is_member")
    )


def lines_with_void_ids_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the member and order ids of non-effective ones blanked."""
    return nullify_void_ids(Sources(spark, data_dir).order_lines).select(
        *_LINE_KEY, "crm_member_id", "if_eff_order_tag"
    )


def line_conversion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign line, 1 if it is effective and a member paid for it within the window, and 0 otherwise."""
    sources = Sources(spark, data_dir)
    lines = join_lines_to_windows(
        sale_lines(sources.order_lines), campaign_windows(sources.campaign_calendar)
    )
    converts = flag(
        is_effective() & in_window(col("order_paid_time")) & isnotnull("member_number")
    )
    return lines.select("sub_event_name", *_LINE_KEY, converts.alias("converts"))


def store_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of store codes on order lines, with the store that each is matched as."""
    spellings = (
        Sources(spark, data_dir)
        .order_lines.groupBy("original_store_code")
        .agg(count("*").alias("lines"))
    )
    return spellings.withColumn("store", upper("original_store_code"))


def member_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records with the date that is tested against campaign windows."""
    return Sources(spark, data_dir).members.withColumn(
        "join_date", col("join_time").cast("date")
    )


def event_local_times(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Each delivery's epoch seconds as a time in the run's zone; null where the sender's clock is not believed."""
    run = run or Run()
    happened_at = when(has_plausible_time(), from_epoch(col("event_time"), run.zone))
    return Sources(spark, data_dir).event_log.select(
        "event_id", "event_time", happened_at.alias("happened_at")
    )


def membership_ages(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """How many days each member record is old on the run's day."""
    run = run or Run()
    dated = member_join_dates(spark, data_dir).withColumn("today", lit(run.day))
    return dated.select(
        "member_detail_id",
        "today",
        datediff("today", "join_date").alias("days_as_member"),
    )


def counter_freshness(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Each door counter's last delivery before the run, and how many seconds earlier it came."""
    run = run or Run()
    load_time = timestamp_ntz_literal(run.time)
    last_loaded = F.max("loaded_at")
    return (
        Sources(spark, data_dir)
        .store_daily.filter(col("loaded_at") <= load_time)
        .groupBy("counter_id")
        .agg(
            load_time.alias("dl_load_time"),
            seconds_between(last_loaded, load_time).alias("seconds_stale"),
        )
    )


def lines_per_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order lines arrived on each day, written as the eight-digit batch date."""
    lines = Sources(spark, data_dir).order_lines
    return lines.groupBy(batch_date(col("loaded_at")).alias("dl_batch_date")).agg(
        count("*").alias("lines")
    )


def event_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact-add fields in the payload of every delivery; null where absent or unreadable."""
    return with_payload_fields(
        Sources(spark, data_dir).event_log.select("event_id", "attributes"),
        CONTACT_ADD_FIELDS,
    )


def member_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored member id beside the number that it is matched by."""
    number = member_number("member_detail_id").alias("member_number")
    return Sources(spark, data_dir).members.select("member_detail_id", number)


def traffic_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per store and day as the eight-byte float that the report publishes."""
    store_days = store_day_traffic(Sources(spark, data_dir).store_daily)
    return store_days.withColumn("traffic", col("traffic").cast("double"))


def line_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line's stored amount beside what it adds to net sales."""
    lines = sale_lines(Sources(spark, data_dir).order_lines)
    return lines.select(
        *_LINE_KEY, "sales_qty", "order_rrp_amt", net_amount().alias("net_amount")
    )
