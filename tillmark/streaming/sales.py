"""Streaming campaign sales and conversions. Late-arriving order lines are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.measures import net_sales, total
from tillmark.operators.calendar import campaign_windows, in_window
from tillmark.plans.lines import (
    join_lines_to_windows,
    attribute_lines,
    member_purchases,
    sale_lines,
)
from tillmark.plans.orders import SHOPPER_KEY
from tillmark.plans.people import campaign_signups
from tillmark.scratch import materialize
from tillmark.sinks.merge import keep_max_per_key, merge_into
from tillmark.streaming.live import LiveJob

_SALES_KEY = ("sub_event_name", "event_store_type", "date_id")
_PAYMENT_COLUMNS = ("first_paid_time", "first_order_id")


class DailyCampaignSales(LiveJob):
    """Aggregate line counts, units and sales per sub-campaign, venue and business day.

    The running totals need no watermark because the calendar bounds the state size.
    """

    def start(self, order_lines: DataFrame, calendar: DataFrame) -> StreamingQuery:
        totals = (
            attribute_lines(
                sale_lines(order_lines),
                calendar,
                ["sub_event_name", "event_store_type"],
            )
            .groupBy(*_SALES_KEY)
            .agg(
                count("*").alias("lines"),
                total("sales_qty").alias("units"),
                net_sales().alias("net_sales"),
                net_sales(isnotnull("crm_member_id")).alias("member_sales"),
            )
        )
        return self._start(totals, self._merge, "update")

    def read(self) -> DataFrame:
        return self._table("totals", "date_id").read()

    def _merge(self, totals: DataFrame) -> None:
        merge_into(
            self._table("totals", "date_id"), totals, keep_max_per_key(*_SALES_KEY)
        )


class MemberConversions(LiveJob):
    """Track each campaign signup's earliest purchase that was made and paid for within their sub-campaign."""

    def start(
        self, order_lines: DataFrame, members: DataFrame, calendar: DataFrame
    ) -> StreamingQuery:
        signups = materialize(
            campaign_signups(members, calendar, "sub_event_name"), "recruits"
        )
        payments = (
            join_lines_to_windows(
                member_purchases(order_lines),
                campaign_windows(calendar, named="sub_event_name"),
            )
            .filter(in_window(col("order_paid_time")))
            .withColumnsRenamed(
                {
                    "order_paid_time": "first_paid_time",
                    "original_order_id": "first_order_id",
                }
            )
            .select(*SHOPPER_KEY, *_PAYMENT_COLUMNS)
        )

        def merge_batch(batch: DataFrame) -> None:
            # Reduce to one row per shopper before the join to avoid skew from the house card, a hot key.
            conversions = _get_first_payments(batch).join(signups, list(SHOPPER_KEY))
            conversions = conversions.select(
                "sub_event_name", "member_number", "join_time", *_PAYMENT_COLUMNS
            )
            merge_into(
                self._table("conversions", "join_time"),
                materialize(conversions, "converted"),
                _get_first_payments,
            )

        return self._start(payments, merge_batch)

    def read(self) -> DataFrame:
        return self._table("conversions", "join_time").read()


def _get_first_payments(payments: DataFrame) -> DataFrame:
    """Return the earliest payment, grouping by all non-payment columns. Break ties by smallest order id, nulls last."""
    group_keys = payments.drop(*_PAYMENT_COLUMNS).columns
    first_payment = F.min(
        struct("first_paid_time", isnull("first_order_id"), "first_order_id")
    )
    return (
        payments.groupBy(*group_keys)
        .agg(first_payment.alias("first"))
        .select(*group_keys, "first.*")
        .select(*payments.columns)
    )
