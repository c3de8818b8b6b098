"""Incrementally refresh a published report from the fact rows loaded since its last refresh.

Only new fact rows are detected. Run a full refresh after any change to the calendars or the members.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillmark.operators.joins import lookup_join
from tillmark.plans.lines import join_lines_to_windows, sale_lines
from tillmark.plans.reports import TRAFFIC, TRANSACTIONS
from tillmark.plans.transactions import selling_windows
from tillmark.run import Run
from tillmark.scratch import materialize, scratch_scope
from tillmark.sinks.merge import partition_by_period
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources


@dataclass(frozen=True)
class _SourceIncrement:
    """A source snapshot up to its latest ``loaded_at``, and the rows the target table has not yet processed.

    ``unseen`` is None if the increment cannot be determined, in which case the table needs a full refresh.
    """

    rows: DataFrame
    unseen: DataFrame | None
    bookmark: dict


def _get_source_increment(
    source_df: DataFrame, table: PublishedTable
) -> _SourceIncrement:
    """Find new source rows using the table's bookmark: a ``loaded_at`` watermark and the row count up to it.

    The row count detects backdated or deleted rows, which the watermark alone would silently miss.
    """
    previous_bookmark = table.notes.get("bookmark", {})
    loaded_at = col("loaded_at")
    watermark = lit(previous_bookmark.get("loaded_at")).cast("timestamp_ntz")
    max_loaded_at, row_count, processed_count = source_df.agg(
        F.max(loaded_at).cast("string"), count("*"), count_if(loaded_at <= watermark)
    ).first()
    snapshot_df = source_df.filter(
        loaded_at <= lit(max_loaded_at).cast("timestamp_ntz")
    )
    is_bookmark_valid = (
        processed_count > 0 and processed_count == previous_bookmark.get("rows")
    )
    new_rows_df = (
        snapshot_df.filter(loaded_at > watermark) if is_bookmark_valid else None
    )
    return _SourceIncrement(
        snapshot_df, new_rows_df, {"loaded_at": max_loaded_at, "rows": row_count}
    )


def refresh_traffic_days(
    sources: Sources, target: str, run: Run | None = None
) -> PublishedTable:
    """Rebuild the traffic report's date partitions that have new counter rows, including late-arriving ones.

    Other partitions keep their files and audit columns. The first call builds the full report.
    """
    run = run or Run()
    sources.check(*TRAFFIC.reads)
    table = PublishedTable(sources.spark, target, partition_by={"date_id": "date_id"})
    increment = _get_source_increment(sources.store_daily, table)
    if increment.unseen is None:
        table.replace_rows(
            TRAFFIC.rows(sources.replacing(store_daily=increment.rows), run),
            bookmark=increment.bookmark,
        )
    elif increment.bookmark != table.notes["bookmark"]:
        store_daily_df = _filter_to_dates(increment.rows, increment.unseen)
        rebuilt_df = TRAFFIC.rows(sources.replacing(store_daily=store_daily_df), run)
        table.replace_partitions(
            rebuilt_df,
            table.partitions_of(increment.unseen),
            bookmark=increment.bookmark,
        )
    return table


def merge_late_lines(
    sources: Sources, target: str, run: Run | None = None, period: str = "day"
) -> PublishedTable:
    """Recompute orders with new or late-arriving lines and upsert them into the transactions report.

    Other orders keep their rows and audit columns. The table is partitioned by ``period``, and only partitions
    containing a recomputed order are rewritten. Lines with a null order id are treated as one order.
    """
    run = run or Run()
    sources.check(*TRANSACTIONS.reads)
    table = PublishedTable(
        sources.spark, target, partition_by=partition_by_period("date_id", period)
    )
    increment = _get_source_increment(sources.order_lines, table)
    with scratch_scope():
        if increment.unseen is None:
            report_df = TRANSACTIONS.rows(
                sources.replacing(order_lines=increment.rows), run
            )
            table.replace_rows(report_df, bookmark=increment.bookmark)
        elif increment.bookmark != table.notes["bookmark"]:
            _replace_orders(table, sources, increment, run)
    return table


def _replace_orders(
    table: PublishedTable, sources: Sources, increment: _SourceIncrement, run: Run
) -> None:
    order_ids_df = materialize(
        increment.unseen.select("original_order_id").distinct(), "touched-orders"
    )
    # Look up these orders' other dates in the published report to avoid scanning the full history.
    published_df = _filter_by_order_ids(
        table.read().select("original_order_id", "date_id"), order_ids_df, "left_semi"
    )
    lines_df = _filter_to_dates(
        increment.rows,
        published_df.unionByName(increment.unseen.select(*published_df.columns)),
    )
    windows_df = selling_windows(sources.campaign_calendar, sources.legacy_calendar)
    lines_df = _filter_by_order_ids(
        join_lines_to_windows(sale_lines(lines_df), windows_df, "left_semi"),
        order_ids_df,
        "left_semi",
    )

    rebuilt_df = TRANSACTIONS.rows(
        sources.replacing(order_lines=materialize(lines_df, "touched-lines")), run
    )
    rebuilt_df = materialize(rebuilt_df, "rebuilt-orders")
    # Order lines are append-only, so an order's rebuilt rows cover every date that holds its old rows.
    affected_partitions = table.partitions_of(rebuilt_df)
    unchanged_df = _filter_by_order_ids(
        table.read(affected_partitions), order_ids_df, "left_anti"
    )
    table.replace_partitions(
        unchanged_df.unionByName(rebuilt_df),
        affected_partitions,
        bookmark=increment.bookmark,
    )


def _filter_to_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter to the ``date_id`` values in ``dates_df``, collected as literals so the scan can skip files."""
    dates = [
        row.date_id for row in dates_df.select("date_id").dropna().distinct().collect()
    ]
    return df.filter(col("date_id").isin(dates))


def _filter_by_order_ids(df: DataFrame, order_ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on the order id. The join key is wrapped in a struct to make it null-safe."""
    join_key = struct("original_order_id").alias("order")
    return lookup_join(
        df.select("*", join_key), order_ids_df.select(join_key), ["order"], how
    ).drop("order")
