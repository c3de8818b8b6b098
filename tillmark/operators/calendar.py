"""Interval joins between dated facts and the campaign calendar.

Store codes are matched case-insensitively and are never trimmed or split. A window is an inclusive
date range, and is empty if its bounds are null or reversed. Every join is a hash join on the store
codes with the date range as a residual predicate. The calendar is broadcast when small enough.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
)

from tillmark.operators.joins import join_by_name, lookup_join
from tillmark.operators.sizing import estimated_bytes

START, END = "event_start_dt", "event_end_dt"

CAMPAIGN_SCHEMA = {
    "event_name": "string",
    "sub_event_name": "string",
    "wecom_tag": "string",
    START: "date",
    END: "date",
    "event_brand_store_code": "string",
    "event_original_store_code": "string",
}
CAMPAIGN_COLUMNS = tuple(CAMPAIGN_SCHEMA)

_REPORT_COLUMN_NAMES = {
    "brand_store_code": "event_brand_store_code",
    "original_store_code": "event_original_store_code",
    "reg_store_code": "event_reg_store_code",
    "city_cn": "event_store_city",
    "distributor_name": "event_store_distributor_name",
}

# Hundreds of times the size of a manually maintained calendar. Above this, facts are shuffled and hot stores salted.
_MAX_BROADCAST_BYTES = 8 << 20

# Join keys: maps a fact table's store code columns to the corresponding calendar columns.
StoreCodes = Mapping[str, str]


def campaign_windows(
    calendar: DataFrame, *venues: str, named: str | None = None
) -> DataFrame:
    """Return calendar rows with a non-empty window, renaming columns to avoid collisions with fact tables.

    Pass ``venues`` to filter by venue type, and ``named`` to keep only rows where that column is not null.
    """
    condition = col(START) <= col(END)
    if venues:
        condition &= col("event_store_type").isin(*venues)
    if named:
        condition &= col(named).isNotNull()
    return calendar.filter(condition).withColumnsRenamed(_REPORT_COLUMN_NAMES)


def in_window(day: Column) -> Column:
    """Check whether a date, or a timestamp's date, falls within the row's window."""
    return day.cast("date").between(col(START), col(END))


def join_windows(
    facts: DataFrame,
    windows: DataFrame,
    store_keys: StoreCodes,
    day: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every window for its store that contains its ``day``."""
    join_keys = {f"_match_{fact_col}": fact_col for fact_col in store_keys}
    left = facts.withColumns(
        {key: upper(fact_col) for key, fact_col in join_keys.items()}
    )
    right = windows.withColumns(
        {key: upper(store_keys[fact_col]) for key, fact_col in join_keys.items()}
    )
    if estimated_bytes(windows) <= _MAX_BROADCAST_BYTES:
        return join_by_name(
            left, broadcast(right), list(join_keys), how, in_window(col(day))
        ).drop(*join_keys)
    return lookup_join(left, right, list(join_keys), how, in_window(col(day))).drop(
        *join_keys
    )


def disjoint_windows(
    windows: DataFrame, store_cols: Sequence[str], label_cols: Sequence[str] = ()
) -> DataFrame:
    """Remove overlaps between windows with the same store codes and labels, preserving the dates covered."""
    intervals = windows.select(
        *(upper(store_col).alias(store_col) for store_col in store_cols),
        *label_cols,
        START,
        END,
    )
    preceding_rows = (
        Window.partitionBy(*store_cols, *label_cols)
        .orderBy(START, END)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = greatest(START, date_add(F.max(END).over(preceding_rows), 1))
    return intervals.withColumn(START, trimmed_start).filter(col(START) <= col(END))


def window_days(
    windows: DataFrame, label_cols: Sequence[str], cutoff_date: date
) -> DataFrame:
    """Explode windows into distinct rows of ``label_cols`` and ``date_id`` for dates before ``cutoff_date``."""
    started_windows = windows.filter(col(START) < cutoff_date)
    days = explode(sequence(START, least(END, date_sub(lit(cutoff_date), 1))))
    return started_windows.select(*label_cols, days.alias("date_id")).distinct()


def join_distinct_labels(
    facts: DataFrame,
    windows: DataFrame,
    store_keys: StoreCodes,
    day: str,
    label_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Return one row per fact and distinct combination of ``label_cols`` among its matching windows.

    Overlaps are removed on the calendar side, so the facts need no unique key, deduplication or shuffle.
    """
    intervals = disjoint_windows(windows, list(store_keys.values()), label_cols)
    return join_windows(facts, intervals, store_keys, day, how).drop(
        *store_keys.values(), START, END
    )


def with_in_window_flag(
    facts: DataFrame,
    windows: DataFrame,
    store_keys: StoreCodes,
    day: str,
    output_col: str,
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the fact falls within any window."""
    flagged = join_distinct_labels(
        facts,
        windows.withColumn(output_col, lit(True)),
        store_keys,
        day,
        [output_col],
        "left",
    )
    return flagged.withColumn(output_col, col(output_col).isNotNull())


def with_label_set(
    facts: DataFrame,
    windows: DataFrame,
    store_keys: StoreCodes,
    day: str,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a sorted array of the distinct, non-null ``label_col`` values of matching windows."""
    store_cols = list(store_keys.values())
    intervals = windows.select(
        *(upper(store_col).alias(store_col) for store_col in store_cols),
        label_col,
        START,
        END,
    )
    # The set of active windows can only change on a start date or the day after an end date.
    boundaries = intervals.select(
        *store_cols, struct(label_col, START, END).alias("span")
    )
    boundaries = boundaries.groupBy(*store_cols).agg(collect_set("span").alias("spans"))
    exclusive_ends = transform(f"spans.{END}", lambda end: date_add(end, 1))
    boundaries = boundaries.withColumn(
        START, explode(array_union(f"spans.{START}", exclusive_ends))
    )
    active_windows = F.filter(
        "spans", lambda span: col(START).between(span[START], span[END])
    )
    segments = boundaries.select(
        *store_cols,
        START,
        date_sub(
            lead(START).over(Window.partitionBy(*store_cols).orderBy(START)), 1
        ).alias(END),
        sort_array(array_distinct(array_compact(active_windows[label_col]))).alias(
            output_col
        ),
    )
    labelled = join_windows(facts, segments, store_keys, day, "left").drop(
        *store_cols, START, END
    )
    return labelled.withColumn(output_col, coalesce(output_col, array()))
