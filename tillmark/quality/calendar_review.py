"""Check the manually maintained calendar for overlapping or duplicate rows, which inflate report metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    struct,
    upper,
    when,
)

from tillmark.functions.ids import flag, is_true
from tillmark.functions.measures import total
from tillmark.operators.calendar import END, START
from tillmark.operators.joins import lookup_join
from tillmark.vocabulary import IN_STORE

_NAME = "sub_event_name"
_VENUE = "event_store_type"


def review_calendar(calendar: DataFrame, venue: str | None = None) -> DataFrame:
    """Return calendar rows, optionally for one ``venue``, with overlap counts against the full calendar.

    Rows overlap when they share a registration store and a day. ``same_venue_clashes`` counts overlapping
    rows with the same sub-campaign and venue, including duplicates. ``other_sub_campaigns`` counts the
    other distinct sub-campaigns that overlap. ``instore_rows`` counts the sub-campaign's in-store rows
    at that store; the reports assume 1.
    """
    keyed_rows = calendar.withColumn(
        "own", struct(upper("reg_store_code").alias("store"), _NAME, _VENUE, START, END)
    )
    entries = (
        keyed_rows.groupBy("own")
        .agg(count("*").alias("copies"))
        .withColumn("store", col("own.store"))
    )
    same_store_pairs = lookup_join(
        entries.drop("copies"),
        entries.withColumnRenamed("own", "other"),
        ["store"],
        "left",
    )

    entry = col("own")
    other = col("other")
    duplicate_count = col("copies")
    overlap_conditions = [
        left[START] <= right[END] for left in (entry, other) for right in (entry, other)
    ]
    overlaps = reduce(and_, overlap_conditions)
    same_name = entry[_NAME] == other[_NAME]
    is_same_venue_overlap = overlaps & same_name & (entry[_VENUE] == other[_VENUE])
    overlap_stats = same_store_pairs.groupBy("own").agg(
        greatest(datediff(entry[END], entry[START]) + 1, lit(0)).alias("window_days"),
        total(
            when(is_same_venue_overlap, duplicate_count - flag(entry == other))
        ).alias("same_venue_clashes"),
        count_distinct(when(overlaps & ~is_true(same_name), other[_NAME])).alias(
            "other_sub_campaigns"
        ),
        total(when(same_name & (other[_VENUE] == IN_STORE), duplicate_count)).alias(
            "instore_rows"
        ),
    )
    selected_rows = (
        keyed_rows if venue is None else keyed_rows.filter(col(_VENUE) == venue)
    )
    return selected_rows.join(overlap_stats, "own").drop("own")
