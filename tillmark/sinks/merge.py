"""Upserts into a partitioned table that rewrite only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillmark.sinks.published import PublishedTable


def partition_by_period(time_col: str, period: str) -> dict[str, str]:
    """Return a layout that partitions by the ``day``, ``week`` or ``month`` of a date or timestamp column."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"Not a partition period: {period}.")
    date_expr = f"cast({time_col} AS date)"
    return {
        f"{time_col}_{period}": (
            date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
        )
    }


def partition_by_bucket(key: str, num_buckets: int) -> dict[str, str]:
    """Return a layout that hash-partitions ``key`` into a fixed number of buckets."""
    return {"bucket": f"pmod(xxhash64({key}), {num_buckets})"}


def merge_into(
    table: PublishedTable,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    **metadata,
) -> None:
    """Upsert ``rows`` into their partitions, using ``merge_fn`` to reduce existing and new rows to one per key.

    A key must always map to the same partition. The table is created if it does not exist.
    """
    affected_partitions = table.partitions_of(rows)
    candidates = (
        table.read(affected_partitions).unionByName(rows) if table.version else rows
    )
    table.replace_partitions(merge_fn(candidates), affected_partitions, **metadata)


def keep_max_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge_fn`` for running totals that keeps the maximum row per key, ordered by the non-key columns.

    If the first non-key column is an increasing count, merging a stale or duplicate update is a no-op.
    """

    def select_max_rows(rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in keys))
        return (
            rows.groupBy(*keys)
            .agg(F.max(values).alias("kept"))
            .select(*keys, "kept.*")
            .select(*rows.columns)
        )

    return select_max_rows
