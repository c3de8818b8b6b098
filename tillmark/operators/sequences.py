"""Skew-aware window operators for ordered sequences too large for one task.

A window function sends all rows of a key to one task, which stalls on hot keys such as a house card or kiosk.
Hot keys are instead range-partitioned into evenly sized slices. Windows run within each slice and
are combined with a small aggregate of the other slices. All other keys use a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillmark.functions.ids import row_hash
from tillmark.operators.sizing import fits_one_task, find_hot_keys
from tillmark.scratch import materialize
from tillmark.session import shuffle_partitions

_SLICE, _KEY_HASH = "_slice", "_key_hash"


def scan_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    first_after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Each mapping is keyed by output column: ``sum_before`` sums an expression over the preceding rows (0 for
    the first row), ``last_before`` takes its last non-null value among them, and ``first_after`` its
    first non-null value among the following rows. With no ``keys``, the table is one sequence. Rows
    tied on ``order_by`` are ordered arbitrarily and stay in one slice, so add a tiebreaker if ties are common.
    """
    scan = _SequenceScan(
        keys,
        order_by,
        list(sum_before or ()),
        list(last_before or ()),
        list(first_after or ()),
    )
    input_exprs = {**(sum_before or {}), **(last_before or {}), **(first_after or {})}
    prepared_df = rows.withColumns({**input_exprs, _KEY_HASH: xxhash64(lit(0), *keys)})
    if not keys:
        result_df = scan.in_slices(prepared_df)
    elif fits_one_task(prepared_df):
        result_df = scan.by_key(prepared_df)
    else:
        materialized_df = materialize(prepared_df, "sequences")
        hot_keys = find_hot_keys(materialized_df, col(_KEY_HASH))
        result_df = scan.by_key(materialized_df.filter(~col(_KEY_HASH).isin(hot_keys)))
        if hot_keys:
            result_df = result_df.unionByName(
                scan.in_slices(materialized_df.filter(col(_KEY_HASH).isin(hot_keys)))
            )
    return result_df.withColumns(
        {name: coalesce(name, lit(0)) for name in scan.sums}
    ).drop(_KEY_HASH)


@dataclass(frozen=True)
class _SequenceScan:
    keys: Sequence[str]
    order: Sequence[str]
    sums: list[str]
    lasts: list[str]
    firsts: list[str]

    def by_key(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            self._over(Window.partitionBy(*self.keys).orderBy(*self.order))
        )

    def in_slices(self, rows: DataFrame) -> DataFrame:
        # Range boundaries come from a sample, so materialize the slices to keep them stable.
        num_slices = shuffle_partitions(rows.sparkSession)
        partition_cols = [_SLICE, _KEY_HASH, *self.keys]
        ranged_df = rows.repartitionByRange(
            num_slices, _KEY_HASH, *self.keys, *self.order
        )
        sliced_df = materialize(
            ranged_df.withColumn(_SLICE, spark_partition_id()), "slices"
        )

        partitioned_df = sliced_df.repartitionById(num_slices, _SLICE)
        local_df = partitioned_df.withColumns(
            self._over(Window.partitionBy(*partition_cols).orderBy(*self.order))
        )
        carry_df = broadcast(self._carried(sliced_df))
        carry = col("_carried")
        joined_df = local_df.join(
            carry_df,
            [col(name).eqNullSafe(carry[name]) for name in partition_cols],
            "left",
        )
        sums = {
            name: coalesce(col(name) + carry[name], name, carry[name])
            for name in self.sums
        }
        return joined_df.withColumns(
            {
                **{
                    name: value.cast(local_df.schema[name].dataType)
                    for name, value in sums.items()
                },
                **{
                    name: coalesce(name, carry[name])
                    for name in (*self.lasts, *self.firsts)
                },
            }
        ).drop(_SLICE, "_carried")

    def _carried(self, sliced_df: DataFrame) -> DataFrame:
        """Compute the values carried into each slice from the other slices of the same key.

        Only a key that ends a slice can span several slices, so there are at most two rows per slice.
        """
        boundary_keys_df = (
            sliced_df.groupBy(_SLICE)
            .agg(F.max(_KEY_HASH).alias(_KEY_HASH))
            .select(_KEY_HASH)
        )
        sort_keys = {
            name: when(isnotnull(name), struct(*self.order))
            for name in (*self.lasts, *self.firsts)
        }
        summary_df = (
            sliced_df.join(broadcast(boundary_keys_df), _KEY_HASH, "left_semi")
            .groupBy(_SLICE, _KEY_HASH, *self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in self.sums),
                *(max_by(name, sort_keys[name]).alias(name) for name in self.lasts),
                *(min_by(name, sort_keys[name]).alias(name) for name in self.firsts),
            )
        )
        carry_df = summary_df.withColumns(
            self._over(Window.partitionBy(_KEY_HASH, *self.keys).orderBy(_SLICE))
        )
        return carry_df.select(struct("*").alias("_carried"))

    def _over(self, window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: F.sum(name).over(preceding_window) for name in self.sums},
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.lasts
            },
            **{
                name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in self.firsts
            },
        }


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by`` ascending, nulls first."""
    counted_df = scan_sequences(rows, keys, order_by, sum_before={output_col: lit(1)})
    return counted_df.withColumn(output_col, col(output_col) + 1)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    With ``forward``, match the earliest row at or after it. ``within`` is an inclusive time
    tolerance. Unmatched left rows get nulls, and null keys and times never match. Ties on time
    resolve to the greatest right row, compared column by column. Both sides are unioned into
    one sequence, so the cost scales with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in right.columns if name not in on]
    left_df = left.select(
        *on,
        col(left_time).alias("_time"),
        lit(0).alias("_side"),
        row_hash(left).alias("_spread"),
        struct(*left.columns).alias("_row"),
    )
    right_df = (
        right.dropna(subset=[*on, right_time])
        .groupBy(*on, col(right_time).alias("_time"))
        .agg(F.max(struct(*value_cols)).alias("_offer"))
        .withColumn("_side", lit(1 if forward else -1))
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    scan_kwargs = {
        "first_after" if forward else "last_before": {"_offer": col("_offer")}
    }
    matched_df = scan_sequences(
        combined_df, on, ["_time", "_side", "_spread"], **scan_kwargs
    ).filter(col("_side") == 0)
    if within is not None:
        time_diff = F.abs(col("_offer")[right_time] - col("_time"))
        matched_df = matched_df.withColumn(
            "_offer", when(time_diff <= lit(within), col("_offer"))
        )
    return matched_df.select("_row.*", "_offer.*")
