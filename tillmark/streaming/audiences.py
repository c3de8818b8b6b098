"""Streaming audience counts per channel tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.ids import is_true
from tillmark.maintenance.tag_table import DEFAULT_BUCKETS
from tillmark.operators.joins import lookup_join
from tillmark.plans.tags import (
    TAG_COLUMN,
    is_valid_change,
    latest_states,
    exclude_deleted,
    states_from_changes,
)
from tillmark.scratch import materialize
from tillmark.sinks.keyed import KeyedTable
from tillmark.sinks.merge import partition_by_bucket, merge_into
from tillmark.sinks.published import PublishedTable
from tillmark.streaming.live import LiveJob, get_first_write_metadata


class TagAudiences(LiveJob):
    """Tracks each person's latest tag state, regardless of arrival order, and counts the members of each audience.

    Each micro-batch upserts the changed states and updates the counts incrementally. An audience is
    rescanned only when its most recently updated member leaves and no member at least as recent joins.
    Invalid changes are quarantined in ``invalid_changes``.
    """

    def start(
        self, tag_changes: DataFrame, buckets: int = DEFAULT_BUCKETS
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame) -> None:
            invalid_changes = batch.filter(~is_valid_change())
            merge_into(
                self._table("invalid_changes", "received_at"),
                invalid_changes,
                DataFrame.distinct,
            )
            log = PublishedTable(
                self.spark,
                f"{self.target}/people",
                partition_by_bucket("union_id", buckets),
                self.retention,
            )
            self._apply(states_from_changes(batch), KeyedTable(log, ["union_id"]))

        return self._start(tag_changes, process_batch)

    def read(self) -> DataFrame:
        return self._audiences().read()

    def _audiences(self) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.target}/audiences", retention=self.retention
        )

    def _apply(self, states: DataFrame, state_table: KeyedTable) -> None:
        previous_states = states.limit(0)
        if state_table.log.version:
            previous_states = materialize(
                state_table.read(
                    state_table.log.partitions_of(states), states.select("union_id")
                ),
                "states",
            )
        changed_states = materialize(
            latest_states(previous_states.unionByName(states)).subtract(
                previous_states
            ),
            "states",
        )
        audiences_table = self._audiences()
        if metadata := get_first_write_metadata(audiences_table, state_table.log):
            counts = _aggregate_audiences(changed_states)
            if audiences_table.version:
                removed_counts = _aggregate_audiences(
                    previous_states.join(changed_states, "union_id", "left_semi")
                )
                counts = _apply_membership_changes(
                    audiences_table.read(),
                    counts,
                    removed_counts,
                    state_table,
                    changed_states,
                )
            audiences_table.replace_rows(counts, **metadata)
        state_table.upsert(changed_states)


def _aggregate_audiences(states: DataFrame) -> DataFrame:
    members_by_tag = (
        exclude_deleted(states).dropna(subset=TAG_COLUMN).groupBy(TAG_COLUMN)
    )
    return members_by_tag.agg(
        count("*").alias("people"), F.max("updated_at").alias("latest_change")
    )


def _apply_membership_changes(
    existing_counts: DataFrame,
    added_counts: DataFrame,
    removed_counts: DataFrame,
    state_table: KeyedTable,
    changed_states: DataFrame,
) -> DataFrame:
    """Update each audience's size and latest change time to account for added and removed members."""
    with_deltas = existing_counts.join(
        added_counts.toDF(TAG_COLUMN, "joiners", "last_joined"), TAG_COLUMN, "full"
    )
    with_deltas = with_deltas.join(
        removed_counts.toDF(TAG_COLUMN, "leavers", "last_left"), TAG_COLUMN, "left"
    ).fillna(0)
    is_superseded = is_true(col("last_joined") >= col("latest_change"))
    needs_rescan = is_true(col("last_left") == col("latest_change")) & ~is_superseded
    counts = with_deltas.select(
        TAG_COLUMN,
        (col("people") + col("joiners") - col("leavers")).alias("people"),
        when(needs_rescan, col("last_joined"))
        .otherwise(greatest("latest_change", "last_joined"))
        .alias("latest"),
        needs_rescan.alias("is_unknown"),
    )
    counts = materialize(counts.filter(col("people") > 0), "audiences")

    tags_to_rescan = counts.filter("is_unknown").select(TAG_COLUMN)
    if not tags_to_rescan.isEmpty():
        candidate_ids = lookup_join(
            state_table.log.read(), tags_to_rescan, [TAG_COLUMN], "left_semi"
        ).select("union_id")
        unchanged_ids = materialize(
            candidate_ids.distinct().join(changed_states, "union_id", "left_anti"),
            "holders",
        )
        latest_per_tag = _aggregate_audiences(
            state_table.read(among=unchanged_ids)
        ).drop("people")
        counts = counts.join(latest_per_tag, TAG_COLUMN, "left").withColumn(
            "latest", greatest("latest", "latest_change")
        )
    return counts.select(TAG_COLUMN, "people", col("latest").alias("latest_change"))
