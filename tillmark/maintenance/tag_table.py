"""A table of each person's current channel tag, maintained by merging tag changes."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.tags import (
    is_valid_change,
    latest_states,
    exclude_deleted,
    states_from_changes,
    states_from_snapshot,
)
from tillmark.sinks.merge import partition_by_bucket, partition_by_period, merge_into
from tillmark.sinks.published import PublishedTable

DEFAULT_BUCKETS = 32


class TagTable:
    """Manages ``<target>/people``, hashed into ``buckets`` partitions, and ``<target>/invalid_changes``.

    Merges keep the latest state for each person, so merging snapshots and changes is idempotent
    and order-independent.
    """

    def __init__(
        self, spark: SparkSession, target: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.people = PublishedTable(
            spark, f"{target}/people", partition_by_bucket("union_id", buckets)
        )
        self.invalid_changes = PublishedTable(
            spark,
            f"{target}/invalid_changes",
            partition_by_period("received_at", "month"),
        )

    def merge_snapshot(self, contact_tags: DataFrame) -> None:
        merge_into(self.people, states_from_snapshot(contact_tags), latest_states)

    def merge_changes(self, tag_changes: DataFrame) -> None:
        """Apply valid changes as inserts, updates and deletes, and quarantine invalid ones."""
        merge_into(
            self.invalid_changes,
            tag_changes.filter(~is_valid_change()),
            DataFrame.distinct,
        )
        merge_into(self.people, states_from_changes(tag_changes), latest_states)

    def read(self) -> DataFrame:
        """Return one row per person, excluding deleted people. ``change_id`` is null for snapshot rows."""
        return exclude_deleted(self.people.read())
