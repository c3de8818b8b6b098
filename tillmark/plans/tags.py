"""Current and historical channel tags per contact, derived from the tag change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from tillmark.functions.ids import flag, is_true
from tillmark.operators.sequences import scan_sequences
from tillmark.vocabulary import TAG_DELETE, TAG_SET

TAG_COLUMN = "wecom_channel_source"


def is_valid_change() -> Column:
    """Check that a change has a union id and a timestamp and is a set or a delete. Never null."""
    return is_true(
        isnotnull("union_id")
        & isnotnull("changed_at")
        & col("change_type").isin(TAG_SET, TAG_DELETE)
    )


def states_from_changes(tag_changes: DataFrame) -> DataFrame:
    """Convert each valid change to the contact's resulting tag state."""
    return tag_changes.filter(is_valid_change()).select(
        "union_id",
        TAG_COLUMN,
        col("changed_at").alias("updated_at"),
        "change_id",
        (col("change_type") == TAG_DELETE).alias("deleted"),
    )


def states_from_snapshot(contact_tags: DataFrame) -> DataFrame:
    """Convert tag snapshot rows to states with a null change id."""
    return contact_tags.dropna(subset="union_id").select(
        "union_id",
        TAG_COLUMN,
        "updated_at",
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("deleted"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per contact, ordered by time, change id and tag, with nulls lowest.

    Deleted states are kept as tombstones, so a late-arriving older change cannot restore the contact.
    """
    latest = F.max(struct("updated_at", "change_id", TAG_COLUMN, "deleted"))
    return (
        states.groupBy("union_id")
        .agg(latest.alias("state"))
        .select("union_id", "state.*")
        .select(*states.columns)
    )


def exclude_deleted(states: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``deleted`` flag."""
    return states.filter(~col("deleted")).drop("deleted")


def current_tags(contact_tags: DataFrame, tag_changes: DataFrame) -> DataFrame:
    """Return one current tag per contact by applying the change feed to the lagging snapshot."""
    return exclude_deleted(
        latest_states(
            states_from_snapshot(contact_tags).unionByName(
                states_from_changes(tag_changes)
            )
        )
    )


def tags_after_changes(tag_changes: DataFrame) -> DataFrame:
    """Return each contact's tag, or null, as of each ``changed_at``. Ties go to the highest change id."""
    new_tag = when(col("change_type") == TAG_SET, col(TAG_COLUMN))
    grouped_changes = tag_changes.filter(is_valid_change()).groupBy(
        "union_id", "changed_at"
    )
    return grouped_changes.agg(max_by(new_tag, "change_id").alias(TAG_COLUMN))


def tag_periods(tag_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 tag history, merging consecutive equal tags. ``valid_to`` is exclusive, null if open."""
    keys, order_by = ["union_id"], ["changed_at"]
    history = scan_sequences(
        tags_after_changes(tag_changes),
        keys,
        order_by,
        last_before={"previous": struct(TAG_COLUMN)},
    )
    transitions = scan_sequences(
        history.filter(~col(TAG_COLUMN).eqNullSafe(col("previous")[TAG_COLUMN])).drop(
            "previous"
        ),
        keys,
        order_by,
        sum_before={"earlier_periods": flag(isnotnull(TAG_COLUMN))},
        first_after={"valid_to": col("changed_at")},
    )
    return transitions.dropna(subset=TAG_COLUMN).select(
        "union_id",
        (col("earlier_periods") + 1).alias("version"),
        TAG_COLUMN,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
