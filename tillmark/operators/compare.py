"""Row-by-row comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

INSERT = "insert"
DELETE = "delete"
UPDATE = "update"
UNCHANGED = "unchanged"


def compare_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key with its ``row_change`` and the non-key columns as ``before`` and ``after`` structs.

    ``keys`` must be unique on each side. Comparisons are null-safe for both keys and values. If a
    key is missing from one side, that side's struct is null.
    """
    value_cols = [name for name in before.columns if name not in keys]
    old = before.select(struct(*keys).alias("key"), struct(*value_cols).alias("before"))
    new = after.select(struct(*keys).alias("key"), struct(*value_cols).alias("after"))
    row_change = (
        when(col("before").isNull(), INSERT)
        .when(col("after").isNull(), DELETE)
        .when(col("before") == col("after"), UNCHANGED)
        .otherwise(UPDATE)
    )
    return old.join(new, "key", "full").select(
        row_change.alias("row_change"), "key.*", "before", "after"
    )
