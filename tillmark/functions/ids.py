"""Member ids, row hashes and flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64


def member_number(id_col: str) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint (``007`` becomes 7). Return null for any other id.

    A plain cast would also accept signs and padding, and would fail the job on an id like ``GUEST``.
    """
    raw_id = col(id_col)
    return when(raw_id.rlike(r"\A[0-9]{1,18}\z"), raw_id.try_cast("bigint"))


def row_hash(df: DataFrame) -> Column:
    """Compute a row hash that is deterministic across task retries.

    Floating-point and collection columns are excluded because sums and lists depend on row order.
    """
    excluded_types = ("double", "float", "array<", "map<")
    return xxhash64(
        lit(0),
        *(
            name
            for name, dtype in df.dtypes
            if not any(t in dtype for t in excluded_types)
        )
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)
