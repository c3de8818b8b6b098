"""Event time expressions and audit columns, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, date_format, lit, when

from tillmark.functions.ids import is_true
from tillmark.run import Run

MICROS_PER_SECOND = 1_000_000
MAX_DELIVERY_DELAY = timedelta(hours=72)
AUDIT_SCHEMA = {"dl_batch_date": "string", "dl_load_time": "timestamp_ntz"}

_EPOCH = datetime(1970, 1, 1)
# Beyond this many seconds from the epoch, a timestamp overflows.
_MAX_EPOCH_SECONDS = 9 * 10**12


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``time_zone``. Out-of-range values become null."""
    valid_seconds = when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    utc = timestamp_ntz_literal(_EPOCH) + valid_seconds.cast("interval second")
    return (
        utc if time_zone == "UTC" else convert_timezone(lit("UTC"), lit(time_zone), utc)
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(19,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def is_completed(run: Run) -> Column:
    """Check that the event occurred before the run date. Compares raw epoch seconds to allow file skipping."""
    return (col("event_time") >= 0) & (col("event_time") < run.day_start_epoch)


def has_plausible_time() -> Column:
    """Check that the sender's ``event_time`` is positive and no later than ``received_at``. Never null."""
    seconds = col("event_time")
    return is_true((seconds > 0) & (from_epoch(seconds) <= col("received_at")))


def is_timely() -> Column:
    """Check that the event was received 0 to 72 hours after its event time. Never null."""
    event_ts = from_epoch(col("event_time"))
    return is_true(col("received_at").between(event_ts, event_ts + MAX_DELIVERY_DELAY))


def batch_date(timestamp: Column) -> Column:
    """Format the date of a ``timestamp_ntz`` as ``yyyyMMdd``."""
    return date_format(timestamp.cast("date"), "yyyyMMdd")


def audit_columns(run: Run) -> dict[str, Column]:
    """Return the two audit columns appended to every report."""
    return {
        "dl_batch_date": batch_date(timestamp_ntz_literal(run.time)),
        "dl_load_time": timestamp_ntz_literal(run.time),
    }
