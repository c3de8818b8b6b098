"""Write a deduplicated copy of the event log, partitioned by date and event key for partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, unhex, when

from tillmark.functions.clock import from_epoch, has_plausible_time
from tillmark.sinks.published import PublishedTable

# The partition value is the event key if it is path-safe, otherwise a tilde followed by the hex-encoded key.
# Keys too long for a file name share one partition.
_KEY_FOLDER, _LONG_KEYS = "key_folder", "-long"
_PARTITION_SPEC = {
    "event_date": "event_date",
    _KEY_FOLDER: rf"""CASE WHEN octet_length(event_key) > 120 THEN '{_LONG_KEYS}'
        WHEN event_key RLIKE r'\A[A-Za-z0-9][\w.-]*\z' THEN event_key ELSE concat('~', hex(event_key)) END""",
}


def compact_event_log(event_log_df: DataFrame, target: str) -> PublishedTable:
    """Overwrite the table at ``target`` with deduplicated events, partitioned by UTC date and event key.

    Keeps all columns and adds ``event_date`` (null if the client timestamp is implausible) and a
    ``deliveries`` count. Replayed events are exact duplicates, so a plain aggregation removes
    them, mostly map-side before the shuffle.
    """
    deduplicated_df = event_log_df.groupBy(*event_log_df.columns).agg(
        count("*").alias("deliveries")
    )
    event_date = when(has_plausible_time(), from_epoch(col("event_time")).cast("date"))
    table = PublishedTable(event_log_df.sparkSession, target, _PARTITION_SPEC)
    table.replace_rows(deduplicated_df.withColumn("event_date", event_date))
    return table


def read_compacted_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted log, which can be passed to ``Sources`` as ``event_log``.

    ``event_key`` is derived from the partition values, so any filter on it gets partition pruning.
    """
    df = PublishedTable(spark, path).read(folder_names=[_KEY_FOLDER])
    key_partition = col(_KEY_FOLDER)
    event_key = when(
        key_partition.startswith("~"),
        unhex(substr(key_partition, lit(2))).cast("string"),
    ).otherwise(key_partition)
    has_long_key = key_partition.eqNullSafe(_LONG_KEYS)
    short_key_df = df.filter(~has_long_key).withColumn("event_key", event_key)
    return short_key_df.unionByName(df.filter(has_long_key)).drop(_KEY_FOLDER)


def compaction_summary(compacted_df: DataFrame) -> DataFrame:
    """Return the event count, duplicates removed, and first and last received times per event date and key."""
    return compacted_df.groupBy("event_date", "event_key").agg(
        count("*").alias("events"),
        F.sum(col("deliveries") - 1).alias("replays_removed"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
