"""Shared base for streaming jobs: target directory, checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from tillmark.scratch import materialize, scratch_scope
from tillmark.session import session_settings, shuffle_partitions
from tillmark.sinks.merge import partition_by_period
from tillmark.sinks.published import PublishedTable
from tillmark.sinks.retention import Retention


@dataclass(frozen=True)
class LiveJob(ABC):
    """A streaming job that stores its checkpoint and its tables, partitioned by ``period``, under ``target``.

    Spark may replay the last micro-batch after a restart. Every job merges batches idempotently,
    which gives exactly-once results. Without a ``trigger_interval``, the job processes all
    available data and then stops. ``state_partitions`` is fixed when the job first starts and
    defaults to the session's number of shuffle partitions. If ``retention`` is set, the job
    deletes the files that it wrote and later superseded.

    Rows may arrive out of order and arbitrarily late. There is no watermark: a job keeps the state
    it needs about past events in its tables, and each batch reads only the relevant partitions.
    """

    spark: SparkSession
    target: str
    period: str = "day"
    trigger_interval: str | None = None
    state_partitions: int | None = None
    retention: Retention | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _table(self, name: str, time_col: str) -> PublishedTable:
        return PublishedTable(
            self.spark,
            f"{self.target}/{name}",
            partition_by_period(time_col, self.period),
            self.retention,
        )

    def _start(
        self,
        stream: DataFrame,
        merge_fn: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, _: int) -> None:
            # Materialize the batch so that it is not recomputed each time it is used.
            with scratch_scope():
                merge_fn(materialize(batch, "batch", reader=self.spark))
            if self.retention:
                self.retention.sweep()

        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        num_partitions = self.state_partitions or shuffle_partitions(self.spark)
        with session_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.start(checkpointLocation=f"{self.target}/_checkpoint")


def filter_new_events(table: PublishedTable, events: DataFrame) -> DataFrame:
    """Return the distinct ``events`` not yet in ``table``, which is partitioned by one of their time columns.

    A replayed event keeps its original timestamps, so only its original partition is read, however late it arrives.
    """
    if not table.version:
        return events.distinct()
    stored_ids = table.read(table.partitions_of(events)).select("event_id")
    # Semi-join first so that a small batch can be broadcast, which avoids shuffling the stored partitions.
    duplicate_ids = stored_ids.join(
        events.select("event_id").distinct(), "event_id", "left_semi"
    )
    return (
        events.distinct()
        .join(duplicate_ids, "event_id", "left_anti")
        .select(*events.columns)
    )


def get_first_write_metadata(
    first_table: PublishedTable, second_table: PublishedTable
) -> dict | None:
    """Return the commit metadata for the first write of a batch that is written to two tables in sequence.

    Return None if a previous attempt stopped between the two writes, so only the second write remains.
    """
    metadata = {"precedes_version": second_table.version + 1}
    return None if first_table.notes == metadata else metadata


def get_partitions_with_offsets(
    table: PublishedTable, df: DataFrame, time_col: str, *offsets: timedelta
) -> set[str]:
    """Return the partitions for ``time_col`` and for ``time_col`` plus each offset. Offsets must be shorter than a day."""
    timestamps = array(time_col, *(col(time_col) + offset for offset in offsets))
    return table.partitions_of(df.select(explode(timestamps).alias(time_col)))
