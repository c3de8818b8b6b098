"""Exactly-once ingestion of the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.clock import has_plausible_time, is_timely
from tillmark.functions.payload import has_readable_payload
from tillmark.sinks.published import PublishedTable
from tillmark.streaming.live import LiveJob, filter_new_events

ACCEPTED = "accepted"


class EventIngest(LiveJob):
    """Routes valid events to ``accepted``, and very late events or those with a bad time or payload to ``quarantine``.

    Events are deduplicated against the target tables, so there is no streaming state to expire.
    """

    def start(self, event_log: DataFrame) -> StreamingQuery:
        route = (
            when(~has_plausible_time(), "bad_time")
            .when(~has_readable_payload(), "bad_payload")
            .when(~is_timely(), "late")
            .otherwise(ACCEPTED)
        )
        return self._start(event_log.withColumn("route", route), self._append)

    def accepted(self) -> PublishedTable:
        return self._table("accepted", "received_at")

    def quarantine(self) -> PublishedTable:
        return self._table("quarantine", "received_at")

    def read(self) -> DataFrame:
        """Return counts of ingested events by received date, route and event key."""
        ingested_events = (
            self.accepted()
            .read()
            .withColumn("route", lit(ACCEPTED))
            .unionByName(self.quarantine().read())
        )
        received_date = col("received_at").cast("date").alias("received_date")
        return ingested_events.groupBy(received_date, "route", "event_key").agg(
            count("*").alias("events")
        )

    def _append(self, batch: DataFrame) -> None:
        is_valid = col("route") == ACCEPTED
        accepted_table = self.accepted()
        quarantine_table = self.quarantine()
        accepted_table.append(
            filter_new_events(accepted_table, batch.filter(is_valid).drop("route"))
        )
        quarantine_table.append(
            filter_new_events(quarantine_table, batch.filter(~is_valid))
        )
