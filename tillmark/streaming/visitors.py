"""Streaming sessionization and attribution of registrations to contact adds.

Both results are complete after every batch, including open sessions and unmatched registrations,
and are updated when a late event arrives. Each batch recomputes only the tracking ids it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.clock import from_epoch, is_timely, seconds_between
from tillmark.functions.ids import flag
from tillmark.functions.payload import with_payload_fields
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import asof_join
from tillmark.scratch import materialize
from tillmark.sinks.keyed import KeyedTable
from tillmark.streaming.live import (
    LiveJob,
    get_first_write_metadata,
    filter_new_events,
    get_partitions_with_offsets,
)
from tillmark.vocabulary import CONTACT_ADD, REGISTRATION

SESSION_GAP = timedelta(minutes=30)
MATCH_WINDOW = timedelta(hours=1)

_SESSION_KEY = ("gio_id", "session_end")
_SESSION_COUNT_COLUMNS = ("events", "contact_adds", "registrations")


class VisitorSessions(LiveJob):
    """Group each tracking id's timely events into sessions, with at most 30 minutes between consecutive events."""

    def start(self, event_log: DataFrame) -> StreamingQuery:
        events = event_log.filter(is_timely() & isnotnull("gio_id")).drop("attributes")
        return self._start(events, self._merge)

    def read(self) -> DataFrame:
        return self._sessions().read()

    def _sessions(self) -> KeyedTable:
        return KeyedTable(self._table("sessions", "session_end"), _SESSION_KEY)

    def _merge(self, batch: DataFrame) -> None:
        sessions_table = self._sessions()
        seen_table = self._table("seen", "received_at")
        new_events = materialize(filter_new_events(seen_table, batch), "fresh-events")
        if metadata := get_first_write_metadata(sessions_table.log, seen_table):
            partial_sessions = materialize(
                _build_partial_sessions(new_events), "pieces"
            )
            candidate_sessions = materialize(
                _get_candidate_sessions(partial_sessions, sessions_table), "sessions"
            )
            merged_sessions = materialize(
                _merge_sessions(candidate_sessions.unionByName(partial_sessions)),
                "sessions",
            )
            stale_keys = candidate_sessions.select(*_SESSION_KEY).subtract(
                merged_sessions.select(*_SESSION_KEY)
            )
            sessions_table.upsert(
                merged_sessions.subtract(candidate_sessions), stale_keys, **metadata
            )
        seen_table.append(new_events.select("event_id", "received_at"))


def _get_candidate_sessions(
    partial_sessions: DataFrame, sessions_table: KeyedTable
) -> DataFrame:
    """Return stored sessions with the same tracking ids that end late enough to merge with a partial session."""
    if not sessions_table.log.version:
        return partial_sessions.limit(0)
    (min_partition,) = sessions_table.log.partitions_of(
        partial_sessions.agg(
            (F.min("session_start") - SESSION_GAP).alias("session_end")
        )
    )
    partitions = {
        partition
        for partition in sessions_table.log.partitions()
        if partition >= min_partition
    }
    return sessions_table.read(partitions, among=partial_sessions.select("gio_id"))


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per tracking id into time buckets of length ``SESSION_GAP``.

    Events in one bucket always share a session, so even a hot key such as a kiosk yields at most 48 rows a day.
    """
    event_key = col("event_key")
    return (
        events.groupBy(
            "gio_id",
            floor(col("event_time") / SESSION_GAP.total_seconds()).alias("slot"),
        )
        .agg(
            from_epoch(F.min("event_time")).alias("session_start"),
            from_epoch(F.max("event_time")).alias("session_end"),
            count("*").alias("events"),
            count_if(event_key == CONTACT_ADD).alias("contact_adds"),
            count_if(event_key == REGISTRATION).alias("registrations"),
        )
        .drop("slot")
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    visitor_window = Window.partitionBy("gio_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", flag(col("session_start") > previous_end + SESSION_GAP)
        )
        .withColumn("session", F.sum("opens").over(visitor_window))
        .groupBy("gio_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS),
        )
        .drop("session")
    )


class RegistrationMatches(LiveJob):
    """Match each timely registration to the latest contact add with the same tracking id in the preceding hour."""

    def start(self, event_log: DataFrame) -> StreamingQuery:
        timely_events = event_log.filter(
            col("event_key").isin(CONTACT_ADD, REGISTRATION) & is_timely()
        )
        events = with_payload_fields(timely_events, ["code_name"]).withColumn(
            "event_time", from_epoch(col("event_time"))
        )
        return self._start(events.drop("received_at"), self._merge)

    def read(self) -> DataFrame:
        return self._matches().read()

    def _matches(self) -> KeyedTable:
        return KeyedTable(self._table("matches", "event_time"), ["event_id", "gio_id"])

    def _merge(self, batch: DataFrame) -> None:
        adds_table = self._table("adds", "event_time")
        matches_table = self._matches()
        new_adds = batch.filter((col("event_key") == CONTACT_ADD) & isnotnull("gio_id"))
        adds_table.append(
            filter_new_events(
                adds_table,
                new_adds.select("gio_id", "event_time", "event_id", "code_name"),
            )
        )

        registrations = batch.filter(col("event_key") == REGISTRATION).select(
            "event_id", "gio_id", "event_time"
        )
        if matches_table.log.version:
            partitions = get_partitions_with_offsets(
                matches_table.log, new_adds, "event_time", MATCH_WINDOW
            )
            affected_matches = matches_table.read(
                partitions, among=new_adds.select("gio_id")
            )
            registrations = registrations.unionByName(
                affected_matches.select(*registrations.columns)
            )
        registrations = materialize(registrations.distinct(), "registrations")
        lookback_adds = adds_table.read(
            get_partitions_with_offsets(
                adds_table, registrations, "event_time", -MATCH_WINDOW
            )
        )
        candidate_adds = lookup_join(
            lookback_adds, registrations.select("gio_id"), ["gio_id"], "left_semi"
        )
        matches_table.upsert(
            _match_registrations_to_adds(registrations, candidate_adds)
        )


def _match_registrations_to_adds(
    registrations: DataFrame, adds: DataFrame
) -> DataFrame:
    renamed_adds = adds.withColumnsRenamed(
        {"event_time": "added_at", "event_id": "add_event_id"}
    )
    return (
        asof_join(
            registrations,
            renamed_adds,
            ["gio_id"],
            "event_time",
            "added_at",
            within=MATCH_WINDOW,
        )
        .withColumn(
            "seconds_to_register", seconds_between(col("added_at"), col("event_time"))
        )
        .drop("added_at")
    )
