"""Streaming counts of contact adds, and alerts on repeated scans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.clock import from_epoch, is_timely, seconds_between
from tillmark.functions.payload import with_payload_fields
from tillmark.operators.calendar import campaign_windows, with_label_set
from tillmark.operators.joins import lookup_join
from tillmark.plans.events import SCANNED_STORE_JOIN_KEYS
from tillmark.plans.people import stand_tag_sets
from tillmark.scratch import materialize
from tillmark.sinks.merge import keep_max_per_key, merge_into
from tillmark.streaming.live import (
    LiveJob,
    get_first_write_metadata,
    filter_new_events,
    get_partitions_with_offsets,
)
from tillmark.vocabulary import CONTACT_ADD, IN_STORE, OFF_SITE, VENUES

_BURST_KEY = ("unionId", "store", "window_start")
_BURST_SLIDE_INTERVAL = timedelta(minutes=5)


class HourlyContactAdds(LiveJob):
    """Counts on-time contact adds per sub-campaign, venue and UTC hour.

    Each add counts once per sub-campaign. It is attributed to the off-site stand if the person has its
    tag, otherwise to the store. Unlike in the nightly report, attribution ignores the person's other adds.
    """

    def start(
        self, event_log: DataFrame, calendar: DataFrame, contact_tags: DataFrame
    ) -> StreamingQuery:
        tags = materialize(
            stand_tag_sets(contact_tags, calendar, "unionId").filter(
                size("tags_held") > 0
            ),
            "tags",
        )

        def process_batch(batch: DataFrame) -> None:
            counts_table = self._table("counts", "hour_start")
            dedup_table = self._table("seen", "event_time")
            new_adds = materialize(filter_new_events(dedup_table, batch), "fresh-adds")
            if metadata := get_first_write_metadata(counts_table, dedup_table):
                merge_into(
                    counts_table,
                    materialize(_count_hourly_adds(new_adds, calendar, tags), "counts"),
                    _sum_hourly_counts,
                    **metadata,
                )
            dedup_table.append(new_adds.select("event_id", "event_time"))

        return self._start(_get_on_time_contact_adds(event_log), process_batch)

    def read(self) -> DataFrame:
        return self._table("counts", "hour_start").read()


class ScanBursts(LiveJob):
    """Detects repeated scans by one person at one store, using ten-minute windows that slide every five minutes.

    Scans are deduplicated and stored, and the windows affected by a micro-batch are recomputed from them.
    """

    def start(self, event_log: DataFrame, min_adds: int = 5) -> StreamingQuery:
        def process_batch(batch: DataFrame) -> None:
            scans_table = self._table("scans", "event_time")
            alerts_table = self._table("alerts", "window_start")
            scans_table.append(filter_new_events(scans_table, batch))
            candidate_scans = scans_table.read(
                get_partitions_with_offsets(
                    scans_table,
                    batch,
                    "event_time",
                    -2 * _BURST_SLIDE_INTERVAL,
                    2 * _BURST_SLIDE_INTERVAL,
                )
            )
            affected_windows = _assign_burst_windows(batch).select(*_BURST_KEY)
            window_counts = (
                lookup_join(
                    _assign_burst_windows(candidate_scans),
                    affected_windows,
                    _BURST_KEY,
                    "left_semi",
                    skew_probe=candidate_scans,
                )
                .groupBy(*_BURST_KEY)
                .agg(
                    count("*").alias("adds"),
                    F.min("event_time").alias("first_time"),
                    F.max("event_time").alias("last_time"),
                )
            )
            merge_into(
                alerts_table,
                materialize(window_counts.filter(col("adds") >= min_adds), "bursts"),
                keep_max_per_key(*_BURST_KEY),
            )

        adds = _get_on_time_contact_adds(event_log).filter(
            (col("unionId") != "") & (col("store_codes") != "")
        )
        return self._start(
            adds.withColumn("store", upper("store_codes")).drop("store_codes"),
            process_batch,
        )

    def read(self) -> DataFrame:
        return self._table("alerts", "window_start").read()


def _get_on_time_contact_adds(event_log: DataFrame) -> DataFrame:
    on_time_adds = event_log.filter((col("event_key") == CONTACT_ADD) & is_timely())
    timestamped_adds = on_time_adds.select(
        "event_id", from_epoch(col("event_time")).alias("event_time"), "attributes"
    )
    return with_payload_fields(timestamped_adds, ["store_codes", "unionId"])


def _count_hourly_adds(
    adds: DataFrame, calendar: DataFrame, tags: DataFrame
) -> DataFrame:
    windows = campaign_windows(calendar, *VENUES, named="sub_event_name")
    windows = windows.withColumn(
        "venue", struct("sub_event_name", "event_store_type", "wecom_tag")
    )
    adds_with_venues = with_label_set(
        adds, windows, SCANNED_STORE_JOIN_KEYS, "event_time", "venue", "venues"
    )
    adds_with_venues = adds_with_venues.withColumn(
        "sub_event_name", explode(array_distinct("venues.sub_event_name"))
    )
    return _sum_hourly_counts(
        lookup_join(adds_with_venues, tags, ["unionId"], "left", skew_probe=adds)
        .withColumn("event_store_type", _attribute_venue())
        .dropna(subset="event_store_type")
        .withColumns(
            {"hour_start": _floor_event_time(timedelta(hours=1)), "adds": lit(1)}
        )
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sub_event_name", "event_store_type", "hour_start").agg(
        F.sum("adds").alias("adds")
    )


def _attribute_venue() -> Column:
    """Return the venue type for ``sub_event_name``, based on the ``venues`` active for the add's store and date."""
    sub_campaign_venues = F.filter(
        "venues", lambda venue: venue["sub_event_name"] == col("sub_event_name")
    )
    off_site_tags = F.filter(
        sub_campaign_venues, lambda venue: venue["event_store_type"] == OFF_SITE
    )["wecom_tag"]
    has_in_store_venue = array_contains(
        sub_campaign_venues["event_store_type"], IN_STORE
    )
    return when(arrays_overlap(off_site_tags, "tags_held"), OFF_SITE).when(
        has_in_store_venue, IN_STORE
    )


def _assign_burst_windows(scans: DataFrame) -> DataFrame:
    return scans.withColumn(
        "window_start",
        explode(
            array(
                _floor_event_time(_BURST_SLIDE_INTERVAL),
                _floor_event_time(_BURST_SLIDE_INTERVAL) - _BURST_SLIDE_INTERVAL,
            )
        ),
    )


def _floor_event_time(interval: timedelta) -> Column:
    """Round ``event_time`` down to a multiple of ``interval`` since the epoch."""
    epoch_seconds = seconds_between(from_epoch(lit(0)), col("event_time"))
    return from_epoch(
        epoch_seconds - pmod(epoch_seconds, lit(int(interval.total_seconds())))
    )
