"""Tests for the streaming jobs, restarting each job between batches and replaying its last batch."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import generate_messy_tables
from tests.rows import (
    parse_timestamp,
    contact_add_row,
    day,
    event_row,
    in_store_campaign_row,
    order_line_row,
    member_row,
    registration_row,
    off_site_campaign_row,
    tag_change_row,
    contact_tag_row,
    write_table,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark import PublishedTable, Sources
from tillmark.session import session_settings
from tillmark.sinks.retention import Retention
from tillmark.sources.feeds import read_feed
from tillmark.streaming.audiences import TagAudiences
from tillmark.streaming.contacts import HourlyContactAdds, ScanBursts
from tillmark.streaming.ingest import EventIngest
from tillmark.streaming.sales import DailyCampaignSales, MemberConversions
from tillmark.streaming.visitors import RegistrationMatches, VisitorSessions
from tillmark.vocabulary import IN_STORE, OFF_SITE

CALENDAR = [
    in_store_campaign_row("SUB1", "08-01", "08-05"),
    in_store_campaign_row("SUB1", "08-02", "08-05"),
    off_site_campaign_row("SUB1", "08-01", "08-06"),
]


@pytest.fixture
def deliver(spark, tmp_path: Path, monkeypatch):
    """Run a job once per batch. On the last batch, inject a failure after the first data write, then restart."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_write = PublishedTable._write

    def write_then_crash(table: PublishedTable, *args) -> None:
        dirs_before = table.folders()
        original_write(table, *args)
        if table.folders() != dirs_before:
            raise OSError("power cut")

    def run_batches(
        start_query, table: str, batches: list[list[dict]], *static_dfs, **options
    ) -> None:
        def process_available() -> None:
            start_query(
                read_feed(spark, table, str(landing_dir)), *static_dfs, **options
            ).awaitTermination()

        for batch_number, rows in enumerate(batches, 1):
            write_table(landing_dir / f"{batch_number}.parquet", table, rows)
            if batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(PublishedTable, "_write", write_then_crash)
                    process_available()
            process_available()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batches


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


def test_events_are_ingested_exactly_once_despite_late_replays(spark, deliver, target):
    valid_event = event_row("view", "g", "01-01")
    # The JSON payload below is synthetic and intentionally truncated.
    invalid_events = [
        event_row("view", "g", "01-01", event_time=0, attributes=None),
        event_row(
            "view",
            "g",
            "01-01",
            attributes='{"page": "ho',
            received_at=parse_timestamp("01-09"),
        ),
        event_row("view", "g", "01-01", received_at=parse_timestamp("01-04 00:00:01")),
    ]
    job = EventIngest(spark, target)
    deliver(
        job.start,
        "event_log",
        [
            [valid_event, valid_event, *invalid_events[:2]],
            [event_row(None, "g", "12-01"), valid_event, *invalid_events],
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        (day("01-01"), "accepted", "view", 1),
        (day("01-01"), "bad_time", "view", 1),
        (day("01-04"), "late", "view", 1),
        (day("01-09"), "bad_payload", "view", 1),
        (day("12-01"), "accepted", None, 1),
    ]
    assert valid_event in [row.asDict() for row in job.accepted().read().collect()]


def test_contact_adds_count_once_per_sub_campaign(spark, tables, deliver, target):
    tags = [
        contact_tag_row("fan", "T1"),
        contact_tag_row("fan", "T1"),
        contact_tag_row("fan", "other"),
        contact_tag_row("passer", "t1"),
    ]
    sources = Sources(spark, tables(campaign_calendar=CALENDAR, contact_tags=tags))
    initial_adds = [
        contact_add_row("g", "08-02 10:59", unionId=union_id)
        for union_id in ("fan", "passer", None)
    ]
    event_times = ("08-05 10:00", "08-02 10:00", "08-02 09:59")
    on_time, at_lateness_limit, too_late = (
        contact_add_row("g", time) | {"received_at": parse_timestamp("08-05 10:00")}
        for time in event_times
    )
    after_in_store_window = contact_add_row("g", "08-06 10:00", unionId="passer")
    job = HourlyContactAdds(spark, target)
    batches = [
        [*initial_adds, on_time],
        [*initial_adds, at_lateness_limit, too_late, after_in_store_window],
    ]
    deliver(
        job.start, "event_log", batches, sources.campaign_calendar, sources.contact_tags
    )
    assert_rows(
        job.read(),
        [
            ("SUB1", OFF_SITE, parse_timestamp("08-02 10:00"), 1),
            ("SUB1", IN_STORE, parse_timestamp("08-02 10:00"), 3),
            ("SUB1", IN_STORE, parse_timestamp("08-05 10:00"), 1),
        ],
    )


def test_scan_burst_is_detected_across_out_of_order_batches(spark, deliver, target):
    event_times = [
        f"08-01 10:{minute}" for minute in ("00", "01", "02", "06", "09:59", "10")
    ]
    scans = [
        contact_add_row("g", time, unionId="u", store_codes=code)
        for time, code in zip(event_times, ["or1", "OR1"] * 3)
    ]
    anonymous_scans = [
        contact_add_row("g", "08-01 10:00", unionId="") for _ in range(5)
    ]
    latest_scan = contact_add_row("g", "12-01", unionId="u")
    job = ScanBursts(spark, target)
    deliver(
        job.start, "event_log", [[latest_scan, *scans[2:], *anonymous_scans], scans[:4]]
    )
    assert collect_sorted_rows(job.read()) == [
        (
            "u",
            "OR1",
            parse_timestamp("08-01 10:00"),
            5,
            parse_timestamp("08-01 10:00"),
            parse_timestamp("08-01 10:09:59"),
        )
    ]


def test_late_order_lines_update_historical_daily_sales(spark, tables, deliver, target):
    calendar_df = Sources(spark, tables(campaign_calendar=CALENDAR)).campaign_calendar
    sale = order_line_row("A", "1", "08-02", "30", 2)
    late_batch = [
        sale,
        order_line_row("B", None, "08-02", "5", -1),
        order_line_row("C", None, "08-06", None, None, brand_store_code="px1"),
    ]
    job = DailyCampaignSales(spark, target)
    deliver(job.start, "order_lines", [[sale], late_batch], calendar_df)
    assert collect_sorted_rows(job.read()) == [
        ("SUB1", IN_STORE, day("08-02"), 3, 3, 55, 60),
        ("SUB1", OFF_SITE, day("08-06"), 1, 0, 0, 0),
    ]


def test_late_arriving_earlier_purchase_updates_conversion(
    spark, tables, deliver, target
):
    members = [
        member_row("1", "08-03"),
        member_row("2", "08-03"),
        member_row("3", "07-01"),
        member_row("4", "08-01"),
    ]
    sources = Sources(spark, tables(campaign_calendar=CALENDAR, members=members))
    first_batch = [
        order_line_row("A", "1", "08-04"),
        order_line_row("B", "2", "08-05", order_paid_time=parse_timestamp("08-06")),
        order_line_row("E", "4", "08-01"),
    ]
    late_batch = [
        order_line_row(None, "01", "08-02"),
        order_line_row("Z", "1", "08-02"),
        order_line_row("C", "3", "08-02"),
    ]
    job = MemberConversions(spark, target)
    deliver(
        job.start,
        "order_lines",
        [first_batch, late_batch],
        sources.members,
        sources.campaign_calendar,
    )
    assert collect_sorted_rows(job.read()) == [
        ("SUB1", 1, parse_timestamp("08-03"), parse_timestamp("08-02 15:00"), "Z"),
        ("SUB1", 4, parse_timestamp("08-01"), parse_timestamp("08-01 15:00"), "E"),
    ]


def test_late_event_merges_two_sessions_across_midnight(spark, deliver, target):
    initial_events = [
        contact_add_row("g", "08-01 23:45"),
        registration_row("g", "08-02 00:45"),
        event_row("view", "g", "08-02 01:15:01"),
    ]
    unrelated_events = [event_row(None, "h", "07-01"), event_row("view", None, "08-02")]
    job = VisitorSessions(spark, target)
    deliver(
        job.start,
        "event_log",
        [
            initial_events + unrelated_events,
            [event_row("view", "g", "08-02 00:15"), initial_events[1]],
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        ("g", parse_timestamp("08-01 23:45"), parse_timestamp("08-02 00:45"), 3, 1, 1),
        (
            "g",
            parse_timestamp("08-02 01:15:01"),
            parse_timestamp("08-02 01:15:01"),
            1,
            0,
            0,
        ),
        ("h", parse_timestamp("07-01"), parse_timestamp("07-01"), 1, 0, 0),
    ]


def test_registration_matches_contact_add_regardless_of_arrival_order(
    spark, deliver, target
):
    first_batch = [
        *(
            registration_row(visitor_id, "08-02 00:30")
            for visitor_id in ("exact", "missed", "tied", None)
        ),
        contact_add_row("tied", "08-01 23:40", code_name="older"),
        contact_add_row("waiting", "08-04 23:59", code_name="door"),
    ]
    second_batch = [
        contact_add_row("exact", "08-01 23:30", code_name="booth"),
        contact_add_row("missed", "08-01 23:29:59", code_name="booth"),
        *(
            contact_add_row(visitor_id, "08-01 23:50", code_name=code)
            for visitor_id in ("tied", None)
            for code in "za"
        ),
        registration_row("waiting", "08-05 00:00"),
    ]
    job = RegistrationMatches(spark, target)
    deliver(job.start, "event_log", [first_batch, second_batch])
    assert collect_sorted_rows(
        job.read(), "gio_id", "code_name", "seconds_to_register"
    ) == [
        ("exact", "booth", 3600),
        ("missed", None, None),
        ("tied", "a", 2400),
        ("waiting", "door", 60),
        (None, None, None),
    ]


def test_audiences_reflect_latest_tag_change_per_contact(spark, deliver, target):
    initial_changes = [
        tag_change_row("a", "red", "08-01"),
        tag_change_row("b", "red", "08-03"),
        tag_change_row("c", "blue", "08-02"),
    ]
    incoming_changes = [
        tag_change_row("b", "green", "08-04"),
        tag_change_row("c", "blue", "08-05", "delete"),
        tag_change_row("a", "stale", "07-01"),
        tag_change_row("d", "invalid", "08-05", "SET"),
    ]
    job = TagAudiences(spark, target)
    deliver(
        job.start,
        "tag_changes",
        [initial_changes, initial_changes + incoming_changes],
        buckets=2,
    )
    assert collect_sorted_rows(job.read()) == [
        ("green", 1, parse_timestamp("08-04")),
        ("red", 1, parse_timestamp("08-01")),
    ]


@pytest.mark.parametrize(
    ("job_type", "reads", "options"),
    [
        (EventIngest, ["event_log"], {}),
        (VisitorSessions, ["event_log"], {}),
        (RegistrationMatches, ["event_log"], {}),
        (ScanBursts, ["event_log"], {"min_adds": 1}),
        (HourlyContactAdds, ["event_log", "campaign_calendar", "contact_tags"], {}),
        (DailyCampaignSales, ["order_lines", "campaign_calendar"], {}),
        (MemberConversions, ["order_lines", "members", "campaign_calendar"], {}),
        (TagAudiences, ["tag_changes"], {"buckets": 4}),
    ],
)
def test_out_of_order_batches_match_single_batch_result(
    spark, tables, deliver, tmp_path, job_type, reads, options
):
    messy_tables, (table, *static_tables) = generate_messy_tables(seed=2), reads
    static_dfs = [
        Sources(spark, tables(**messy_tables)).table(name) for name in static_tables
    ]
    (tmp_path / "whole").mkdir()
    write_table(tmp_path / "whole" / "all.parquet", table, messy_tables[table])
    single_batch_job, incremental_job = (
        job_type(spark, str(tmp_path / name), "week")
        for name in ("at-once", "in-parts")
    )

    single_batch_job.start(
        read_feed(spark, table, str(tmp_path / "whole")), *static_dfs, **options
    ).awaitTermination()
    deliver(
        incremental_job.start,
        table,
        [messy_tables[table][offset::2] for offset in range(2)],
        *static_dfs,
        **options,
    )
    assert not single_batch_job.read().isEmpty()
    assert_rows(incremental_job.read(), single_batch_job.read())


@pytest.mark.parametrize(
    ("job_type", "table", "stored", "arriving"),
    [
        (
            TagAudiences,
            "tag_changes",
            lambda key: tag_change_row(key, "red", "08-01"),
            lambda key: tag_change_row(key, "tan", "08-02"),
        ),
        (
            VisitorSessions,
            "event_log",
            lambda key: event_row("view", key, "08-01"),
            lambda key: event_row("view", key, "08-01 00:10"),
        ),
        (
            RegistrationMatches,
            "event_log",
            lambda key: registration_row(key, "08-01 00:10"),
            lambda key: contact_add_row(key, "08-01"),
        ),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, tmp_path, job_type, table, stored, arriving
):
    landing_dir = tmp_path / "landing"
    job = job_type(spark, str(tmp_path / "target"))
    landing_dir.mkdir()

    def ingest_and_count_stored_rows(filename: str, rows: list[dict]) -> int:
        write_table(landing_dir / filename, table, rows)
        job.start(read_feed(spark, table, str(landing_dir))).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(job.target).rglob("*.parquet")
        )

    count_before = ingest_and_count_stored_rows(
        "1.parquet", [stored(f"p{i}") for i in range(20_000)]
    )
    count_after = ingest_and_count_stored_rows(
        "2.parquet", [arriving(f"p{i}") for i in range(100)]
    )
    assert 100 <= count_after - count_before <= 300


def test_retention_deletes_only_superseded_loads_from_current_run(
    spark, tmp_path, target
):
    (tmp_path / "landing").mkdir()
    job_with_retention = TagAudiences(spark, target, retention=Retention(timedelta()))
    for batch_number, job in enumerate(
        [TagAudiences(spark, target), job_with_retention, job_with_retention]
    ):
        write_table(
            tmp_path / "landing" / f"{batch_number}.parquet",
            "tag_changes",
            [tag_change_row(str(batch_number), "a", "08-01")],
        )
        job.start(
            read_feed(spark, "tag_changes", str(tmp_path / "landing"))
        ).awaitTermination()
        if batch_number == 0:
            previous_run_dirs = PublishedTable(spark, f"{target}/audiences").folders()
    assert (
        PublishedTable(spark, f"{target}/audiences").unused_folders()
        == previous_run_dirs
    )
    assert collect_sorted_rows(job_with_retention.read()) == [
        ("a", 3, parse_timestamp("08-01"))
    ]
