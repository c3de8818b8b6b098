"""Test that restarts, incremental loads and restatements produce the same tables as a full rebuild."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.rows import (
    parse_timestamp,
    contact_add_row,
    traffic_row,
    day,
    event_row,
    in_store_campaign_row,
    invitation_row,
    order_line_row,
    member_row,
    member_link_row,
    off_site_campaign_row,
    tag_change_row,
    contact_tag_row,
    union_link_row,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark import PublishedTable, Run, Sources
from tillmark.functions.clock import AUDIT_SCHEMA, timestamp_ntz_literal
from tillmark.maintenance import queries
from tillmark.maintenance.catalog_reports import refresh_catalog_reports
from tillmark.maintenance.compaction import compact_event_log, read_compacted_log
from tillmark.maintenance.incremental import merge_late_lines, refresh_traffic_days
from tillmark.maintenance.nightly import refresh_reports, summarize_reports
from tillmark.maintenance.restatements import backfill_in_store_calendar
from tillmark.maintenance.tag_table import TagTable
from tillmark.plans.reports import CONTACT_ADDS, REGISTRATIONS, TRAFFIC, TRANSACTIONS
from tillmark.sources.schemas import SchemaMismatchError

FIRST, SECOND, THIRD = (
    Run(parse_timestamp(run_date)) for run_date in ("09-01", "09-02", "09-03")
)
CALENDAR = [
    in_store_campaign_row("SUB1", "08-01", "08-05"),
    off_site_campaign_row("SUB1", "08-01", "08-05"),
]


def with_failing_column(sources: Sources, table: str, column: str) -> Sources:
    df = sources.table(table)
    failing_col = when(col(column).isNull(), col(column)).otherwise(
        raise_error("source went away")
    )
    return sources.replacing(**{table: df.withColumn(column, failing_col)})


def test_restart_rebuilds_only_failed_report(spark, tables, tmp_path):
    sources = Sources(spark, tables(store_daily=[traffic_row("08-01", 5)]))
    target = str(tmp_path)
    assert refresh_reports(sources, target, FIRST, stop_after=1) == [TRAFFIC.name]

    with pytest.raises(ExceptionGroup, match="unfinished"):
        refresh_reports(
            with_failing_column(sources, "store_daily", "traffic_amt"), target, SECOND
        )
    assert collect_sorted_rows(
        PublishedTable(spark, f"{target}/{TRAFFIC.name}").read(), "dl_load_time"
    ) == [(FIRST.time,)]

    assert refresh_reports(sources, target, SECOND) == [TRAFFIC.name]
    counts = dict(
        collect_sorted_rows(
            summarize_reports(spark, target, SECOND), "report", "row_count"
        )
    )
    assert counts == {
        TRAFFIC.name: 1,
        TRANSACTIONS.name: 0,
        CONTACT_ADDS.name: 0,
        REGISTRATIONS.name: 0,
    }


def test_rerun_of_completed_run_uses_updated_sources_and_is_resumable(
    spark, tables, tmp_path
):
    queries.refresh_all_reports(spark, tables(), FIRST, str(tmp_path))
    updated_sources = Sources(spark, tables(store_daily=[traffic_row("08-01", 5)]))
    for expected in (TRAFFIC, TRANSACTIONS):
        assert refresh_reports(updated_sources, str(tmp_path), FIRST, stop_after=1) == [
            expected.name
        ]
    assert collect_sorted_rows(
        PublishedTable(spark, f"{tmp_path}/{TRAFFIC.name}").read(), "traffic"
    ) == [(5,)]


def test_catalog_schema_mismatch_fails_before_any_write(spark, tables, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}'")
    spark.sql(f"CREATE TABLE occupied.{REGISTRATIONS.name} (other int) USING parquet")
    with pytest.raises(SchemaMismatchError, match=REGISTRATIONS.name):
        refresh_catalog_reports(Sources(spark, tables()), "occupied")
    assert [path.name for path in tmp_path.iterdir()] == [REGISTRATIONS.name]


def test_erasure_follows_two_identity_hops_and_retains_sales(spark, tables, tmp_path):
    retained_links = [
        union_link_row("other phone", "friend"),
        member_link_row("other phone", "8"),
    ]
    retained_event = contact_add_row("other phone", "08-01", unionId="friend")
    data_dir = tables(
        tag_changes=[
            tag_change_row("u", None, "08-02", "delete"),
            tag_change_row("friend", "a", "08-02"),
        ],
        contact_tags=[contact_tag_row("u", "a"), contact_tag_row("friend", "a")],
        identities=[
            union_link_row("g", "u"),
            member_link_row("g", "007"),
            member_link_row("other phone", "7"),
            *retained_links,
        ],
        event_log=[
            event_row("view", "g", "08-01"),
            contact_add_row(None, "08-01", unionId="u"),
            retained_event,
            retained_event,
        ],
        members=[member_row("07", "08-01"), member_row("8", "08-01")],
        campaign_invitations=[invitation_row("7", "invited", "08-01")],
        order_lines=[
            order_line_row("A", "7", "08-01"),
            order_line_row("B", "8", "08-01"),
            order_line_row("C", None, "08-01"),
        ],
    )
    assert collect_sorted_rows(
        queries.person_erasure(spark, data_dir, str(tmp_path))
    ) == [
        ("campaign_invitations", 0, 1, 0),
        ("contact_tags", 1, 1, 0),
        ("event_log", 2, 2, 0),
        ("identities", 2, 3, 0),
        ("members", 1, 1, 0),
        ("order_lines", 3, 0, 1),
        ("tag_changes", 1, 1, 0),
    ]
    redacted_sources = Sources(spark, str(tmp_path))
    assert [row.asDict() for row in redacted_sources.event_log.collect()] == [
        retained_event
    ] * 2
    sales = collect_sorted_rows(
        redacted_sources.order_lines,
        "original_order_id",
        "crm_member_id",
        "order_rrp_amt",
    )
    assert sales == [("A", None, 10), ("B", "8", 10), ("C", None, 10)]


def test_source_type_mismatch_fails_before_any_write(spark, tables, tmp_path):
    sources = Sources(spark, tables())
    invalid_sources = sources.replacing(
        contact_tags=sources.contact_tags.withColumn("union_id", lit(1))
    )
    with pytest.raises(SchemaMismatchError):
        refresh_reports(invalid_sources, str(tmp_path), FIRST)
    assert list(tmp_path.iterdir()) == []


def test_incremental_refresh_rebuilds_only_days_with_new_rows(spark, tables, tmp_path):
    initial_rows = [
        traffic_row("08-01", 1),
        traffic_row("08-02", 2),
        traffic_row("08-03", 3),
    ]
    late_rows = [
        traffic_row("08-01", 10),
        traffic_row("08-02", 99, distributor="LBR"),
        traffic_row("08-02", 9, date_id=None),
    ]
    late_rows = [row | {"loaded_at": parse_timestamp("08-30")} for row in late_rows]
    before = refresh_traffic_days(
        Sources(spark, tables(store_daily=initial_rows)), str(tmp_path), FIRST
    )
    sources = Sources(spark, tables(store_daily=initial_rows + late_rows))

    with pytest.raises(Exception, match="source went away"):
        refresh_traffic_days(
            with_failing_column(sources, "store_daily", "traffic_amt"),
            str(tmp_path),
            SECOND,
        )
    refresh_traffic_days(sources, str(tmp_path), SECOND)
    after = refresh_traffic_days(sources, str(tmp_path), THIRD)

    assert collect_sorted_rows(after.read(), "date_id", "traffic", "dl_load_time") == [
        (day("08-01"), 11, SECOND.time),
        (day("08-02"), 2, SECOND.time),
        (day("08-03"), 3, FIRST.time),
    ]
    assert after.folders({"2023-08-03"}) == before.folders({"2023-08-03"})


def test_incremental_refresh_includes_backdated_rows(spark, tables, tmp_path):
    initial_rows = [traffic_row("08-05", 5)]
    refresh_traffic_days(
        Sources(spark, tables(store_daily=initial_rows)), str(tmp_path), FIRST
    )
    sources = Sources(
        spark, tables(store_daily=[*initial_rows, traffic_row("08-01", 1)])
    )
    after = refresh_traffic_days(sources, str(tmp_path), SECOND)
    assert collect_sorted_rows(after.read(), "traffic") == [(1,), (5,)]


def test_merge_upserts_only_orders_with_late_lines(spark, tables, tmp_path):
    initial_rows = [
        order_line_row(order, "1", "08-02")
        for order in ("grows", "same", "noted", None)
    ] + [order_line_row("apart", "1", "08-03")]
    late_rows = [
        order_line_row(order, "1", "08-02") for order in ("grows", "new", None)
    ]
    late_rows = [
        row | {"loaded_at": parse_timestamp("08-30")}
        for row in [
            *late_rows,
            order_line_row("noted", "1", "08-20", is_rrp_sales_type=0),
        ]
    ]
    before = merge_late_lines(
        Sources(spark, tables(legacy_calendar=CALENDAR, order_lines=initial_rows)),
        str(tmp_path),
        FIRST,
    )
    sources = Sources(
        spark, tables(legacy_calendar=CALENDAR, order_lines=initial_rows + late_rows)
    )

    with pytest.raises(Exception, match="source went away"):
        merge_late_lines(
            with_failing_column(sources, "order_lines", "sales_qty"),
            str(tmp_path),
            SECOND,
        )
    assert PublishedTable(spark, str(tmp_path)).version == before.version
    merge_late_lines(sources, str(tmp_path), SECOND)
    after = merge_late_lines(sources, str(tmp_path), THIRD)

    assert collect_sorted_rows(
        after.read(), "original_order_id", "sales", "dl_load_time"
    ) == [
        ("apart", 10, FIRST.time),
        ("grows", 20, SECOND.time),
        ("new", 10, SECOND.time),
        ("noted", 10, SECOND.time),
        ("same", 10, FIRST.time),
        (None, 20, SECOND.time),
    ]
    assert after.folders({"2023-08-03"}) == before.folders({"2023-08-03"})


@pytest.mark.parametrize(
    ("update", "report", "facts"),
    [
        (refresh_traffic_days, TRAFFIC, "store_daily"),
        (merge_late_lines, TRANSACTIONS, "order_lines"),
    ],
)
def test_incremental_update_matches_full_rebuild_on_messy_data(
    spark, messy_dir, tmp_path, update, report, facts
):
    sources = Sources(spark, messy_dir)
    initial_df = sources.table(facts).filter(
        col("loaded_at") < timestamp_ntz_literal(datetime(2024, 1, 22))
    )
    update(sources.replacing(**{facts: initial_df}), str(tmp_path), FIRST)
    assert_rows(
        update(sources, str(tmp_path), SECOND).read().drop(*AUDIT_SCHEMA),
        report.plan(sources, SECOND),
    )


def test_calendar_backfill_applies_and_logs_changes(spark, tables, tmp_path):
    legacy = [
        in_store_campaign_row(name, dt, dt)
        for name, dt in [("dropped", "08-01"), ("doubled", "08-02"), ("kept", "08-03")]
    ]
    current = [
        *legacy[1:],
        legacy[1],
        in_store_campaign_row("added", "08-04", "08-04"),
        off_site_campaign_row("stand", "08-01", "08-01"),
    ]
    lines = [
        order_line_row("o", "1", f"08-0{day_number}") for day_number in range(1, 5)
    ]
    lines.append(order_line_row("p", "1", "08-01", brand_store_code="PX1"))
    sources = Sources(
        spark,
        tables(campaign_calendar=current, legacy_calendar=legacy, order_lines=lines),
    )
    target = str(tmp_path / "report")
    log_path = str(tmp_path / "log")
    TRANSACTIONS.publish(sources, target, FIRST)
    for run in (SECOND, THIRD):
        backfill_in_store_calendar(sources, target, log_path, run)

    assert collect_sorted_rows(
        PublishedTable(spark, target).read(), "sub_event_name", "sales", "dl_load_time"
    ) == [
        ("added", 10, SECOND.time),
        ("doubled", 20, SECOND.time),
        ("kept", 10, FIRST.time),
        ("stand", 10, FIRST.time),
    ]
    change_log_df = PublishedTable(spark, log_path).read()
    assert collect_sorted_rows(
        change_log_df, "sub_event_name", "row_change", "before.sales", "after.sales"
    ) == [
        ("added", "insert", None, 10),
        ("doubled", "update", 10, 20),
        ("dropped", "delete", 10, None),
    ]


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tables, tmp_path):
    snapshot = [
        contact_tag_row("gone", "a"),
        contact_tag_row("tied", "z", "08-02"),
        contact_tag_row("twice", "a"),
        contact_tag_row("twice", "b"),
    ]
    old_changes = [
        tag_change_row("gone", "back", "08-01"),
        tag_change_row(None, "x", "08-01"),
    ]
    new_changes = [
        tag_change_row("gone", None, "08-02", "delete"),
        tag_change_row("tied", "c", "08-02"),
    ]
    new_changes.append(tag_change_row("new", None, "08-02"))
    tags = TagTable(spark, str(tmp_path), buckets=4)
    tags.merge_snapshot(Sources(spark, tables(contact_tags=snapshot)).contact_tags)
    for changes in (new_changes, old_changes, old_changes + new_changes):
        tags.merge_changes(Sources(spark, tables(tag_changes=changes)).tag_changes)
        current_tags = dict(
            collect_sorted_rows(tags.read(), "union_id", "wecom_channel_source")
        )
        assert current_tags == {"new": None, "tied": "c", "twice": "b"}
    assert collect_sorted_rows(tags.invalid_changes.read(), "wecom_channel_source") == [
        ("x",)
    ]


def test_compaction_preserves_distinct_events_for_any_event_key(
    spark, tables, tmp_path
):
    events = [
        event_row(key, "g", "08-01 23:59")
        for key in ("view", "VIEW", "", None, "a/b=c", "007", "-long", "k" * 400)
    ]
    events.append(event_row("view", "g", "08-01", event_time=0))
    event_log = Sources(spark, tables(event_log=events + events[:2])).event_log
    for _ in range(2):
        compacted = compact_event_log(event_log, str(tmp_path))
    for compacted_df in (compacted.read(), read_compacted_log(spark, str(tmp_path))):
        assert_rows(compacted_df.select(*event_log.columns), event_log.distinct())
    (partition_dir,) = compacted.folders({"2023-08-01"})
    assert (Path(partition_dir) / "key_folder=view").is_dir()


def test_event_key_filter_prunes_partitions(spark, tables, tmp_path):
    events = [event_row(key, "g", "08-01") for key in ("view", "浏览", "注册", None)]
    compact_event_log(Sources(spark, tables(event_log=events)).event_log, str(tmp_path))
    assert len(list(tmp_path.rglob("key_folder=*"))) == 4
    for file in tmp_path.rglob("*.parquet"):
        if "浏览".encode().hex().upper() not in file.parent.name:
            file.write_bytes(b"made unreadable for the test")
    browsing_df = read_compacted_log(spark, str(tmp_path)).filter(
        col("event_key") == "浏览"
    )
    assert collect_sorted_rows(browsing_df, "event_id") == [(events[1]["event_id"],)]
    assert any(
        "PartitionFilters" in line and "浏览" in line
        for line in get_physical_plan(browsing_df).splitlines()
    )


def test_contact_add_report_is_unchanged_by_compaction(spark, messy_dir, tmp_path):
    sources = Sources(spark, messy_dir)
    compact_event_log(sources.event_log, str(tmp_path))
    report_df = CONTACT_ADDS.rows(
        sources.replacing(event_log=read_compacted_log(spark, str(tmp_path))), Run()
    )
    assert not report_df.isEmpty()
    assert_rows(report_df, CONTACT_ADDS.rows(sources, Run()))
