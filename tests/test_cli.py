"""Tests for the command-line interface."""

import pytest

from tests.rows import parse_timestamp, traffic_row, tag_change_row, write_table
from tests.support import collect_sorted_rows
from tillmark import PublishedTable
from tillmark.cli import main


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("campaign_transactions ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_refresh_publishes_reports_as_catalog_tables(spark, tables, tmp_path):
    path_args = [
        "--sources",
        tables(store_daily=[traffic_row("08-01", 5)]),
        "--target",
        str(tmp_path),
    ]
    main(
        [
            "refresh",
            *path_args,
            "--database",
            "default",
            "--run-time",
            "2023-08-08 06:00",
            "--zone",
            "Asia/Shanghai",
        ]
    )
    assert collect_sorted_rows(
        spark.table("campaign_traffic_daily"), "traffic", "dl_load_time"
    ) == [(5, parse_timestamp("08-08 06:00"))]
    assert spark.table("campaign_registrations").isEmpty()


def test_update_reports_high_watermark(spark, tables, tmp_path, capsys):
    path_args = [
        "--sources",
        tables(store_daily=[traffic_row("08-01", 5)]),
        "--target",
        str(tmp_path),
    ]
    main(
        [
            "update",
            "traffic",
            *path_args,
            "--table",
            "default.live_traffic",
            "--day-zone",
            "UTC",
        ]
    )
    assert "through 2023-08-02" in capsys.readouterr().out
    assert (
        PublishedTable(spark, str(tmp_path)).read().count()
        == spark.table("live_traffic").count()
        == 1
    )


def test_query_writes_output_and_rejects_unsupported_options(spark, tables, tmp_path):
    command = [
        "query",
        "traffic_per_store_day",
        "--sources",
        tables(store_daily=[traffic_row("08-01", 5)]),
    ]
    main([*command, "--output", str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "store", "traffic"
    ) == [("OR1", 5)]
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        main([*command, "--cutoff", "2023-01-01"])


def test_stream_processes_available_data_and_stops(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    target_dir = tmp_path_factory.mktemp("target")
    write_table(
        feed_dir / "first.parquet", "tag_changes", [tag_change_row("a", "red", "08-01")]
    )
    main(
        [
            "stream",
            "tag-audiences",
            "--feed",
            str(feed_dir),
            "--target",
            str(target_dir),
        ]
    )
    assert collect_sorted_rows(
        PublishedTable(spark, f"{target_dir}/audiences").read()
    ) == [("red", 1, parse_timestamp("08-01"))]
