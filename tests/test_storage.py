"""Tests for reading sources, publishing tables and managing scratch data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, raise_error, when

from tests.rows import traffic_row, day, member_row
from tests.support import get_physical_plan, collect_sorted_rows
from tillmark import PublishedTable, Sources
from tillmark.scratch import materialize, scratch_scope, shared_root
from tillmark.sinks.keyed import KeyedTable
from tillmark.sources.schemas import SchemaMismatchError


def create_range_df(spark, *bounds: int) -> DataFrame:
    return spark.range(*bounds).withColumn("part", nullif(col("id") % 3, lit(2)))


def test_failed_write_preserves_previous_rows_and_leaves_no_orphan_files(
    spark, tmp_path
):
    table = PublishedTable(spark, str(tmp_path))
    table.replace_rows(create_range_df(spark, 3))
    failing_id_expr = when(col("id") < 90, col("id")).otherwise(
        raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace_rows(
            create_range_df(spark, 100).coalesce(1).withColumn("id", failing_id_expr)
        )
    reopened_table = PublishedTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_table.read(), "id") == [(0,), (1,), (2,)]
    assert reopened_table.unused_folders() == []


@pytest.mark.parametrize(
    "columns", [["part", "id"], ["id"], ["id", "cast(part AS int) AS part"]]
)
def test_schema_mismatch_is_rejected_unless_table_is_recreated(
    spark, tmp_path, columns
):
    PublishedTable(spark, str(tmp_path), {"part": "part"}).replace_rows(
        create_range_df(spark, 3)
    )
    table = PublishedTable(spark, str(tmp_path))
    mismatched_df = create_range_df(spark, 5).selectExpr(*columns)
    with pytest.raises(SchemaMismatchError):
        table.replace_rows(mismatched_df)
    table.create_or_replace(mismatched_df)
    assert (table.read().dtypes, table.read().count()) == (mismatched_df.dtypes, 5)


def test_reader_keeps_its_snapshot_when_table_is_overwritten(spark, tmp_path):
    writer = PublishedTable(spark, str(tmp_path))
    writer.replace_rows(create_range_df(spark, 1))
    reader = PublishedTable(spark, str(tmp_path))
    for row_count in range(2, 7):
        writer.replace_rows(create_range_df(spark, row_count))
        assert PublishedTable(spark, str(tmp_path)).version == row_count
    assert reader.read().count() == 1
    assert len(writer.unused_folders()) == 5
    with pytest.raises(FileExistsError):
        reader.replace_rows(create_range_df(spark, 9))
    assert PublishedTable(spark, str(tmp_path)).read().count() == 6


def test_partitions_are_overwritten_cleared_and_pruned_independently(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "odd [name] *"), {"part": "part"})
    table.replace_rows(create_range_df(spark, 6))
    unchanged_dirs = table.folders({"0"})
    incoming_df = create_range_df(spark, 8, 9)
    table.replace_partitions(incoming_df, table.partitions_of(incoming_df) | {"1"})
    assert collect_sorted_rows(table.read()) == [(0, 0), (3, 0), (8, None)]
    assert table.folders({"0"}) == unchanged_dirs
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 0")
    )


def test_repeated_appends_compact_small_files(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), {"hundred": "id div 100"})
    for start in range(0, 70, 2):
        table.append(create_range_df(spark, start, start + 2))
    assert sorted(collect_sorted_rows(table.read(), "id")) == [
        (row_id,) for row_id in range(70)
    ]
    assert len(table.read().inputFiles()) == 3


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), {"part": "part"})
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace_rows(create_range_df(spark, 0))
    assert (table.read().columns, table.read().count()) == (["id", "part"], 0)


def test_catalog_tables_work_as_sources_and_targets(spark, tables, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    for row_count in (1, 2):
        table.replace_rows(
            Sources(
                spark, tables(members=[member_row("1", "08-01")] * row_count)
            ).members
        )
        table.expose_as("default.crm_members")
        sources = Sources.from_catalog(spark, members="default.crm_members")
        sources.check("members")
        assert sources.members.count() == row_count


@pytest.mark.parametrize("layout", [{}, {"part": "part"}, {"derived": "part + 0"}])
def test_catalog_table_reflects_every_successful_write(spark, tmp_path, layout):
    table_name = f"default.numbers_{''.join(layout)}"
    path = str(tmp_path / "it's here")
    PublishedTable(spark, path, layout).replace_rows(
        create_range_df(spark, 6).select("part", "id")
    )
    PublishedTable(spark, path).expose_as(table_name)
    table = PublishedTable(spark, path)
    incoming_df = (
        create_range_df(spark, 8, 10).select("part", "id").replace(0, 5, "part")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace_rows(
            incoming_df.withColumn("id", raise_error("disk on fire").cast("long"))
        )
    with pytest.raises(SchemaMismatchError):
        table.create_or_replace(incoming_df.select("id", "part"))
    assert collect_sorted_rows(spark.table(table_name)) == [
        (0, 0),
        (0, 3),
        (1, 1),
        (1, 4),
        (None, 2),
        (None, 5),
    ]

    if layout:
        table.replace_partitions(incoming_df, table.partitions_of(incoming_df) | {"1"})
    else:
        table.replace_rows(incoming_df.union(table.read().filter("part = 0")))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table_name}")) == [
        (0, 0),
        (0, 3),
        (5, 9),
        (None, 8),
    ]


def test_keyed_table_compacts_small_loads_without_rewriting_large_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmark.sinks.published._MAX_LOADS_PER_PARTITION", 4)
    table = KeyedTable(
        PublishedTable(spark, str(tmp_path), {"million": "id div 1000000"}), ["id"]
    )
    table.upsert(spark.range(5000).withColumn("value", lit(0)))
    (large_load_dir,) = table.log.folders()
    for value in range(1, 6):
        table.upsert(
            spark.range(1).withColumn("value", lit(value)),
            deleted=spark.range(value, value + 1),
        )
    assert collect_sorted_rows(table.read(among=spark.range(7))) == [(0, 5), (6, 0)]
    assert large_load_dir in table.log.folders() and len(table.log.folders()) < 4


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ("TIMESTAMP_NTZ '2023-08-01 23:30:00'", "08-01"),
        ("TIMESTAMP '2023-08-01 16:00:00Z'", "08-02"),
    ],
)
def test_dates_stored_as_timestamps_require_day_zone(
    spark, tables, tmp_path, stored, expected
):
    traffic_df = Sources(
        spark, tables(store_daily=[traffic_row("01-01", 5)])
    ).store_daily
    traffic_df.withColumn("date_id", expr(stored)).write.parquet(
        str(tmp_path / "store_daily.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="date_id is timestamp"):
        Sources(spark, str(tmp_path)).check("store_daily")
    lenient_sources = Sources(spark, str(tmp_path), day_zone="Asia/Shanghai")
    lenient_sources.check("store_daily")
    assert collect_sorted_rows(lenient_sources.store_daily, "date_id") == [
        (day(expected),)
    ]


def test_schema_validation_reports_all_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    spark.range(1).selectExpr(
        "id AS member_detail_id", "'S1' AS eff_reg_store", "1 AS extra"
    ).write.parquet(str(tmp_path / "members.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="detail_id is bigint, expected string; .*join_time is missing",
    ):
        Sources(spark, str(tmp_path)).check("members")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_input_paths(df: DataFrame) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3), "outside"))
    with scratch_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3), "inside"))
    assert all(path.exists() for path in unscoped_paths)
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert unscoped_paths[0].is_relative_to(shared_root(spark).removeprefix("file:"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
