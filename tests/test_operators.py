"""Test that the skew-resistant operators match native Spark results and distribute hot keys across partitions."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.rows import parse_timestamp, in_store_campaign_row, order_line_row
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark import Sources
from tillmark.operators.compare import compare_versions
from tillmark.operators.components import connected_components
from tillmark.operators.joins import (
    attach_details,
    fan_out_join,
    lookup_join,
    with_group_totals,
)
from tillmark.operators.sequences import asof_join, scan_sequences, with_row_number
from tillmark.operators.sizing import find_hot_keys, scanned_bytes
from tillmark.plans.lines import attribute_lines, with_sub_campaigns
from tillmark.session import session_settings

NUM_ROWS = 6000


@pytest.fixture
def at_scale(spark, no_broadcast):
    """Disable AQE partition coalescing so that small shuffles behave like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where half the keys are 0, a quarter are null and the rest are low-frequency."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 200)
    return spark.range(NUM_ROWS, numPartitions=32).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark) -> DataFrame:
    """Return a lookup table with two rows per key, covering null and some of the other join keys."""
    return spark.range(200).select(
        nullif(col("id") % 100, lit(9)).alias("key"), col("id").alias("value")
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("at_scale")
class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join(self, skewed, lookup, how):
        joined_df = lookup_join(skewed, lookup, ["key"], how)
        assert_rows(
            joined_df, skewed.join(lookup, "key", how).select(*joined_df.columns)
        )
        assert largest_task_share(joined_df) < 0.3

    def test_lookup_join_distributes_duplicate_rows_across_partitions(
        self, skewed, lookup
    ):
        assert (
            largest_task_share(
                lookup_join(skewed.select("key"), lookup, ["key"], "left")
            )
            < 0.3
        )

    def test_extra_join_condition_keeps_unmatched_facts_once(self, skewed, lookup):
        condition = (col("id") + col("value")) % 3 == 0
        expected_df = skewed.join(
            lookup.toDF("other", "value"),
            (col("key") == col("other")) & condition,
            "left",
        )
        assert_rows(
            lookup_join(skewed, lookup, ["key"], "left", where=condition),
            expected_df.drop("other"),
        )

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_fan_out_join(self, skewed, lookup, how):
        joined_df = fan_out_join(lookup, skewed, "key", how)
        assert_rows(joined_df, lookup.join(skewed, "key", how))
        assert largest_task_share(joined_df) < 0.3

    def test_distinct_fan_out_join_does_not_treat_duplicates_as_skew(
        self, skewed, lookup
    ):
        joined_df = fan_out_join(
            lookup, skewed.select("key"), "key", "left", distinct=True
        )
        assert_rows(joined_df, lookup)
        assert "_shard" not in get_physical_plan(joined_df)

    def test_attach_details(self, skewed, lookup):
        joined_df = attach_details(lookup, skewed, ["key"], first=F.min("id"))
        details_df = skewed.withColumn(
            "first", F.min("id").over(Window.partitionBy("key"))
        )
        assert_rows(
            joined_df, lookup.join(details_df, "key", "left").select(*joined_df.columns)
        )
        assert largest_task_share(joined_df) < 0.3

    def test_group_totals_treat_null_as_a_group(self, skewed):
        totals_df = with_group_totals(skewed, ["key"], total=F.sum("id"))
        assert_rows(
            totals_df,
            skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key"))),
        )
        assert largest_task_share(totals_df) < 0.3


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("100", False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, skewed, lookup, limit, is_broadcast
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "Broadcast" in get_physical_plan(lookup_join(skewed, lookup, ["key"]))
        ) == is_broadcast


def test_hot_key_detection_samples_files_of_large_table(
    spark, skewed, tmp_path, monkeypatch
):
    skewed.repartition(100).write.parquet(str(tmp_path / "facts"))
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    monkeypatch.setattr(
        "tillmark.operators.sizing._PROBED_FILE_BYTES", scanned_bytes(facts_df) // 4
    )
    assert find_hot_keys(facts_df.groupBy("id", "key").count(), col("key")) == [0]
    assert find_hot_keys(facts_df.join(facts_df.select("id"), "id"), col("key")) == [0]

    # With this many partitions, every sampled file name is a hot key. Truncate the other files so reading them fails.
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        sampled_files = {
            Path(uri).name for uri in find_hot_keys(facts_df, input_file_name())
        }
    assert 0 < len(sampled_files) < 50
    for file in (tmp_path / "facts").glob("*.parquet"):
        if file.name not in sampled_files:
            file.write_bytes(b"")
    assert find_hot_keys(facts_df, col("key")) == [0]


def test_hot_keys_are_cached_per_plan_and_key(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "facts"))
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    assert find_hot_keys(facts_df.filter("id >= 0"), col("key")) == [0]
    assert find_hot_keys(facts_df.filter("id % 2 = 1"), col("key")) == []
    assert find_hot_keys(facts_df.filter("id >= 0"), col("key") + 1) == [1]
    for file in (tmp_path / "facts").glob("*.parquet"):
        file.write_bytes(b"")
    assert find_hot_keys(facts_df.filter("id >= 0"), col("key")) == [0]


@pytest.mark.usefixtures("at_scale")
class TestSequences:
    def test_unskewed_keys_use_single_shuffle(self, skewed):
        numbered_df = with_row_number(
            skewed.filter("key > 0"), ["key"], ["id"], "number"
        )
        assert get_physical_plan(numbered_df).count(") Exchange") == 1

    @pytest.mark.parametrize("every", [1, 1999])
    def test_scans_propagate_dense_and_sparse_values_across_slices(self, skewed, every):
        value = when(col("id") % every == 0, col("id"))
        result_df = scan_sequences(
            skewed,
            ["key"],
            ["id"],
            sum_before={"a": value},
            last_before={"b": value},
            first_after={"c": value},
        )
        preceding, following = (
            Window.partitionBy("key")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
            for order in (asc("id"), desc("id"))
        )
        expected_cols = [
            coalesce(F.sum(value).over(preceding), lit(0)),
            F.max(value).over(preceding),
            F.min(value).over(following),
        ]
        assert_rows(result_df, skewed.select("*", *expected_cols))
        assert largest_task_share(result_df) < 0.45

    def test_row_numbers_are_global_without_partition_keys(self, skewed):
        numbered_df = with_row_number(skewed, [], ["id"], "number")
        assert numbered_df.filter(col("number") == col("id") + 1).count() == NUM_ROWS

    @pytest.mark.parametrize("forward", [False, True])
    def test_asof_join_matches_brute_force_search(self, spark, forward):
        rng, tolerance = Random(3), timedelta(minutes=2)
        keys = ["hot"] * 6 + ["a", "b", "c", None]
        times = [
            None,
            *(
                parse_timestamp("08-01") + timedelta(minutes=minute)
                for minute in range(60)
            ),
        ]
        left, right = (
            [(rng.choice(keys), rng.choice(times), n) for n in range(size)]
            for size in (300, 120)
        )

        def find_nearest_match(key, time):
            if key is None or time is None:
                return None, None
            candidates = [
                ((t - time) * (1 if forward else -1), -n, t)
                for k, t, n in right
                if k == key and t
            ]
            best = min(
                (
                    candidate
                    for candidate in candidates
                    if timedelta() <= candidate[0] <= tolerance
                ),
                default=None,
            )
            return (best[2], -best[1]) if best else (None, None)

        joined_df = asof_join(
            spark.createDataFrame(left, "key string, asked timestamp_ntz, asker int"),
            spark.createDataFrame(
                right, "key string, offered timestamp_ntz, offer int"
            ),
            ["key"],
            "asked",
            "offered",
            forward=forward,
            within=tolerance,
        )
        assert_rows(
            joined_df,
            [(key, time, n, *find_nearest_match(key, time)) for key, time, n in left],
        )


@pytest.mark.usefixtures("at_scale")
def test_results_are_unchanged_after_partial_shuffle_output_loss(spark, skewed, lookup):
    numbered_df = with_row_number(skewed, ["key"], ["id"], "number")
    result_df = with_group_totals(
        lookup_join(numbered_df, lookup, ["key"], "left"), ["key"], last=F.max("number")
    )
    context = spark.sparkContext._jsc.sc()
    first_shuffle_id = context.newShuffleId()
    expected = result_df.collect()

    # Unregister map outputs, as Spark does when an executor is lost.
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().blockManagerId()
    shuffle_ids = [
        shuffle_id
        for shuffle_id in range(first_shuffle_id, context.newShuffleId())
        if tracker.containsShuffle(shuffle_id)
    ]
    for shuffle_id in shuffle_ids:
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) == num_outputs // 2
    assert shuffle_ids
    assert_rows(result_df.collect(), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000), (None, 7)],
        "a int, b int",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_rows(
        components_df.drop("component"),
        [(0, 500, 501), (1000, 1299, 300), (2000, 2001, 2)],
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("calendar_fits", [True, False])
def test_line_is_attributed_once_per_campaign_with_overlapping_or_unbounded_windows(
    spark, tables, monkeypatch, calendar_fits
):
    if not calendar_fits:
        monkeypatch.setattr("tillmark.operators.calendar._MAX_BROADCAST_BYTES", 0)
    calendar = [
        in_store_campaign_row("a", "08-01", "08-10"),
        in_store_campaign_row("a", "08-02", "08-03", store="or1"),
        in_store_campaign_row("a", "08-05", "08-12"),
        in_store_campaign_row("b", "08-12", "08-12", event_end_dt=date.max),
        in_store_campaign_row("reversed", "08-09", "08-01"),
        in_store_campaign_row("open", "08-01", "08-01", event_end_dt=None),
    ]
    lines = [
        order_line_row(dt, "1", dt)
        for dt in ("07-31", "08-02", "08-06", "08-06", "08-12", "12-31")
    ]
    sources = Sources(spark, tables(campaign_calendar=calendar, order_lines=lines))
    expected = [
        ("07-31", []),
        ("08-02", ["a"]),
        *[("08-06", ["a"])] * 2,
        ("08-12", ["a", "b"]),
        ("12-31", ["b"]),
    ]
    enriched_df = with_sub_campaigns(sources.order_lines, sources.campaign_calendar)
    assert (
        collect_sorted_rows(enriched_df, "original_order_id", "sub_campaigns")
        == expected
    )
    attributed_df = attribute_lines(sources.order_lines, sources.campaign_calendar)
    expected_pairs = [(dt, name) for dt, names in expected for name in names]
    assert (
        collect_sorted_rows(attributed_df, "original_order_id", "sub_event_name")
        == expected_pairs
    )
    assert ("Broadcast" in get_physical_plan(attributed_df)) == calendar_fits


def test_compare_versions_uses_null_safe_equality(spark):
    before_df = spark.createDataFrame(
        [(None, None), ("gone", 1), ("zeroed", None)], "key string, value int"
    )
    after_df = spark.createDataFrame(
        [(None, None), ("new", None), ("zeroed", 0)], "key string, value int"
    )
    changes = dict(
        collect_sorted_rows(
            compare_versions(before_df, after_df, ["key"]), "key", "row_change"
        )
    )
    assert changes == {
        None: "unchanged",
        "gone": "delete",
        "new": "insert",
        "zeroed": "update",
    }
