"""Tests that estimates stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict
from math import ceil, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, day, explode, sequence

from tests.rows import in_store_campaign_row, order_line_row
from tests.support import assert_matches_sql, run_duckdb_query, collect_sorted_rows
from tillmark import Sources
from tillmark.crosscheck import load_reference_sql
from tillmark.estimates import queries
from tillmark.estimates.sampling import (
    assign_holdout,
    bootstrap_order_value_intervals,
    recruit_buyers,
)
from tillmark.estimates.sketches import estimate_audience_overlap


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return messy_dir if request.param == "messy" else f"{data_root}/sf0.1"


def test_approx_reach_within_tolerance(spark, folder):
    exact = {
        tuple(group): shoppers
        for *group, shoppers in run_duckdb_query(folder, "FROM ${exact_campaign_reach}")
    }
    estimated = {
        tuple(group): shoppers
        for *group, shoppers in queries.approx_campaign_reach(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_overlap_within_tolerance(spark, folder):
    exact = sorted(run_duckdb_query(folder, "FROM ${exact_audience_overlap}"))
    estimated = sorted(
        collect_sorted_rows(queries.approx_audience_overlap(spark, folder))
    )
    assert exact
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(
            exact_row[2:], abs=max(2, 0.03 * exact_row[2])
        )


def test_approx_overlap_when_audiences_exceed_sketch_size(spark, tables):
    dates = ("08-01", "08-02")
    calendar = [
        in_store_campaign_row("s", date, date, event_name=date) for date in dates
    ]
    sources = Sources(
        spark,
        tables(
            campaign_calendar=calendar,
            order_lines=[order_line_row("o", "", date) for date in dates],
        ),
    )
    buyer_id_col = explode(
        sequence(day("date_id") * 200_000, day("date_id") * 200_000 + 299_999)
    )
    order_lines_df = sources.order_lines.withColumn("buyer", buyer_id_col).withColumn(
        "crm_member_id", col("buyer").cast("string")
    )
    (estimate,) = collect_sorted_rows(
        estimate_audience_overlap(order_lines_df, sources.campaign_calendar),
        "either_shoppers",
        "shared_shoppers",
    )
    assert estimate == pytest.approx((500_000, 100_000), abs=15_000)


def test_approx_quantiles_within_rank_error(spark, folder):
    exact = {
        (name, venue): values
        for name, venue, values in run_duckdb_query(folder, "FROM ${all_order_values}")
    }
    estimated = queries.approx_order_value_quantiles(spark, folder).collect()
    assert {row[:2]: row.orders for row in estimated} == {
        group: len(values) for group, values in exact.items()
    }
    for name, venue, order_count, *estimates in estimated:
        values = exact[name, venue]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * order_count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * order_count - 1
            )


def test_approx_shared_ids_match_exact_sql(spark, folder):
    assert_matches_sql(
        queries.approx_shared_ids(spark, folder),
        load_reference_sql("exact_shared_ids"),
        folder,
    )


def test_confidence_intervals_match_reference_bootstrap(spark, folder):
    sources = Sources(spark, folder)
    buyers_df = recruit_buyers(
        sources.members, sources.order_lines, sources.campaign_calendar
    )
    assert_matches_sql(buyers_df, load_reference_sql("recruit_buyers"), folder)
    buyers_by_campaign = defaultdict(list)
    for name, sales, orders in collect_sorted_rows(
        buyers_df, "event_name", "sales", "orders"
    ):
        buyers_by_campaign[name].append((float(sales), orders))

    intervals = collect_sorted_rows(bootstrap_order_value_intervals(buyers_df))
    assert intervals == collect_sorted_rows(
        bootstrap_order_value_intervals(buyers_df.repartition(5))
    )
    assert {row[0]: row[1] for row in intervals} == {
        name: len(rows) for name, rows in buyers_by_campaign.items()
    }
    for name, buyer_count, avg_order_value, ci_lower, ci_upper in intervals:
        sales, orders = np.array(buyers_by_campaign[name]).T
        assert avg_order_value == pytest.approx(sales.sum() / orders.sum())
        if buyer_count < 10:
            assert (ci_lower, ci_upper) == (None, None)
            continue
        resample_indices = np.random.default_rng(0).integers(
            buyer_count, size=(20_000, buyer_count)
        )
        bounds = np.quantile(
            sales[resample_indices].sum(axis=1) / orders[resample_indices].sum(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]


def test_large_campaign_interval_matches_normal_approximation(spark):
    buyers_df = spark.sql(
        "SELECT 'Fair' event_name, id member_number, id % 2 sales, 1 orders FROM range(6000)"
    )
    ((_, buyer_count, avg_order_value, ci_lower, ci_upper),) = collect_sorted_rows(
        bootstrap_order_value_intervals(buyers_df)
    )
    assert (buyer_count, avg_order_value) == (6000, 0.5)
    assert (0.5 - ci_lower, ci_upper - 0.5) == pytest.approx(
        [1.96 * 0.5 / sqrt(6000)] * 2, rel=0.1
    )


def test_holdout_is_ten_percent_per_store_regardless_of_row_order_and_duplicates(
    spark, folder
):
    assignments = collect_sorted_rows(queries.member_holdout_sample(spark, folder))
    strata_sql = "SELECT member_number, min(upper(eff_reg_store)) FROM ${member_records} GROUP BY 1"
    assert sorted(row[:2] for row in assignments) == sorted(
        run_duckdb_query(folder, f"{strata_sql} HAVING member_number IS NOT NULL")
    )
    stratum_sizes = Counter(store for _, store, _, _ in assignments)
    assert {store: size for _, store, size, _ in assignments} == stratum_sizes
    assert Counter(store for _, store, _, is_holdout in assignments if is_holdout) == {
        store: ceil(n / 10) for store, n in stratum_sizes.items()
    }
    members_df = Sources(spark, folder).members
    assert (
        collect_sorted_rows(assign_holdout(members_df.union(members_df).repartition(7)))
        == assignments
    )


def test_holdout_is_not_biased_by_member_number(spark, data_root):
    assignments_df = queries.member_holdout_sample(spark, f"{data_root}/sf0.1")
    member_numbers, is_holdout = np.array(
        collect_sorted_rows(assignments_df, "member_number", "is_holdout")
    ).T
    for mask in (member_numbers > np.median(member_numbers), member_numbers % 2 == 0):
        assert abs(is_holdout[mask].mean() - is_holdout[~mask].mean()) <= 3 / sqrt(
            len(member_numbers)
        )
