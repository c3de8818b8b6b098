"""Tests for analytics edge cases and the contents of quarantine tables."""

from random import Random

import pytest

from tests.rows import (
    contact_add_row,
    in_store_campaign_row,
    order_line_row,
    member_row,
    member_link_row,
    union_link_row,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tillmark import PublishedTable, Sources
from tillmark.analytics import queries
from tillmark.analytics.baskets import find_frequent_pairs
from tillmark.crosscheck import load_reference_sql
from tillmark.quality.queries import validate_sources


def test_pair_counts_are_exact_for_large_and_chunked_baskets(spark, tables):
    rng = Random(5)
    products = [f"K{number}" for number in range(60)]
    baskets = [rng.sample(products, size) for size in (60, 55, 40, 25, 9, *[3] * 20)]
    order_lines = [
        order_line_row(f"o{order_id}", "1", "08-01", sku_code=sku)
        for order_id, basket in enumerate(baskets)
        for sku in basket
    ]
    data_dir = tables(
        campaign_calendar=[in_store_campaign_row("SUB1", "08-01", "08-01")],
        order_lines=order_lines,
    )
    sources = Sources(spark, data_dir)
    pairs_df = find_frequent_pairs(
        sources.order_lines, sources.campaign_calendar, chunk_size=4
    )
    assert_matches_sql(pairs_df, load_reference_sql("campaign_basket_pairs"), data_dir)


@pytest.mark.parametrize(
    "query", [queries.campaign_top_scan_codes, queries.campaign_basket_pairs]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_root, query):
    assert "WindowGroupLimit" in get_physical_plan(query(spark, f"{data_root}/sf0.001"))


def test_attribution_avoids_join_explosion_on_skewed_member_and_visitor(spark, tables):
    num_rows = 20_000
    data_dir = tables(
        order_lines=[
            order_line_row(f"o{number}", "1", "08-08", "3")
            for number in range(num_rows)
        ],
        event_log=[
            contact_add_row("kiosk", timestamp, code_name=code)
            for timestamp, code in [
                ("08-08 15:00", "fresh"),
                ("08-01 15:00", "week old"),
            ]
            * (num_rows // 2)
        ],
        identities=[
            member_link_row("kiosk", str(number)) for number in range(num_rows)
        ],
    )
    assert collect_sorted_rows(queries.multi_touch_attribution(spark, data_dir)) == [
        (
            "fresh",
            num_rows * num_rows // 2,
            pytest.approx(num_rows * 2 / 3),
            pytest.approx(num_rows * 2),
        ),
        (
            "week old",
            num_rows * num_rows // 2,
            pytest.approx(num_rows / 3),
            pytest.approx(num_rows),
        ),
    ]


def test_remainder_cents_are_allocated_in_name_order_and_preserve_sign(spark, tables):
    data_dir = tables(
        campaign_calendar=[
            in_store_campaign_row(name, "08-01", "08-01") for name in "cab"
        ],
        order_lines=[
            order_line_row("A", "1", "08-01", "1.00"),
            order_line_row("B", "1", "08-01", "0.05", -1),
        ],
    )
    allocations = collect_sorted_rows(
        queries.overlap_apportioned_sales(spark, data_dir),
        "sub_event_name",
        "apportioned_sales",
    )
    assert [(name, str(amount)) for name, amount in allocations] == [
        ("a", "0.32"),
        ("b", "0.31"),
        ("c", "0.32"),
    ]


def test_household_is_known_only_if_another_member_joined_earlier(spark, tables):
    data_dir = tables(
        campaign_calendar=[in_store_campaign_row("SUB1", "08-01", "08-05")],
        members=[
            member_row("1", "01-01"),
            member_row("1", "08-01"),
            member_row("2", "08-01"),
            member_row("3", "08-02"),
        ],
        identities=[
            member_link_row("a", "1"),
            member_link_row("b", "02"),
            union_link_row("a", "3"),
            union_link_row("b", "3"),
        ],
    )
    assert collect_sorted_rows(queries.recruits_already_known(spark, data_dir)) == [
        ("SUB1", 3, 2, 1, 2)
    ]


def test_quarantines_each_invalid_row_once_per_failed_rule(spark, tables, tmp_path):
    order_lines = [
        order_line_row("sound", "1", "08-01"),
        order_line_row("odd", "GUEST", "08-01", date_id=None),
        order_line_row("odd", "2", "08-01"),
    ]
    summary_df = validate_sources(
        spark,
        tables(order_lines=order_lines, members=[member_row("001", "01-01")]),
        str(tmp_path),
    )
    assert summary_df.count() == 15
    assert collect_sorted_rows(
        PublishedTable(spark, f"{tmp_path}/order_lines").read(), "crm_member_id", "rule"
    ) == [
        ("2", "repeated_key"),
        ("2", "unknown_member"),
        ("GUEST", "bad_member_id"),
        ("GUEST", "no_date_or_store"),
        ("GUEST", "repeated_key"),
    ]
