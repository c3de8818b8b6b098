"""Tests for the four reports, using a small dataset with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    parse_timestamp,
    contact_add_row,
    traffic_row,
    day,
    in_store_campaign_row,
    order_line_row,
    member_row,
    member_link_row,
    registration_row,
    off_site_campaign_row,
    contact_tag_row,
    union_link_row,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark import PublishedTable, Run, Sources
from tillmark.plans.queries import sort_campaign_orders
from tillmark.plans.reports import (
    CONTACT_ADDS,
    REGISTRATIONS,
    REPORTS,
    TRAFFIC,
    TRANSACTIONS,
)
from tillmark.session import session_settings
from tillmark.run import RUN_TIME_VARIABLE
from tillmark.vocabulary import IN_STORE, OFF_SITE

RUN = Run(parse_timestamp("08-08 06:00"))


@pytest.fixture
def example() -> dict[str, list[dict]]:
    calendar = [
        in_store_campaign_row("SUB1", "08-01", "08-05"),
        off_site_campaign_row("SUB1", "08-01", "08-05"),
        in_store_campaign_row("SUB2", "08-05", "08-09", tag="T2"),
    ]
    return {
        "campaign_calendar": calendar,
        "legacy_calendar": calendar[:1],
        "store_daily": [
            traffic_row("08-01", 10),
            traffic_row("08-01", 5),
            traffic_row("08-05", 7),
            traffic_row("08-10", 3),
            traffic_row("08-01", 99, distributor="LBR"),
            traffic_row("08-01", 99, distributor=None),
            traffic_row("08-01", 99, agg_type="OTHER"),
            traffic_row("08-01", 99, date_id=date(2022, 12, 31)),
        ],
        "members": [
            member_row("1", "08-05 09:00", "or1"),
            member_row("2", "08-02 12:00"),
            member_row("3", "07-01 08:00"),
        ],
        "identities": [
            *(
                member_link_row(f"G{int(member_id)}", member_id)
                for member_id in ("001", "2", "3")
            ),
            *(union_link_row(f"G{suffix}", f"U{suffix}") for suffix in "123"),
        ],
        "contact_tags": [
            contact_tag_row("U1", "T1"),
            contact_tag_row("U2", "t1"),
            contact_tag_row("U3", "T1"),
        ],
        "event_log": [
            registration_row("G1", "08-05 09:00"),
            registration_row("G3", "08-03 11:00"),
            contact_add_row("G1", "08-05 09:00", store_codes="or1", unionId="U1"),
            contact_add_row("G2", "08-02 10:00", unionId="U2"),
            contact_add_row("G9", "08-04 12:00"),
            # Intentionally malformed JSON payload.
            contact_add_row("G2", "08-04 12:00") | {"attributes": "not json"},
            contact_add_row("G2", "08-08 01:00", unionId="U2"),
        ],
        "order_lines": [
            order_line_row("A", "1", "08-05", "100", 2, brand_store_code="PX1"),
            order_line_row("A", "1", "08-05", "-30", -1, brand_store_code="PX1"),
            order_line_row("A", "1", "08-05", "9", 0, brand_store_code="PX1"),
            order_line_row("B", "3", "08-02", "40"),
            order_line_row("C", None, "08-02", "60", 3),
            order_line_row("D", "2", "08-03", "20", -1, if_eff_order_tag=False),
            order_line_row("E", "3", "08-04", "25"),
            order_line_row("F", "3", "08-07", "70"),
            order_line_row("G", "2", "08-03", "99", is_rrp_sales_type=0),
        ],
    }


@pytest.fixture
def report_rows(spark, tables, example):
    """Return a function that runs a report on the current example data and collects the selected columns."""
    return lambda report, *columns, run=RUN: collect_sorted_rows(
        report.rows(Sources(spark, tables(**example)), run), *columns
    )


def test_traffic_is_fully_attributed_to_overlapping_campaigns_and_keeps_unmatched_days(
    report_rows,
):
    assert_rows(
        report_rows(
            TRAFFIC,
            "sub_event_name",
            "date_id",
            "traffic",
            "event_store_type",
            "dl_batch_date",
        ),
        [
            ("SUB1", day("08-01"), 15.0, IN_STORE, "20230808"),
            ("SUB1", day("08-05"), 7.0, IN_STORE, "20230808"),
            ("SUB2", day("08-05"), 7.0, IN_STORE, "20230808"),
            (None, day("08-10"), 3.0, IN_STORE, "20230808"),
        ],
    )


def test_duplicate_calendar_row_doubles_traffic(example, report_rows):
    example["campaign_calendar"].append(example["campaign_calendar"][0])
    assert report_rows(TRAFFIC, "sub_event_name", "traffic")[:2] == [
        ("SUB1", 14.0),
        ("SUB1", 30.0),
    ]


def test_traffic_groups_store_codes_case_sensitively_and_keeps_double_precision(
    example, report_rows
):
    example["store_daily"] = [
        traffic_row("08-10", 2**24 + 1),
        traffic_row("08-10", None, "OR1"),
    ]
    assert report_rows(TRAFFIC, "brand_store_code", "traffic") == [
        ("OR1", None),
        ("or1", 2**24 + 1),
    ]


def test_transactions_split_orders_by_membership(report_rows):
    sales_columns = ["sales", "mbr_sales", "new_mbr_sales", "existing_mbr_sales"]
    count_columns = [
        "ttl_member_shopper",
        "pieces",
        "new_mbr_pieces",
        "existing_mbr_pieces",
    ]
    dimension_columns = [
        "original_order_id",
        "event_store_type",
        "join_time",
        "is_member",
        "is_new_member",
    ]
    assert report_rows(
        TRANSACTIONS, *dimension_columns, *sales_columns, *count_columns
    ) == [
        ("A", OFF_SITE, day("08-05"), "1", "1", 70, 70, 70, 0, 1, 1, 1, 0),
        ("B", IN_STORE, None, "1", "0", 40, 40, 0, 40, 1, 1, 0, 1),
        ("C", IN_STORE, None, "0", "0", 60, 0, 0, 0, 0, 0, 0, 0),
        ("D", IN_STORE, day("08-02"), "1", "1", -20, -20, -20, 0, 0, -1, -1, 0),
        ("E", IN_STORE, None, "1", "0", 25, 25, 0, 25, 1, 1, 0, 1),
    ]


def test_in_store_transactions_use_legacy_calendar(example, report_rows):
    example["legacy_calendar"] = example["campaign_calendar"]
    assert ("F", "SUB2", 70) in report_rows(
        TRANSACTIONS, "original_order_id", "sub_event_name", "sales"
    )


def test_sales_are_null_only_when_all_amounts_are_null_and_quantities_have_same_sign(
    example, report_rows
):
    quantities = {"sale": [1, 1], "return": [-1], "both": [1, -1], "with zero": [1, 0]}
    example["order_lines"] = [
        order_line_row(order_id, "3", "08-02", None, qty)
        for order_id, line_qtys in quantities.items()
        for qty in line_qtys
    ]
    assert dict(report_rows(TRANSACTIONS, "original_order_id", "sales")) == {
        "sale": None,
        "return": None,
        "both": 0,
        "with zero": 0,
    }


def test_duplicate_new_member_record_double_counts_orders(example, report_rows):
    example["members"].append(member_row("01", "08-05 18:00"))
    assert report_rows(TRANSACTIONS, "original_order_id", "sales", "pieces")[0] == (
        "A",
        140,
        2,
    )


def test_contact_adds_are_attributed_off_site_by_exact_tag_match_per_sub_campaign(
    report_rows,
):
    assert_rows(
        report_rows(
            CONTACT_ADDS,
            "event_store_type",
            "sub_event_name",
            "unionId",
            "crm_member_id",
            "event_time",
        ),
        [
            (OFF_SITE, "SUB1", "U1", "001", parse_timestamp("08-05 09:00")),
            (IN_STORE, "SUB2", "U1", "001", parse_timestamp("08-05 09:00")),
            (IN_STORE, "SUB1", "U2", "2", parse_timestamp("08-02 10:00")),
            (IN_STORE, "SUB1", None, None, parse_timestamp("08-04 12:00")),
        ],
    )


def test_tag_change_reattributes_historical_contact_adds(example, report_rows):
    example["contact_tags"][1] = contact_tag_row("U2", "T1")
    assert ("U2", OFF_SITE) in report_rows(CONTACT_ADDS, "unionId", "event_store_type")


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_run_timezone_determines_event_dates_and_cutoff(example, report_rows, zone):
    example["event_log"] = [
        contact_add_row("G1", time, unionId="U1")
        for time in ("08-05 17:00", "08-07 16:00")
    ]
    local_time_rows = report_rows(
        CONTACT_ADDS, "sub_event_name", "event_time", run=Run(RUN.time, zone)
    )
    assert local_time_rows == [("SUB2", parse_timestamp("08-06 01:00"))]


def test_off_site_registrant_is_excluded_from_all_in_store_campaigns(report_rows):
    registrant_columns = [
        "sub_event_name",
        "member_detail_id",
        "event_store_type",
        "union_id",
        "join_time",
        "event_time",
    ]
    assert sorted(
        set(report_rows(REGISTRATIONS, *registrant_columns, "is_event_new_member"))
    ) == [
        (
            "SUB1",
            "1",
            OFF_SITE,
            "U1",
            parse_timestamp("08-05 09:00"),
            parse_timestamp("08-05 09:00"),
            1,
        ),
        ("SUB1", "2", IN_STORE, None, parse_timestamp("08-02 00:00"), None, 1),
        (
            "SUB1",
            "3",
            OFF_SITE,
            "U3",
            parse_timestamp("07-01 08:00"),
            parse_timestamp("08-03 11:00"),
            0,
        ),
    ]


def test_registrants_convert_on_effective_in_store_or_off_site_orders(report_rows):
    order_columns = [
        "original_order_id",
        "order_paid_time",
        "initial_order_paid_time",
        "sales",
        "is_0_1_shopper",
    ]
    assert report_rows(REGISTRATIONS, "member_detail_id", *order_columns) == [
        ("1", "A", day("08-05"), day("08-05"), 70, 1),
        ("2", None, None, None, None, 0),
        ("3", "B", day("08-02"), day("08-02"), 40, 1),
        ("3", "E", day("08-04"), day("08-02"), 25, 1),
    ]


def test_order_paid_after_campaign_window_is_kept_but_not_counted_as_conversion(
    example, report_rows
):
    example["order_lines"] = [
        order_line_row(
            "A", "1", "08-05", order_paid_time=parse_timestamp("08-06 00:00")
        )
    ]
    assert report_rows(REGISTRATIONS, "original_order_id", "is_0_1_shopper")[0] == (
        "A",
        0,
    )


@pytest.mark.parametrize(
    ("time", "expected_rows"), [("08-05 09:00", 1), ("08-05 10:00", 2)]
)
def test_orders_appear_once_per_distinct_registration(
    example, report_rows, time, expected_rows
):
    example["event_log"].append(registration_row("G1", time))
    assert (
        report_rows(REGISTRATIONS, "original_order_id").count(("A",)) == expected_rows
    )


def test_identity_link_with_non_numeric_member_id_is_unmatched(example, report_rows):
    example["identities"][0] = member_link_row("G1", "abc")
    attributions = report_rows(
        REGISTRATIONS, "member_detail_id", "sub_event_name", "event_store_type"
    )
    assert attributions[:2] == [("1", "SUB1", IN_STORE), ("1", "SUB2", IN_STORE)]


def test_run_time_defaults_to_now(spark, tables, example, tmp_path, monkeypatch):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    published_df = TRAFFIC.publish(
        Sources(spark, tables(**example)), str(tmp_path)
    ).read()
    assert abs(
        published_df.first().dl_load_time.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=10)


def test_order_export_is_globally_sorted_in_filename_order(spark, data_root, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sort_campaign_orders(spark, f"{data_root}/sf0.001", str(tmp_path))
    (output_dir,) = PublishedTable(spark, str(tmp_path)).folders()
    files = sorted(Path(output_dir).glob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["sort_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == sorted(ranks)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, data_root, report):
    plan = get_physical_plan(report.rows(Sources(spark, f"{data_root}/sf0.001"), RUN))
    assert "BroadcastHashJoin" in plan
    for forbidden_pattern in ("NestedLoop", "Cartesian", "Python", "SinglePartition"):
        assert forbidden_pattern not in plan


def test_transactions_scan_order_lines_once_with_predicate_pushdown_and_column_pruning(
    spark, data_root
):
    plan = get_physical_plan(
        TRANSACTIONS.rows(Sources(spark, f"{data_root}/sf0.001"), RUN)
    )
    assert plan.count("order_lines.parquet") == 1
    assert "EqualTo(is_rrp_sales_type,1)" in plan
    assert "sku_code" not in plan
