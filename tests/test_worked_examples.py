"""Tests against hand-computed results, with rows on both sides of every boundary and tie-break rule."""

from decimal import Decimal
from math import sqrt

import pytest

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
    registration_row,
    off_site_campaign_row,
    tag_change_row,
    contact_tag_row,
    union_link_row,
    write_tables,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark import Run
from tillmark.analytics import queries as analytics
from tillmark.maintenance import queries as maintenance
from tillmark.plans import queries as plans
from tillmark.quality import queries as quality
from tillmark.views import fields, inputs, stages
from tillmark.vocabulary import IN_STORE, OFF_SITE

AUGUST_CALENDAR = [
    in_store_campaign_row("SUB1", "08-01", "08-05"),
    off_site_campaign_row("SUB1", "08-01", "08-05"),
]
OFF_SITE_FIELDS = {"brand_store_code": "PX1"}
VOID_ORDER_FIELDS = {"if_eff_order_tag": False}


@pytest.fixture(scope="module")
def campaign(tmp_path_factory) -> str:
    """Write one campaign: member 1 registers in store, 2 off-site (duplicate event), and 3 is an existing member."""
    off_site_registration = registration_row("g2", "08-02 10:00")
    return write_tables(
        tmp_path_factory.mktemp("campaign"),
        campaign_calendar=AUGUST_CALENDAR,
        legacy_calendar=AUGUST_CALENDAR,
        members=[
            member_row("1", "08-01 09:00"),
            member_row("2", "08-02 10:00"),
            member_row("3", "01-01"),
        ],
        identities=[member_link_row("g2", "2"), union_link_row("g2", "u2")],
        contact_tags=[contact_tag_row("u2", "T1")],
        event_log=[off_site_registration, off_site_registration],
        order_lines=[
            order_line_row("B", "1", "08-01", "1"),
            order_line_row("A", "1", "08-01", "2"),
            order_line_row("C", "1", "08-03", "4"),
            order_line_row(
                "D", "1", "08-02", "8", order_paid_time=None, **OFF_SITE_FIELDS
            ),
            order_line_row(
                "E",
                "2",
                "08-05",
                "16",
                order_paid_time=parse_timestamp("08-06"),
                **OFF_SITE_FIELDS,
            ),
            order_line_row("F", "3", "08-02", "32", **VOID_ORDER_FIELDS),
            order_line_row("G", None, "08-02", "64"),
            order_line_row("H", "3", "08-06", "128", **OFF_SITE_FIELDS),
        ],
    )


class TestOneCampaign:
    def test_purchases_rank_by_paid_time_then_order_id_with_unpaid_last(
        self, spark, campaign
    ):
        ranks = dict(
            collect_sorted_rows(
                plans.window_purchase_rank(spark, campaign),
                "original_order_id",
                "shopper_rank",
            )
        )
        assert ranks == {"A": 1, "B": 2, "C": 3, "D": 4, "E": 1, "F": 1}

    def test_repeat_shoppers_keep_all_their_orders(self, spark, campaign):
        assert collect_sorted_rows(
            plans.semi_repeat_shoppers(spark, campaign), "original_order_id"
        ) == [*zip("ABCD")]

    def test_member_orders_exclude_guests_and_void_orders(self, spark, campaign):
        expected = [("SUB1", IN_STORE, 3, 1, 3.0), ("SUB1", OFF_SITE, 2, 2, 1.0)]
        assert_rows(plans.agg_member_orders(spark, campaign), expected)

    def test_conversion_requires_payment_within_campaign_window(self, spark, campaign):
        expected = [(IN_STORE, 4, 1, 1), (OFF_SITE, 1, 1, 0), ("all", 5, 2, 1)]
        assert_rows(plans.agg_registrant_count(spark, campaign), expected)

    @pytest.mark.parametrize(
        ("query", "expected"),
        [
            (plans.new_shopper_offsite_only, [(OFF_SITE, 1, 16, 8, 1, 1)]),
            (
                plans.new_shopper_same_day,
                [(IN_STORE, 1, 3, 36, 2, 2), (OFF_SITE, 2, 24, 0, 2, 0)],
            ),
            (
                plans.new_shopper_same_store,
                [(IN_STORE, 0, 0, 39, 0, 4), (OFF_SITE, 0, 0, 24, 0, 2)],
            ),
        ],
    )
    def test_stricter_rules_for_new_members(self, spark, campaign, query, expected):
        assert (
            collect_sorted_rows(query(spark, campaign).drop("sub_event_name"))
            == expected
        )

    def test_duplicate_registration_is_kept_in_stage_and_deduplicated_in_report(
        self, spark, campaign
    ):
        assert collect_sorted_rows(
            stages.conversion_offsite(spark, campaign), "original_order_id"
        ) == [("E",), ("E",)]
        assert collect_sorted_rows(
            plans.campaign_registrations(spark, campaign), "original_order_id"
        ) == [*zip("ABCDE")]

    def test_void_orders_never_convert(self, spark, campaign):
        flags = dict(
            collect_sorted_rows(
                fields.line_conversion_flags(spark, campaign),
                "original_order_id",
                "converts",
            )
        )
        assert flags == {"A": 1, "B": 1, "C": 1, "D": 0, "E": 0, "F": 0, "G": 0}
        assert collect_sorted_rows(
            inputs.lines_paid_in_window(spark, campaign), "original_order_id"
        ) == [*zip("ABCG")]

    def test_sales_reconcile(self, spark, campaign):
        reconciled = quality.report_sales_reconciliation(spark, campaign)
        assert collect_sorted_rows(reconciled) == [
            ("SUB1", 127, 32, 64, 31, 127, 31, 0, 0)
        ]


def test_same_store_rule_requires_exact_store_code_match(spark, tables):
    calendar = [in_store_campaign_row("SUB1", "08-01", "08-05", brand_store_code="OR1")]
    lines = [
        order_line_row("A", "1", "08-02", "1", brand_store_code="OR1"),
        order_line_row("B", "1", "08-02", "2", brand_store_code="or1"),
    ]
    members = [member_row("1", "08-01")]
    data_dir = tables(
        campaign_calendar=calendar,
        legacy_calendar=calendar,
        members=members,
        order_lines=lines,
    )
    assert collect_sorted_rows(plans.new_shopper_same_store(spark, data_dir)) == [
        ("SUB1", IN_STORE, 1, 1, 2, 1, 1)
    ]


def test_first_order_date_is_computed_per_raw_member_id(spark, tables):
    lines = [
        order_line_row("A", "7", "08-01"),
        order_line_row("B", "007", "08-02"),
        order_line_row("V", "07", "08-03", **VOID_ORDER_FIELDS),
    ]
    lines += [order_line_row("C", "8", "08-01"), order_line_row("D", "08", "08-01")]
    orders = plans.campaign_orders(
        spark, tables(campaign_calendar=AUGUST_CALENDAR, order_lines=lines)
    )
    expected = [
        (order_id, day(first_date), 10)
        for order_id in ("A", "B", None)
        for first_date in ("08-01", "08-02")
    ]
    expected += [("C", day("08-01"), 20), ("D", day("08-01"), 20)]
    assert_rows(
        collect_sorted_rows(
            orders, "original_order_id", "initial_order_paid_time", "sales"
        ),
        expected,
    )


def test_decoded_events_exclude_run_date_and_fan_out_on_lookups(spark, tables):
    event_times = {"g": "08-07 23:59:59", "unknown": "08-01", "today": "08-08"}
    adds = [
        contact_add_row(gio_id, event_time, unionId=gio_id, add_way=1)
        for gio_id, event_time in event_times.items()
    ]
    data_dir = tables(
        event_log=[*adds, *(registration_row(*entry) for entry in event_times.items())],
        identities=[
            member_link_row("g", "007"),
            member_link_row("g", "card"),
            union_link_row("g", "g"),
        ],
        contact_tags=[contact_tag_row("g", "a"), contact_tag_row("g", "a")],
        members=[member_row("7", "01-01")],
    )
    run = Run(parse_timestamp("08-08 06:00"))
    tag_col = "latest_wecom_channel_source"
    assert collect_sorted_rows(
        plans.contact_add_events(spark, data_dir, run),
        "unionId",
        "add_way",
        "crm_member_id",
        tag_col,
    ) == [
        *[("g", "1", "007", "a")] * 2,
        *[("g", "1", "card", "a")] * 2,
        ("unknown", "1", None, None),
    ]
    assert collect_sorted_rows(
        plans.registration_events(spark, data_dir, run),
        "gio_id",
        "member_detail_id",
        tag_col,
    ) == [
        *[("g", "7", "a")] * 2,
        *[("g", None, "a")] * 2,
        ("unknown", None, None),
    ]


def test_calendar_reports_include_campaigns_without_sales(spark, tables):
    calendar = [
        *AUGUST_CALENDAR,
        AUGUST_CALENDAR[0],
        off_site_campaign_row("next", "08-05", "08-06"),
        off_site_campaign_row("reversed", "08-04", "08-02"),
    ]
    data_dir = tables(
        campaign_calendar=calendar,
        order_lines=[order_line_row("A", "1", "08-01", **OFF_SITE_FIELDS)],
    )
    usage = collect_sorted_rows(
        inputs.venue_calendar_usage(spark, data_dir), "sub_event_name", "lines"
    )
    assert usage == [("SUB1", 1), ("next", 0), ("reversed", 0)]
    assert inputs.venue_calendar_usage(spark, data_dir, None).count() == 5
    review = [
        (row[1], *row[-4:])
        for row in collect_sorted_rows(
            quality.campaign_calendar_review(spark, data_dir)
        )
    ]
    assert review == [
        *[("SUB1", 5, 1, 1, 2)] * 2,
        ("SUB1", 5, 0, 1, 2),
        ("next", 2, 0, 1, 0),
        ("reversed", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        quality.campaign_calendar_review(spark, data_dir, IN_STORE),
        "other_sub_campaigns",
    ) == [(1,), (1,)]


def test_tag_history_merges_consecutive_equal_tags_and_keeps_last_change_per_second(
    spark, tables
):
    changes = [("a", "08-01"), ("a", "08-02"), ("lost", "08-03"), ("b", "08-03")]
    changes += [("b", "08-04", "delete"), ("b", "08-05")]
    history = maintenance.contact_tag_history(
        spark, tables(tag_changes=[tag_change_row("u", *row) for row in changes])
    )
    assert collect_sorted_rows(history) == [
        ("u", 1, "a", parse_timestamp("08-01"), parse_timestamp("08-03")),
        ("u", 2, "b", parse_timestamp("08-03"), parse_timestamp("08-04")),
        ("u", 3, "b", parse_timestamp("08-05"), None),
    ]


def test_last_touch_uses_720_hour_lookback_and_breaks_ties_by_later_event(
    spark, tables
):
    touches = [
        ("1", "08-01 15:00:00", "edge"),
        ("2", "08-01 14:59:59", "early"),
        ("2", "08-31 15:00:01", "late"),
    ]
    touches += [("3", "08-31 15:00:00", "z first"), ("3", "08-31 15:00:00", "a second")]
    data_dir = tables(
        event_log=[
            contact_add_row(member_id, event_time, code_name=code)
            for member_id, event_time, code in touches
        ],
        identities=[member_link_row(member_id, member_id) for member_id in "123"],
        order_lines=[
            order_line_row(member_id, member_id, "08-31") for member_id in "123"
        ],
    )
    attributed = collect_sorted_rows(
        analytics.last_touch_attribution(spark, data_dir), "member_number", "code_name"
    )
    assert attributed == [(1, "edge"), (2, None), (3, "a second")]


def test_funnel_limits_each_step_to_168_hours(spark, tables):
    signups = {
        "1": "08-08 15:00:00",
        "2": "08-08 15:00:01",
        "3": "08-01 15:00:00",
        "4": "08-01 14:59:59",
    }
    adds = [contact_add_row(gio_id, "08-01 15:00") for gio_id in signups]
    data_dir = tables(
        campaign_calendar=AUGUST_CALENDAR,
        event_log=[*adds, *(registration_row(*signup) for signup in signups.items())],
        identities=[member_link_row(gio_id, gio_id) for gio_id in signups],
        order_lines=[
            order_line_row("A", "1", "08-15"),
            order_line_row(
                "B", "3", "08-08", order_paid_time=parse_timestamp("08-08 15:00:01")
            ),
        ],
    )
    assert collect_sorted_rows(
        analytics.contact_to_purchase_funnel(spark, data_dir)
    ) == [("SUB1", 4, 2, 1, 84 * 3600)]


def test_return_is_attributed_to_latest_sale_1_to_60_days_earlier(spark, tables):
    sales = [order_line_row("A", member_id, "08-01") for member_id in "1234"] + [
        order_line_row("B", "4", "08-20")
    ]
    returns = [("1", "09-30", "1"), ("2", "10-01", "2"), ("3", "08-01", "4")]
    returns += [("3", "08-02", "-8"), ("4", "08-21", "16")]
    data_dir = tables(
        campaign_calendar=AUGUST_CALENDAR,
        order_lines=sales + [order_line_row("R", *row, qty=-1) for row in returns],
    )
    assert collect_sorted_rows(analytics.campaign_returned_sales(spark, data_dir)) == [
        ("SUB1", 2, 2, 9, 1)
    ]


def test_signups_without_purchase_are_censored_on_day_before_run(spark, tables):
    members = [
        member_row("1", "08-01"),
        member_row("2", "08-01"),
        member_row("3", "08-03"),
        member_row("4", "08-04"),
    ]
    lines = [
        order_line_row("A", "1", "08-01"),
        order_line_row("B", "2", "07-31"),
        order_line_row("C", "2", "08-05"),
        order_line_row("D", "3", "08-08"),
    ]
    data_dir = tables(
        campaign_calendar=AUGUST_CALENDAR, members=members, order_lines=lines
    )
    curve = analytics.days_to_first_purchase(
        spark, data_dir, Run(parse_timestamp("08-08 23:00"))
    )
    assert_rows(curve, [("Fair", 0, 4, 1, 0.75), ("Fair", 4, 2, 1, 0.375)])


def test_rfm_assigns_equal_scores_to_tied_values(spark, tables):
    purchases = [
        ("1", "08-01", "10"),
        ("2", "08-01", "20"),
        ("3", "08-02", "20"),
        ("4", "08-03", "20"),
    ]
    purchases += [("5", "08-04", "20"), ("5", "08-07", "20"), ("6", "08-08", "99")]
    data_dir = tables(order_lines=[order_line_row("o", *row) for row in purchases])
    scores = analytics.member_rfm_scores(spark, data_dir, Run(parse_timestamp("08-08")))
    expected = [(1, 1, 1, 1), (2, 1, 1, 2), (3, 3, 1, 2), (4, 4, 1, 2), (5, 5, 5, 5)]
    assert (
        collect_sorted_rows(scores, "member_number", "r_score", "f_score", "m_score")
        == expected
    )


def test_invitation_experiment_uses_first_assignment_and_14_day_pre_and_post_periods(
    spark, tables
):
    assignments = [
        ("1", "invited"),
        ("2", "invited"),
        ("3", "holdout"),
        ("4", "pending"),
        ("4", "holdout"),
        ("01", "holdout"),
    ]
    purchases = [
        ("1", "08-15", "1"),
        ("1", "08-28", "5"),
        ("1", "08-29", "99"),
        ("3", "08-20", "2"),
    ]
    purchases += [("2", "08-01", "4"), ("2", "07-31", "99"), ("4", "08-14", "1")]
    data_dir = tables(
        campaign_invitations=[
            *(invitation_row(*assignment, "08-15") for assignment in assignments),
            invitation_row("5", "invited", "08-16"),
        ],
        order_lines=[order_line_row("o", *row) for row in purchases],
    )
    results = analytics.invitation_test_results(
        spark, data_dir, Run(parse_timestamp("08-29"))
    )
    assert_rows(
        results,
        [("Fair", 2, 2, Decimal(6), Decimal(2), 2.0, sqrt(18 / 2 + 2 / 2), 1.5)],
    )


def test_unattributed_off_site_sales_match_nearest_window_preferring_earlier_on_tie(
    spark, tables
):
    calendar = [
        off_site_campaign_row("z", "08-01", "08-05"),
        off_site_campaign_row("a", "08-09", "08-10"),
    ]
    lines = [
        order_line_row(sale_date, "1", sale_date, **OFF_SITE_FIELDS)
        for sale_date in ("08-05", "08-07", "08-08")
    ] + [order_line_row("store", "1", "08-07")]
    unattributed = quality.unattributed_offsite_sales(
        spark, tables(campaign_calendar=calendar, order_lines=lines)
    )
    assert collect_sorted_rows(unattributed) == [
        ("a", -1, 1, 1, 10),
        ("z", 2, 1, 1, 10),
    ]


def test_registration_reconciliation_classifies_mismatches(spark, tables):
    data_dir = tables(
        members=[
            *(member_row(member_id, "08-01 23:59") for member_id in "123"),
            member_row("4", "08-01") | {"join_time": None},
        ],
        identities=[member_link_row(gio_id, f"0{gio_id}") for gio_id in "1245"],
        event_log=[
            registration_row("1", "08-01"),
            *(registration_row(gio_id, "08-02") for gio_id in "245"),
        ],
    )
    statuses = dict(
        collect_sorted_rows(
            quality.registration_reconciliation(spark, data_dir),
            "member_number",
            "status",
        )
    )
    assert statuses == {
        2: "other_day",
        3: "not_tracked",
        4: "no_join_time",
        5: "no_member",
    }


def test_lookup_audit_counts_unmatched_keys_and_fanout(spark, tables):
    lines = [
        order_line_row("o", member_id, "08-01")
        for member_id in (None, "card", "9", "1", "2", "02")
    ]
    data_dir = tables(
        order_lines=lines,
        members=[
            member_row(member_id, "08-01") for member_id in ("1", "2", "2", "002")
        ],
    )
    assert ("line_member", 6, 2, 1, 1, 2, 10, 3, 2) in collect_sorted_rows(
        quality.lookup_fanout_audit(spark, data_dir)
    )


def test_time_zone_shift_moves_contact_adds_to_next_day_from_1600_utc(spark, tables):
    event_times = (
        "07-31 15:59:59",
        "07-31 16:00",
        "07-31 23:00",
        "08-05 15:59:59",
        "08-05 16:00",
    )
    data_dir = tables(
        campaign_calendar=AUGUST_CALENDAR,
        event_log=[contact_add_row("g", event_time) for event_time in event_times],
    )
    assert collect_sorted_rows(
        quality.time_zone_attribution_shift(spark, data_dir)
    ) == [("SUB1", IN_STORE, 2, 3, 1, 2)]


def test_payload_key_shares_count_only_parseable_events(spark, tables):
    # The last payload is synthetic, deliberately truncated JSON.
    events = [
        event_row("view", "g", "08-09", attributes=payload)
        for payload in ('{"a": 1}', '{"a": "1"}', "{}", "{}", '{"a')
    ]
    drift = quality.payload_key_drift(spark, tables(event_log=events + events[:1]))
    assert collect_sorted_rows(drift) == [
        ("view", day("08-01"), "a", value_type, 1, 0.25)
        for value_type in ("number", "string")
    ]


def test_outage_is_gap_between_two_positive_readings(spark, tables):
    readings = [
        traffic_row(*row)
        for row in [
            ("08-02", 5),
            ("08-03", 5),
            ("08-05", 0),
            ("08-08", 5),
            ("08-20", -1),
        ]
    ]
    outages = quality.traffic_counter_outages(
        spark, tables(campaign_calendar=AUGUST_CALENDAR * 2, store_daily=readings)
    )
    assert collect_sorted_rows(outages) == [
        (1, "OR1", day("08-04"), day("08-07"), 4, 2)
    ]


def test_traffic_anomaly_requires_more_than_threefold_change_from_baseline(
    spark, tables
):
    history = {"08-01": 1, "08-08": 20, "08-15": 40, "08-22": 900}
    readings = [
        traffic_row(reading_date, visitors, counter_id=latest_count)
        for latest_count in (9, 10, 90, 91)
        for reading_date, visitors in [*history.items(), ("08-29", latest_count)]
    ]
    anomalies = quality.traffic_anomalies(spark, tables(store_daily=readings))
    assert collect_sorted_rows(anomalies, "traffic", "usual", "kind") == [
        (9, 30, "drop"),
        (91, 30, "spike"),
    ]


def test_reports_sales_unmatched_due_to_padded_store_codes(spark, tables):
    padded = [
        order_line_row("B", "1", sale_date, "2", brand_store_code=" ST1")
        for sale_date in ("08-01", "08-06")
    ]
    lines = [order_line_row("A", "1", "08-01", "1"), *padded]
    losses = quality.padded_code_losses(
        spark, tables(campaign_calendar=AUGUST_CALENDAR, order_lines=lines)
    )
    assert collect_sorted_rows(losses) == [("SUB1", 1, 2, 1)]


def test_arrival_curves_exclude_recent_incomplete_days(spark, tables):
    rows = [
        *[traffic_row("08-01", 5)] * 3,
        traffic_row("08-01", 5, loaded_at=parse_timestamp("08-08")),
        traffic_row("11-30", 5),
    ]
    curves = quality.source_arrival_curves(
        spark, tables(store_daily=rows), Run(parse_timestamp("12-02"))
    )
    assert collect_sorted_rows(curves) == [
        ("store_daily", 1, 3, 0.75),
        ("store_daily", 7, 1, 1.0),
    ]


def test_product_lift_compares_unit_shares(spark, tables):
    sales = [
        ("08-01", 3, "K1"),
        ("08-01", 1, "K2"),
        ("09-01", 1, "K1"),
        ("09-01", 3, "K3"),
    ]
    lines = [
        order_line_row("o", "1", sale_date, qty=units, sku_code=sku)
        for sale_date, units, sku in sales
    ]
    lifts = analytics.campaign_product_lift(
        spark, tables(campaign_calendar=AUGUST_CALENDAR, order_lines=lines)
    )
    assert collect_sorted_rows(lifts, "sku_code", "unit_share", "lift_ratio") == [
        ("K1", 0.75, 3),
        ("K2", 0.25, None),
    ]


def test_registration_is_attributed_to_latest_scan_within_24_hours(spark, tables):
    scans = [
        ("g", "08-01 09:00", "first"),
        ("g", "08-01 10:00", "last"),
        ("h", "08-01 10:00", "last"),
    ]
    events = [
        contact_add_row(gio_id, event_time, unionId=gio_id, staff_no=staff_no)
        for gio_id, event_time, staff_no in scans
    ]
    events += [
        registration_row("g", "08-02 10:00"),
        registration_row("h", "08-02 10:00:01"),
    ]
    results = analytics.campaign_associate_results(
        spark, tables(campaign_calendar=AUGUST_CALENDAR, event_log=events)
    )
    assert collect_sorted_rows(results, "staff_no", "adds", "adds_registered") == [
        ("first", 1, 0),
        ("last", 2, 1),
    ]


def test_post_campaign_dip_offsets_incremental_sales(spark, tables):
    days = ("08-01", "08-02", "08-03")
    sales_by_store = {"OR1": ("10", "50", "5"), "OR2": ("100", "200", "100")}
    lines = [
        order_line_row("o", "1", *sale, original_store_code=store)
        for store in sales_by_store
        for sale in zip(days, sales_by_store[store])
    ]
    calendar = [
        in_store_campaign_row("SUB1", "08-02", "08-02"),
        in_store_campaign_row("long ago", "01-02", "01-02", store="OR2"),
    ]
    effects = analytics.campaign_pull_forward(
        spark, tables(campaign_calendar=calendar, order_lines=lines)
    )
    assert ("SUB1", 30, -5, 25) in collect_sorted_rows(
        effects, "sub_event_name", "extra_during", "extra_after", "net_extra_sales"
    )
