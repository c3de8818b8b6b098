"""Property-based tests of report invariants on randomly generated messy tables."""

from collections import defaultdict

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.messy import generate_messy_tables
from tests.rows import write_tables
from tillmark import Sources
from tillmark.plans.reports import CONTACT_ADDS, REGISTRATIONS, TRANSACTIONS
from tillmark.plans.transactions import TRANSACTIONS_KEY
from tillmark.run import Run

hypothesis_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def run_report(spark, tmp_path_factory, report, seed: int) -> list:
    data_dir = write_tables(
        tmp_path_factory.mktemp("drawn"), **generate_messy_tables(seed)
    )
    rows = report.rows(Sources(spark, data_dir), Run()).collect()
    assert rows and len(set(rows)) == len(rows)
    return rows


@hypothesis_settings
@given(st.integers())
def test_member_totals_equal_new_plus_existing(spark, tmp_path_factory, seed):
    rows = run_report(spark, tmp_path_factory, TRANSACTIONS, seed)
    assert len({row[: len(TRANSACTIONS_KEY)] for row in rows}) == len(rows)
    for row in rows:
        assert row.ttl_member_shopper in (0, 1)
        assert (
            row.mbr_sales is None
            or row.mbr_sales == row.new_mbr_sales + row.existing_mbr_sales
        )
        assert (
            row.pieces is None
            or row.pieces == row.new_mbr_pieces + row.existing_mbr_pieces
        )


@hypothesis_settings
@given(st.integers())
def test_contact_adds_have_one_venue_per_contact_and_sub_campaign(
    spark, tmp_path_factory, seed
):
    venues_by_key = defaultdict(set)
    for row in run_report(spark, tmp_path_factory, CONTACT_ADDS, seed):
        venues_by_key[row.unionId, row.sub_event_name].add(row.event_store_type)
    assert all(
        len(venues) == 1 for key, venues in venues_by_key.items() if None not in key
    )


@hypothesis_settings
@given(st.integers())
def test_registrations_have_one_venue_per_member_and_no_payment_before_initial_order(
    spark, tmp_path_factory, seed
):
    venues_by_member = defaultdict(set)
    for row in run_report(spark, tmp_path_factory, REGISTRATIONS, seed):
        venues_by_member[row.member_detail_id].add(row.event_store_type)
        assert (
            row.order_paid_time is None
            or row.initial_order_paid_time <= row.order_paid_time
        )
    assert all(len(venues) == 1 for venues in venues_by_member.values())
