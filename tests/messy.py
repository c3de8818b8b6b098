"""Small synthetic tables with far more data quality issues than real data.

Values are sampled from small pools so that nulls, ties, duplicates, overlaps and boundary values
occur together. The malformed payloads and IDs below are intentional.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import to_epoch_seconds
from tillmark.sources.schemas import SOURCE_SCHEMAS
from tillmark.vocabulary import (
    CONTACT_ADD,
    IN_STORE,
    MEMBER_LINK,
    OFF_SITE,
    REGISTRATION,
    UNION_LINK,
)

_NON_NULL_COLUMNS = {
    "counter_id",
    "loaded_at",
    "line_no",
    "event_id",
    "received_at",
    "change_id",
    "invitation_id",
}
_LAST_DAY = datetime(2024, 1, 30)
_STORES = ["S1", "S1", "S1", "s1", "S2", "S2", "S3", "S1 "]
_TILLS = ["T", "T", "t", "P"]
_TAGS = ["booth", "booth", "Booth", "fair", ""]
_UNION_IDS = [*(f"u{number}" for number in range(25)), "u1", "u1", "U1", "", "7"]
_VISITORS = [*(f"g{number}" for number in range(40)), *["kiosk"] * 20]
_MEMBERS = [
    *map(str, range(40)),
    *["7"] * 15,
    "007",
    "03",
    "-3",
    "+7",
    " 7",
    "7\n",
    "7.0",
    "٧",
    "",
    "9" * 19,
]
_DELAYS = [
    *[timedelta()] * 6,
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(seconds=-1),
]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "{}",
    '[{"store_codes": "S1"}]',
    '{"store_codes": "S1", "unionId": "u',
    '{"store_codes": "S1"} and more',
    '{"store_codes": "S1"}{"unionId": "u1"}',
    "{'store_codes': 'S1'}",
    '{"Store_Codes": "S1", "nested": {"unionId": "u1"}, "list": [1], "on": true, "say \\"hi\\"": -1.5}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp(days: int = 20) -> datetime:
        days_back = (
            rng.randrange(days)
            if rng.random() < 0.85
            else choice([30, 31, 60, 61, 70, 181, 200])
        )
        return _LAST_DAY + timedelta(
            days=-days_back, minutes=choice([0, 0, 30, 60, 61, 16 * 60, 17 * 60, 1439])
        )

    def make_campaign_row() -> tuple:
        start = random_timestamp().date()
        store = choice(_STORES[:-2])
        end = start + timedelta(days=choice([-1, 0, 1, 3, 6]))
        venue = choice([IN_STORE] * 5 + [OFF_SITE] * 5 + [f"{IN_STORE} "])
        campaign_names = choice(["Fair", "Fair", "Ägg", "Zest"]), choice(
            ["a", "b", "B", "c", "🎈", "～"]
        )
        return (
            *campaign_names,
            venue,
            choice(_TAGS),
            start,
            end,
            choice(_TILLS),
            store,
            choice([store, "S1"]),
            choice("XY"),
            "D",
        )

    def make_traffic_row() -> tuple:
        timestamp = random_timestamp(100)
        visitor_count = choice([-1, 0, 3, 20, 21, 22, 25, 30, 200])
        agg_type_and_distributor = choice(["BRAND"] * 9 + ["OTHER"]), choice(
            ["D"] * 9 + ["LBR"]
        )
        counter_key = choice(_STORES), rng.randrange(6)
        return (
            timestamp.date(),
            *counter_key,
            visitor_count,
            *agg_type_and_distributor,
            timestamp + timedelta(days=choice([1, 1, 20])),
        )

    def make_order_line_row() -> tuple:
        order_rng = Random(rng.randrange(250))
        order_date = _LAST_DAY - timedelta(
            days=order_rng.choice([*range(20), 45, 62, 70, 190, 205])
        )
        paid_at = order_date + timedelta(
            hours=choice([-1, 0, 16, 16, 16, 16, 24]), microseconds=choice([0, 0, 0, 1])
        )
        member_id = order_rng.choice(_MEMBERS)
        store_codes = (order_rng.choice(_TILLS), order_rng.choice(_STORES))
        sale_fields = (
            choice("klmnopq"),
            choice([-2, -1, 0, 1, 1, 1, 3]),
            Decimal(choice(["0.01", "-4.99", "10.00", "33.34", "0"])),
        )
        flags = rng.random() < 0.85, choice([1] * 9 + [0])
        id_fields = (
            f"o{order_rng.randrange(200)}",
            rng.randrange(4),
            choice([member_id] * 9 + ["007"]),
        )
        return (
            *id_fields,
            order_date.date(),
            paid_at,
            *store_codes,
            "D",
            *sale_fields,
            *flags,
            order_date + timedelta(days=choice([0, 0, 30])),
        )

    def make_event_row(event_id: int) -> tuple:
        timestamp = random_timestamp()
        epoch_seconds = choice(
            [to_epoch_seconds(timestamp)] * 30
            + [0, -5, to_epoch_seconds(timestamp) * 1000, 2**63 - 1, -(2**63)]
        )
        payload = {
            "store_codes": choice([*_STORES, "S1,S2", ""]),
            "unionId": choice([*_UNION_IDS, None]),
            "add_way": choice([1, "1", "2"]),
            "code_name": choice(
                ["S1-booth", "S1-舞台", 'S2-"door"', *"abcdefghijk", None]
            ),
        }
        is_valid = rng.random() < 0.85
        raw_payload = (
            json.dumps(payload, ensure_ascii=choice([True, False]))
            if is_valid
            else choice(_MALFORMED_PAYLOADS)
        )
        event_key = choice(
            [CONTACT_ADD] * 8
            + [REGISTRATION] * 4
            + ["view", "view", "VIEW", "", "a/b=c", CONTACT_ADD.upper()]
        )
        delay = choice(_DELAYS)
        return (
            event_id,
            event_key,
            epoch_seconds,
            choice(_VISITORS),
            raw_payload,
            timestamp + delay,
        )

    def make_identity_row() -> tuple:
        prop_key = choice([MEMBER_LINK, MEMBER_LINK, UNION_LINK, UNION_LINK, "other"])
        return (
            choice(_VISITORS[:45]),
            prop_key,
            choice(_MEMBERS if prop_key == MEMBER_LINK else _UNION_IDS),
        )

    def make_tag_change_row(change_id: int) -> tuple:
        return (
            change_id,
            choice(_UNION_IDS),
            choice(["set"] * 6 + ["delete", "SET"]),
            choice(_TAGS),
            random_timestamp(8),
            random_timestamp(),
        )

    def make_invitation_row(invitation_id: int) -> tuple:
        campaign_names = (choice(["Fair", "Ägg", "Zest", "unknown"]), "a")
        arm = choice(["invited", "holdout"] * 4 + ["Invited"])
        return (
            invitation_id,
            *campaign_names,
            choice(_MEMBERS),
            random_timestamp(35).date(),
            arm,
            choice(["chat", "sms"]),
        )

    def inject_nulls_and_duplicates(table_name: str, rows: list[tuple]) -> list[dict]:
        rows_with_nulls = [
            {
                column: (
                    value
                    if column in _NON_NULL_COLUMNS or rng.random() > 0.04
                    else None
                )
                for column, value in zip(SOURCE_SCHEMAS[table_name], row)
            }
            for row in rows
        ]
        rows_with_duplicates = rows_with_nulls + rng.choices(
            rows_with_nulls, k=len(rows_with_nulls) // 6
        )
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    campaign_rows = [make_campaign_row() for _ in range(36)]
    rows_by_table = {
        "campaign_calendar": campaign_rows,
        "legacy_calendar": [
            *campaign_rows[6:],
            *(make_campaign_row() for _ in range(5)),
        ],
        "store_daily": [make_traffic_row() for _ in range(700)],
        "order_lines": [make_order_line_row() for _ in range(900)],
        "members": [
            (choice(_MEMBERS[5:]), random_timestamp(), choice(_STORES))
            for _ in range(90)
        ],
        "event_log": [make_event_row(event_id) for event_id in range(700)],
        "identities": [make_identity_row() for _ in range(90)],
        "contact_tags": [
            (choice(_UNION_IDS), choice(_TAGS), random_timestamp(8)) for _ in range(40)
        ],
        "tag_changes": [make_tag_change_row(change_id) for change_id in range(150)],
        "campaign_invitations": [
            make_invitation_row(invitation_id) for invitation_id in range(200)
        ],
    }
    return {
        table_name: inject_nulls_and_duplicates(table_name, table_rows)
        for table_name, table_rows in rows_by_table.items()
    }
