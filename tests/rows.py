"""Builders for synthetic source rows. Each provides defaults, so tests specify only the relevant fields."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmark.sources.schemas import SOURCE_SCHEMAS
from tillmark.vocabulary import (
    CONTACT_ADD,
    IN_STORE,
    MEMBER_LINK,
    OFF_SITE,
    REGISTRATION,
    UNION_LINK,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_ids = count(1)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in SOURCE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    assert rows.keys() <= SOURCE_SCHEMAS.keys()
    for table_name in SOURCE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def parse_timestamp(timestamp: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM[:SS]`` as a timestamp in 2023."""
    return datetime.fromisoformat(f"2023-{timestamp}")


def day(month_and_day: str) -> date:
    return parse_timestamp(month_and_day).date()


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def in_store_campaign_row(
    name: str, start: str, end: str, tag: str = "T1", store: str = "OR1", **overrides
) -> dict:
    return {
        "event_name": "Fair",
        "sub_event_name": name,
        "event_store_type": IN_STORE,
        "wecom_tag": tag,
        "event_start_dt": day(start),
        "event_end_dt": day(end),
        "brand_store_code": "ST1",
        "original_store_code": store,
        "reg_store_code": store,
        "city_cn": "Town",
        "distributor_name": "D",
    } | overrides


def off_site_campaign_row(
    name: str, start: str, end: str, tag: str = "T1", **overrides
) -> dict:
    return (
        in_store_campaign_row(
            name, start, end, tag, event_store_type=OFF_SITE, brand_store_code="PX1"
        )
        | overrides
    )


def traffic_row(
    traffic_date: str, visitor_count: int | None, store: str = "or1", **overrides
) -> dict:
    return {
        "date_id": day(traffic_date),
        "brand_store_code": store,
        "counter_id": 1,
        "traffic_amt": visitor_count,
        "agg_type": "BRAND",
        "distributor": "D",
        "loaded_at": parse_timestamp(traffic_date) + timedelta(days=1),
    } | overrides


def order_line_row(
    order_id: str | None,
    member_id: str | None,
    order_date: str,
    amount: str | None = "10",
    qty: int = 1,
    **overrides,
) -> dict:
    return {
        "original_order_id": order_id,
        "line_no": 1,
        "crm_member_id": member_id,
        "date_id": day(order_date),
        "order_paid_time": parse_timestamp(f"{order_date} 15:00"),
        "brand_store_code": "ST1",
        "original_store_code": "OR1",
        "distributor_name": "D",
        "sku_code": "K1",
        "sales_qty": qty,
        "order_rrp_amt": amount and Decimal(amount),
        "if_eff_order_tag": True,
        "is_rrp_sales_type": 1,
        "loaded_at": parse_timestamp(f"{order_date} 16:00"),
    } | overrides


def member_row(
    member_id: str | None, joined_at: str, store: str | None = "OR1"
) -> dict:
    return {
        "member_detail_id": member_id,
        "join_time": parse_timestamp(joined_at),
        "eff_reg_store": store,
    }


def event_row(
    key: str | None, visitor_id: str | None, timestamp: str, **overrides
) -> dict:
    return {
        "event_id": next(_ids),
        "event_key": key,
        "event_time": to_epoch_seconds(parse_timestamp(timestamp)),
        "gio_id": visitor_id,
        "attributes": "{}",
        "received_at": parse_timestamp(timestamp) + timedelta(seconds=5),
    } | overrides


def contact_add_row(visitor_id: str | None, timestamp: str, **payload) -> dict:
    return event_row(
        CONTACT_ADD,
        visitor_id,
        timestamp,
        attributes=json.dumps({"store_codes": "OR1"} | payload),
    )


def registration_row(visitor_id: str | None, timestamp: str) -> dict:
    return event_row(REGISTRATION, visitor_id, timestamp)


def member_link_row(visitor_id: str, member_id: str | None) -> dict:
    return {"gio_id": visitor_id, "prop_key": MEMBER_LINK, "prop_value": member_id}


def union_link_row(visitor_id: str, union_id: str | None) -> dict:
    return {"gio_id": visitor_id, "prop_key": UNION_LINK, "prop_value": union_id}


def contact_tag_row(union_id: str, tag: str | None, updated_at: str = "01-01") -> dict:
    return {
        "union_id": union_id,
        "wecom_channel_source": tag,
        "updated_at": parse_timestamp(updated_at),
    }


def tag_change_row(
    union_id: str | None,
    tag: str | None,
    changed_at: str,
    change_type: str | None = "set",
) -> dict:
    return {
        "change_id": next(_ids),
        "union_id": union_id,
        "change_type": change_type,
        "wecom_channel_source": tag,
        "changed_at": parse_timestamp(changed_at),
        "received_at": parse_timestamp(changed_at) + timedelta(seconds=5),
    }


def invitation_row(member_id: str, arm: str, drawn_on: str) -> dict:
    return {
        "invitation_id": next(_ids),
        "event_name": "Fair",
        "sub_event_name": "SUB1",
        "crm_member_id": member_id,
        "drawn_on": day(drawn_on),
        "arm": arm,
        "contact_route": "chat",
    }
