"""Source table schemas. No table has a unique key, and any row may be duplicated."""

from collections.abc import Mapping

Schema = Mapping[str, str]

LEGACY_CALENDAR = {
    "event_name": "string",
    "sub_event_name": "string",
    "event_store_type": "string",
    "wecom_tag": "string",
    "event_start_dt": "date",
    "event_end_dt": "date",
    "brand_store_code": "string",
    "original_store_code": "string",
}

SOURCE_SCHEMAS: dict[str, Schema] = {
    "campaign_calendar": {
        **LEGACY_CALENDAR,
        "reg_store_code": "string",
        "city_cn": "string",
        "distributor_name": "string",
    },
    "legacy_calendar": LEGACY_CALENDAR,
    "store_daily": {
        "date_id": "date",
        "brand_store_code": "string",
        "counter_id": "bigint",
        "traffic_amt": "bigint",
        "agg_type": "string",
        "distributor": "string",
        "loaded_at": "timestamp_ntz",
    },
    "order_lines": {
        "original_order_id": "string",
        "line_no": "int",
        "crm_member_id": "string",
        "date_id": "date",
        "order_paid_time": "timestamp_ntz",
        "brand_store_code": "string",
        "original_store_code": "string",
        "distributor_name": "string",
        "sku_code": "string",
        "sales_qty": "int",
        "order_rrp_amt": "decimal(18,2)",
        "if_eff_order_tag": "boolean",
        "is_rrp_sales_type": "int",
        "loaded_at": "timestamp_ntz",
    },
    "members": {
        "member_detail_id": "string",
        "join_time": "timestamp_ntz",
        "eff_reg_store": "string",
    },
    "event_log": {
        "event_id": "bigint",
        "event_key": "string",
        "event_time": "bigint",
        "gio_id": "string",
        "attributes": "string",
        "received_at": "timestamp_ntz",
    },
    "identities": {
        "gio_id": "string",
        "prop_key": "string",
        "prop_value": "string",
    },
    "contact_tags": {
        "union_id": "string",
        "wecom_channel_source": "string",
        "updated_at": "timestamp_ntz",
    },
    "tag_changes": {
        "change_id": "bigint",
        "union_id": "string",
        "change_type": "string",
        "wecom_channel_source": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "campaign_invitations": {
        "invitation_id": "bigint",
        "event_name": "string",
        "sub_event_name": "string",
        "crm_member_id": "string",
        "drawn_on": "date",
        "arm": "string",
        "contact_route": "string",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when a table's schema does not match the schema that a job reads or writes."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def find_schema_mismatches(expected: Schema, actual: Schema) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are allowed."""
    return [
        f"{name} is {actual.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
