"""Strict parsing of the JSON payload in an event's ``attributes``.

Spark's JSON functions stop after the first value and ignore trailing content. To accept only a
single well-formed object, the payload is wrapped in a two-element array that ends with a sentinel.
The parser reaches the sentinel as the second element only if the payload has no trailing content.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillmark.functions.ids import is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end_of_payload"
# Randomly generated so that a payload cannot spoof the sentinel.
_SENTINEL_VALUE = uuid4().hex
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _parse_json_object(text: Column, item_type: str) -> Column:
    """Parse ``text`` into a single-element array, with no element unless it is exactly one JSON object."""
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]')
    )
    parsed = array(from_json(wrapped_json, f"array<{item_type}>", _STRICT_JSON_OPTIONS))

    def is_well_formed(items: Column) -> Column:
        return (
            (size(items) == 2)
            & get(items, 0).isNotNull()
            & (get(items, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE)
        )

    return transform(F.filter(parsed, is_well_formed), lambda items: get(items, 0))


def _string_struct_schema(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in (*fields, _SENTINEL_FIELD))}>"


def has_readable_payload() -> Column:
    """Check that ``attributes`` is a well-formed JSON object. Never null."""
    return is_true(
        size(_parse_json_object(col("attributes"), _string_struct_schema(()))) == 1
    )


def payload_field(field: str) -> Column:
    """Extract a top-level ``attributes`` field as a string. Use :func:`with_payload_fields` to get several in one parse."""
    return get(
        _parse_json_object(col("attributes"), _string_struct_schema([field])), 0
    )[field]


def with_payload_fields(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``attributes`` with its top-level ``fields`` as string columns, parsing each payload once.

    Keys are case-sensitive. Missing fields, JSON nulls and malformed payloads all produce null.
    """
    parsed_fields = inline_outer(
        _parse_json_object(col("attributes"), _string_struct_schema(fields))
    )
    return events.select("*", parsed_fields).drop("attributes", _SENTINEL_FIELD)


def payload_shapes() -> Column:
    """Infer the payload's schema as a single-element array, with no element if the payload is malformed.

    The schema lists ``(payload_key, value_type)`` for each top-level key, using the last occurrence
    of a duplicate key. Parsing values as strings makes ``"1"`` and ``1`` indistinguishable, so every
    JSON string, including keys, is first prefixed with ``s``.
    """
    prefixed_json = regexp_replace("attributes", _JSON_STRING, '"s$1"')

    def infer_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        value_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("payload_key"),
            value_type.alias("value_type"),
        )

    def infer_schema(payload: Column) -> Column:
        keys = reverse(map_keys(payload))
        entries = reverse(map_entries(payload))
        unique_entries = F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        return transform(unique_entries, infer_field)

    return transform(
        _parse_json_object(prefixed_json, "map<string, string>"), infer_schema
    )
