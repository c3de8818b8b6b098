"""Tests for column expressions on edge-case inputs."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import parse_timestamp, to_epoch_seconds
from tests.support import get_physical_plan
from tillmark import Run, Sources
from tillmark.functions import clock
from tillmark.functions.ids import member_number
from tillmark.functions.payload import (
    has_readable_payload,
    payload_shapes,
    with_payload_fields,
)
from tillmark.plans.events import contact_adds
from tillmark.run import RUN_TIME_VARIABLE

# Fragments used to generate synthetic, mostly malformed JSON.
_JSON_FRAGMENTS = [
    '{"a":"x"}',
    '{"a":',
    '"a":',
    '"b":',
    '"x\\n"',
    "null",
    *"\"'{}[],1 \t\\",
]


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_member_number_accepts_only_ascii_digits(spark):
    valid_ids = {"7": 7, "007": 7, "0": 0, "9" * 18: int("9" * 18)}
    invalid_ids = dict.fromkeys(
        ["", " 7", "7 ", "7\n", "+7", "-7", "7.0", "7L", "٧", "0" * 18 + "7", None]
    )
    expected = valid_ids | invalid_ids
    assert evaluate(
        spark, "id string", [(text,) for text in expected], member_number("id")
    ) == list(expected.values())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_payload_is_readable_iff_strict_parser_returns_object(spark, rng):
    def get_expected_flags(text: str) -> tuple[bool, bool]:
        try:
            parsed = json.loads(text)
        except ValueError:
            return False, False
        return (
            isinstance(parsed, dict),
            isinstance(parsed, dict) and parsed.get("a") is not None,
        )

    snippets = [
        "".join(rng.choices(_JSON_FRAGMENTS, k=rng.randrange(5))) for _ in range(1500)
    ]
    texts = sorted(
        {
            text
            for snippet in snippets
            for text in (snippet, f"{{{snippet}}}", f'{{"a":{snippet}}}')
        }
    )
    payloads_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, attributes string"
    )
    parsed_df = with_payload_fields(
        payloads_df.withColumn("readable", has_readable_payload()), ["a"]
    )
    assert {
        row.text: (row.readable, row.a is not None) for row in parsed_df.collect()
    } == {t: get_expected_flags(t) for t in texts}


def test_rejects_payload_with_forged_sentinel(spark):
    # Synthetic payload that imitates the sentinel appended by the parser.
    forged_payload = '{"a":"x"},{"end_of_payload":"end_of_payload"}] junk'
    assert evaluate(
        spark, "attributes string", [(forged_payload,)], has_readable_payload()
    ) == [False]


def test_extracts_top_level_payload_fields_as_unescaped_strings(spark):
    text = '{"a": "\\u821e \\"x\\"", "b": 3, "c": "", "D": "other case", "e": null, "n": {"f": "deep"}}'
    parsed_df = with_payload_fields(
        spark.createDataFrame([(text,)], "attributes string"), list("abcdef")
    )
    assert tuple(parsed_df.first()) == ('舞 "x"', "3", "", None, None, None)


def test_payload_shapes_infer_types_and_keep_last_duplicate_key(spark):
    escaped_string = json.dumps('"\\' * 50_000)
    text = f'{{"a": 1, "A": "true", "b": [], "c": {{"x": 1, "x": 2}}, "": null, "a": "1", "t": false, "z": {escaped_string}}}'
    ((shape,),) = evaluate(spark, "attributes string", [(text,)], payload_shapes())
    expected_types = {
        "": "null",
        "A": "string",
        "a": "string",
        "b": "array",
        "c": "object",
        "t": "boolean",
        "z": "string",
    }
    assert sorted(map(tuple, shape)) == list(expected_types.items())


def test_payloads_are_parsed_once_and_cutoff_is_pushed_down(spark, data_root):
    run = Run(parse_timestamp("08-08 06:00"))
    contact_adds_df = contact_adds(
        Sources(spark, f"{data_root}/sf0.001").event_log, run, ["unionId", "code_name"]
    )
    plan = get_physical_plan(contact_adds_df.filter(col("unionId") != col("code_name")))
    assert plan.count("from_json") == 1
    assert f"LessThan(event_time,{to_epoch_seconds(parse_timestamp('08-08'))})" in plan


def test_epoch_conversion_is_unaffected_by_session_timezone_dst(spark):
    timestamps = [
        parse_timestamp("03-12 02:30"),
        parse_timestamp("11-05 01:30"),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    seconds = [(to_epoch_seconds(timestamp),) for timestamp in timestamps]
    timestamp_col = clock.from_epoch(col("seconds"))
    assert evaluate(
        spark, "seconds bigint", [*seconds, (2**63 - 1,)], timestamp_col
    ) == [*timestamps, None]
    micros = evaluate(
        spark, "seconds bigint", seconds, clock.to_epoch_micros(timestamp_col)
    )
    assert micros == [value * 10**6 for (value,) in seconds]


def test_is_timely_bounds_are_inclusive(spark):
    arrival_times = [
        "07-31 23:59:59.999999",
        "08-01 00:00",
        "08-04 00:00",
        "08-04 00:00:00.000001",
    ]
    rows = [
        *(
            (to_epoch_seconds(parse_timestamp("08-01")), parse_timestamp(arrival_time))
            for arrival_time in arrival_times
        ),
        (None, parse_timestamp("08-01")),
    ]
    results = evaluate(
        spark, "event_time bigint, received_at timestamp_ntz", rows, clock.is_timely()
    )
    assert results == [False, True, True, False, False]


def test_run_computes_day_start_in_configured_timezone():
    run = Run(datetime(2023, 8, 1, 20, tzinfo=UTC), "Asia/Shanghai")
    assert run.time == parse_timestamp("08-02 04:00")
    assert run.day_start_epoch == to_epoch_seconds(parse_timestamp("08-01 16:00"))
    with pytest.raises(LookupError):
        Run(zone="Nowhere/Land")


def test_run_time_defaults_to_now_unless_env_var_is_set(monkeypatch):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    assert abs(Run().time.replace(tzinfo=UTC) - datetime.now(UTC)).total_seconds() < 60
    monkeypatch.setenv(RUN_TIME_VARIABLE, "2023-02-28T20:00:00+00:00")
    assert Run(zone="+08:00").time == parse_timestamp("03-01 04:00")
    assert Run().month_start(2) == date(2022, 12, 1)
