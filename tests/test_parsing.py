"""Tests for parsing timestamps, raw lines and response bodies. All malformed inputs are synthetic."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_rows, at, rows_of
from tickflow.functions.days import (
    UNDATED,
    Day,
    collect_distinct_days,
    in_days,
    partition_path,
    with_date_parts,
)
from tickflow.functions.times import parse_iso_timestamp, period_start, utc_date
from tickflow.operators.curation import parse_lines
from tickflow.operators.providers import profile_payload_fields
from tickflow.operators.validation import validate_by_source, validate_responses
from tickflow.schemas import QUOTE_SOURCE

RESPONSE_SCHEMA = (
    "request_id BIGINT, source_id BIGINT, status INT, body STRING, fetched_at TIMESTAMP"
)

RESPONSE_BODY_CASES = {
    '{"symbol":"A","price":2.5}': ("A", 2.5, None),
    '{"symbol":"A","price":"\\t-2.5E1\\u00a0"}': ("A", -25.0, None),
    '{"price":".5"}': (None, 0.5, None),
    '{"symbol":null,"price":"+5."}': (None, 5.0, None),
    '{"symbol":7,"price":"-nAn"}': ("7", NAN, None),
    '{"symbol":[true],"price":"-INFINITY"}': ("[true]", -INF, None),
    '{"symbol":"A","price":NaN}': ("A", NAN, None),
    '{"symbol":"A","symbol":"B","price":"x","price":1,"more":{"a":1,"a":2}}': (
        "B",
        1.0,
        None,
    ),
    '{"price":1,"price":null}': (None, None, "bad_price"),
    '{"Price":1}': (None, None, "bad_price"),
    '{"price":true}': (None, None, "bad_price"),
    '{"price":"1.5d"}': (None, None, "bad_price"),
    '{"price":"1_000"}': (None, None, "bad_price"),
    '{"price":"0x1p3"}': (None, None, "bad_price"),
    '{"data":{"price":1}}': (None, None, "bad_price"),
    "\n{ }\n": (None, None, "empty"),
    '[{"price":1}]': (None, None, "not_object"),
    "{'price':1}": (None, None, "not_object"),
    '{"price":1,}': (None, None, "not_object"),
    '{"price":1}]}': (None, None, "not_object"),
    '{"price":1},{"price":2}': (None, None, "not_object"),
    '{"symbol":"A","price":1}],"x":[1': (None, None, "not_object"),
    '{"symbol":"A","price":1}],"closed":true}<html>': (None, None, "not_object"),
    '{"symbol":1.50,"price":1}': ("1.50", 1.0, None),
    '{"symbol":{"b":1.0,"a":[2e0,"3"]},"price":1}': (
        '{"b":1.0,"a":[2e0,"3"]}',
        1.0,
        None,
    ),
    "{} {}": (None, None, "not_object"),
    '"{}"': (None, None, "not_object"),
    None: (None, None, "not_object"),
}


def test_parses_iso_timestamps_as_utc_and_invalid_input_as_null(frame):
    expected = {
        "2025-01-02T03:04:05.678901+00:00": at(2, 3, 4, 5.678901),
        "2025-01-02 03:04:05": at(2, 3, 4, 5),
        "2025-01-02T03:04:05.1234569Z": at(2, 3, 4, 5.123456),
        "2025-01-02T03:04:05,5+0130": at(2, 1, 34, 5.5),
        "2025-01-01T23:30-02": at(2, 1, 30),
        "2025-01-02": at(2),
        "2024-10-06T02:15:00": datetime(2024, 10, 6, 2, 15, tzinfo=UTC),
        **dict.fromkeys([None, "", "2025", "2025-1-2", "03:04:05"]),
        **dict.fromkeys(["2025-02-30", "2025-01-02T25:00:00", "2025-01-02\n"]),
    }
    df = frame([(text,) for text in expected], "text STRING")
    assert_rows(df.select("text", parse_iso_timestamp(F.col("text"))), expected.items())


def test_dates_and_periods_floor_pre_epoch_timestamps(frame):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    df = frame([(pre_epoch,), (at(2),), (None,)], "t TIMESTAMP")
    assert_rows(
        df.select(utc_date("t"), period_start("t", 300)),
        [
            (date(1969, 12, 31), datetime(1969, 12, 31, 23, 55, tzinfo=UTC)),
            (date(2025, 1, 2), at(2)),
            (None, None),
        ],
    )


def test_day_partitions_are_consistent_between_python_and_spark(ticks):
    df = ticks(("A", 1.0, at(10)), ("A", 1.0, at(9)), ("A", 1.0, None))
    days = collect_distinct_days(df)
    assert days == [UNDATED, Day(2025, 1, 9), Day(2025, 1, 10)]
    assert [Day.from_path(day.path) for day in days] == days
    assert days[1].path == "year=2025/month=1/day=9/"
    filtered_df = with_date_parts(df).filter(in_days(days[:2]))
    assert_rows(filtered_df.select(partition_path()), [(day.path,) for day in days[:2]])


def test_parse_lines_requires_single_json_object_and_unquoted_price(frame):
    expected = {
        '{"symbol":"A","price":11,"extra":[1]}': ("A", 11.0, True),
        '{"symbol":{"a": 1},"price":-Infinity}': ('{"a":1}', -INF, True),
        '{"symbol":"A","price":"NaN"}': ("A", None, True),
        '{"price":"2","price":3}': (None, 3.0, True),
        '{"price":3,"price":"2"}': (None, None, True),
        '{"SYMBOL":"A","Price":3}': (None, None, True),
        '{"symbol":"A","price":4.0,"time': (None, None, False),
        '{"symbol":"A\\q","price":4.0}': (None, None, False),
        '{"price":1}{"price":2}': (None, None, False),
        '[{"price":1}]': (None, None, False),
        "": (None, None, False),
    }
    lines_df = frame([(line, line) for line in expected], "text STRING, line STRING")
    assert_rows(
        parse_lines(lines_df).select("text", "symbol", "price", "well_formed"),
        [(line, *fields) for line, fields in expected.items()],
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parse_lines_matches_stdlib_json_on_corrupted_lines(frame, rng):
    def generate_fuzzed_line():
        last_field = rng.choice(['"timestamp": "T"', '"more": [1, {"b": null}]'])
        characters = list(f'{{"symbol": "A", "price": 12.5, {last_field}}}')
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", *"{}[]\",:\\ 0.-e'"]
            )
        return "".join(characters)

    def parse_with_stdlib(line):
        try:
            value = json.loads(line)
        except ValueError:
            return line, None, False
        price = value.get("price") if isinstance(value, dict) else None
        return (
            line,
            float(price) if type(price) in (int, float) else None,
            isinstance(value, dict),
        )

    lines = [generate_fuzzed_line() for _ in range(2000)]
    parsed_df = parse_lines(
        frame([(line, line) for line in lines], "text STRING, line STRING")
    )
    assert_rows(
        parsed_df.select("text", "price", "well_formed"), map(parse_with_stdlib, lines)
    )


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def as_json_text(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{as_json_text(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_json_text, value)) + "]"
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)


def test_all_parsers_match_stdlib_json_on_trailing_fragments(frame):
    rng = random.Random(1)
    numbers = "1.0 1.50 12345678.5 -0.0 -0 0 0.0 -0e0 1E2 1e400 123456789012345678901234567890 NaN -Infinity".split()
    symbols = [*numbers, '"1.50"', '"[A"', '"\\"7\\\\"', '"A"', "true", "null"]
    symbols += ['{"b": 1, "a": [2.50, NaN, "x 1"]}', "[]"]
    fragments = [
        *'[]{},:" 1',
        '],"x":[',
        '],"closed":true}',
        ']},"all":{"x":[',
        "]}}",
        '{"price":2}',
    ]
    payloads = [
        f'{{"symbol":{rng.choice(symbols)}, "price": {rng.choice(numbers)}'
        + rng.choice(
            [
                "",
                ', "timestamp": "T"',
                ', "symbol": 2.0',
                ', "more": {"symbol": 3.0, "price": -1}',
            ]
        )
        + "}"
        + "".join(rng.choices(fragments, k=rng.choice([0, 0, 1, 2, 3, 5])))
        for _ in range(5000)
    ]

    def parse_with_stdlib(text):
        try:
            tick = json.loads(
                text,
                parse_float=RawJsonNumber,
                parse_int=RawJsonNumber,
                parse_constant=RawJsonNumber,
            )
        except ValueError:
            return text, None, None, False
        symbol = (
            tick["symbol"]
            if isinstance(tick["symbol"], str | None)
            else as_json_text(tick["symbol"])
        )
        return text, symbol, repr(float(tick["price"])), True

    responses_df = frame(
        [(1, 1, 200, text, at()) for text in payloads], RESPONSE_SCHEMA
    )
    for parsed_df in (
        parse_lines(responses_df.withColumn("line", F.col("body"))),
        validate_responses(responses_df).withColumn("well_formed", F.isnull("reason")),
        validate_by_source(responses_df, frame([], QUOTE_SOURCE)).withColumn(
            "well_formed", F.isnull("reason")
        ),
    ):
        rows = rows_of(parsed_df.select("body", "symbol", "price", "well_formed"))
        actual = {
            (text, symbol, None if price is None else repr(price), valid)
            for text, symbol, price, valid in rows
        }
        assert actual == set(map(parse_with_stdlib, payloads))


def test_fast_path_validation_matches_full_json_parser(frame):
    rng = random.Random(2)
    numbers = "1.50 -0.0 -0 0 7 1e400 -1e-400 2E-3 0.1234567890123456789012 01 1. .5 +1 NaN".split()
    extras = [
        '"volume":12',
        '"halt": null',
        '"ok":true',
        '"note":"a,b:{"',
        '"price":3',
        '"symbol":"B"',
        '"n":[1]',
    ]
    extras += ['"\\u0070rice":4', '"n":tru', '"n":-']

    def generate_body():
        price = rng.choice(["{}", '"{}"', '"{}', '{}"', '" {}"']).format(
            rng.choice(numbers)
        )
        symbol = rng.choice(
            ['"A-B"', '""', '"1.50"', '"[Å"', '"\\""', '"a\tb"', "1.50"]
        )
        fields = [
            f'"symbol":{symbol}',
            f'"price": {price}',
            *rng.choices(extras, k=rng.randrange(3)),
        ]
        return (
            "{"
            + rng.choice([",", ", "]).join(fields)
            + rng.choice(["}", "}", "}", "}\n", ",}", "}}", ""])
        )

    def validate_bodies(bodies):
        responses_df = frame(
            [(index, 1, 200, text, at()) for index, text in enumerate(bodies)],
            RESPONSE_SCHEMA,
        )
        validated_df = validate_responses(responses_df).select(
            "request_id", "symbol", "price", "reason"
        )
        return sorted(map(repr, rows_of(validated_df)))

    bodies = [generate_body() for _ in range(5000)] + [
        '{"symbol":"A","price":1' + ',"more":1' * 50_000 + "}"
    ]
    # Leading whitespace is insignificant in JSON, but bypasses the fast path and forces a full parse.
    assert validate_bodies(bodies) == validate_bodies(f" {text}" for text in bodies)


@pytest.mark.parametrize("by_source", [False, True])
def test_bodies_are_accepted_or_rejected_with_a_reason(frame, by_source):
    responses_df = frame(
        [(1, 1, 200, body, at()) for body in RESPONSE_BODY_CASES], RESPONSE_SCHEMA
    )
    validated_df = (
        validate_by_source(responses_df, frame([], QUOTE_SOURCE))
        if by_source
        else validate_responses(responses_df)
    )
    assert_rows(
        validated_df.select("body", "symbol", "price", "reason"),
        [(body, *rest) for body, rest in RESPONSE_BODY_CASES.items()],
    )


def test_error_or_null_status_is_rejected_despite_valid_body(frame):
    responses_df = frame(
        [(1, 1, status, '{"price":1}', at()) for status in (None, 399, 400)],
        RESPONSE_SCHEMA,
    )
    expected = [(None, "http_error"), (399, None), (400, "http_error")]
    assert_rows(validate_responses(responses_df).select("status", "reason"), expected)


def test_provider_field_paths_support_nesting_and_special_characters_without_fallback(
    frame,
):
    sources_df = frame(
        [(1, "one", "https://one.example", "a b.it's", "a b.[0].$p?")], QUOTE_SOURCE
    )
    bodies = [
        '{"a b":{"it\'s":"A","[0]":{"$p?":"2"}}}',
        '{"symbol":"A","price":2}',
        '{"a b":[{"$p?":2}]}',
    ]
    responses_df = frame(
        [(index, 1, 200, body, at()) for index, body in enumerate(bodies)],
        RESPONSE_SCHEMA,
    )
    assert_rows(
        validate_by_source(responses_df, sources_df).select(
            "request_id", "symbol", "price", "reason"
        ),
        [
            (0, "A", 2.0, None),
            (1, None, None, "bad_price"),
            (2, None, None, "bad_price"),
        ],
    )


def test_profiling_uses_type_of_last_value_for_duplicate_json_keys(frame):
    response = (1, 1, 200, '{"\\u0061":1,"a":"1","A":null,"":[],"o":{"x":false}}', at())
    assert_rows(
        profile_payload_fields(frame([response, response], RESPONSE_SCHEMA)).select(
            "field_name", "json_type", "response_count"
        ),
        [("a", "string", 1), ("A", "null", 1), ("", "array", 1), ("o", "object", 1)],
    )
