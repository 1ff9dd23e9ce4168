"""Tests for column functions, using Python reference implementations where possible. Malformed input is synthetic."""

import json
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, map_entries, struct, transform, when

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from vitrine.errors import InvalidStateError
from vitrine.functions import formats, utc
from vitrine.functions.csv_lines import parse_csv_line
from vitrine.functions.json_objects import (
    json_text,
    json_type,
    object_fields,
    parse_tagged,
    object_fields_without_limits,
    strip_tag,
)
from vitrine.functions.states import require_state_code, state_code


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(col("text")))))


def reference_csv_fields(line):
    fields = []
    while True:
        if line.startswith('"'):
            field, closing_quote, line = line[1:].partition('"')
            if not closing_quote or line[:1] not in ("", ","):
                return None
            comma, line = line[:1], line[1:]
        else:
            field, comma, line = line.partition(",")
            if '"' in field:
                return None
        fields.append(field)
        if not comma:
            return tuple(fields)


def test_csv_parser_matches_reference_on_short_and_very_long_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n', repeat=length)
    ]
    lines += ['"x",' * 50_000, '"' + "é," * 200_000]
    assert apply_to_texts(spark, parse_csv_line, lines) == {
        line: reference_csv_fields(line) for line in lines
    }


JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    tuple: "object",
    int: "integer",
    float: "number",
}


def reference_json_fields(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_constant=reject_constant, object_pairs_hook=tuple
        )
    except ValueError:
        return None
    if not isinstance(value, tuple):
        return None
    return tuple(
        (name, JSON_TYPES.get(type(item)), item if isinstance(item, str) else None)
        for name, item in value
    )


@pytest.mark.parametrize(
    "entries",
    [
        lambda text: map_entries(object_fields(parse_tagged(text))),
        object_fields_without_limits,
    ],
)
def test_json_fields_match_reference_on_valid_truncated_and_malformed_objects(
    spark, entries
):
    valid_json = r'{"s":"7","":7,"f":7.0,"e":1e2,"q\"":"a\\","u":"é\n","t":"true","b":true,"n":null,"l":["]"],"o":{"a":{}}}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    ]
    texts += [
        valid_json + suffix
        for suffix in (" ", "x", "]", ",", ",{}", ',{"end":0}]', '"')
    ]
    texts += [
        "[]",
        f"[{valid_json}]",
        "null",
        "7",
        '"s"',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1e999}',
        '{"a":' + "9" * 50 + "}",
    ]
    texts += [
        " {}",
        '{"a"\n: [{"b" :"}"},[]], "c":":"}',
        '{"a":["b":1]}',
        '{"a":"b":1}',
        '{"a":[}]}',
        '{"a":["\\x"]}',
    ]

    def extract_fields(text):
        def describe_entry(entry):
            value_type = json_type(entry.value)
            return struct(
                strip_tag(entry.key),
                value_type,
                when(value_type == "string", json_text(entry.value)),
            )

        return transform(entries(text), describe_entry)

    assert apply_to_texts(spark, extract_fields, texts) == {
        text: reference_json_fields(text) for text in texts
    }


@pytest.mark.parametrize(
    ("accepts", "good", "bad"),
    [
        (
            lambda text: formats.parse_strict_timestamp(text).isNotNull(),
            ["2024-02-29 23:59:59", "2026-03-08 02:30:00"],
            [
                "2025-02-29 00:00:00",
                *(
                    f"2026-01-01{suffix}"
                    for suffix in ("T00:00:00", " 00:00:60", " 00:00:00\n", "")
                ),
            ],
        ),
        (
            formats.is_date,
            ["2024-02-29"],
            ["2026-02-30", "2026-1-1", " 2026-01-01", "0000-01-01", "٢٠٢٦-01-01", ""],
        ),
        (
            formats.is_date_time,
            ["2026-01-01T00:00:00Z", "2026-01-01t00:00:00.123456789+23:59"],
            [
                "2026-01-01T00:00:00",
                "2026-13-01T00:00:00Z",
                "2026-01-01T24:00:00Z",
                "2026-01-01",
                "now",
            ],
        ),
        (
            lambda text: formats.parse_time_to_seconds(text).isNotNull(),
            ["00:00", "23:59"],
            ["24:00", "6:00", "06:00:00", "6h"],
        ),
        (
            lambda text: formats.try_to_java_pattern(text).isNotNull(),
            ["^a$", ""],
            ["(", "[a"],
        ),
    ],
)
def test_strict_formats(spark, accepts, good, bad):
    assert apply_to_texts(spark, accepts, good + bad) == dict.fromkeys(
        good, True
    ) | dict.fromkeys(bad, False)


def test_to_java_pattern_rewrites_only_anchors(spark):
    expected = {
        "^a$": r"^a\z",
        "(a$|b$)": r"(a\z|b\z)",
        r"\$[$\]$]$": r"\$[$\]$]\z",
        r"\\$": r"\\\z",
        "a": "a",
    }
    assert apply_to_texts(spark, formats.to_java_pattern, expected) == expected


def test_scalar_and_column_state_validation_agree(spark):
    valid = {"SP": "SP", " sp ": "SP", "\trJ\n": "RJ", "\xa0to\u3000": "TO"}
    invalid = [
        "",
        " ",
        "ZZ",
        "XXX",
        "S P",
        "SP,RJ",
        "\u200bSP",
        "SP' OR '1'='1",
        " " * 100_000 + "x",
    ]
    assert apply_to_texts(
        spark, state_code, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
    assert {raw_state: require_state_code(raw_state) for raw_state in valid} == valid
    for raw_state in invalid:
        with pytest.raises(InvalidStateError) as exc_info:
            require_state_code(raw_state)
        assert exc_info.value.value == raw_state


def test_calendar_functions_use_utc(spark):
    timestamps = [
        datetime(2026, 6, 15),
        datetime(2026, 3, 8, 2, 30),
        datetime(1970, 1, 1) - timedelta(microseconds=1),
    ]
    result_df = make_df(spark, [(ts,) for ts in timestamps], "at timestamp").select(
        utc.utc_date("at"),
        utc.utc_floor("at", utc.SECONDS_PER_HOUR),
        utc.format_utc_timestamp("at"),
    )
    assert_rows(
        result_df,
        [
            (ts.date(), ts.replace(minute=0, second=0, microsecond=0), f"{ts:%F %T}")
            for ts in timestamps
        ],
    )
