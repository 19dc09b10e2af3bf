"""Tests for payload decoding. The malformed payloads are synthetic."""

import random

import pytest

from degreewatch.functions.payloads import (
    BAD_VALUE,
    EMPTY_PAYLOAD,
    NOT_AN_OBJECT,
    UNKNOWN_FIELD,
)
from degreewatch.operators.decoding import decode, decode_readings, rejects
from degreewatch.plans.feed.records import count_reject_reasons
from tests.builders import make_df, make_record, collect_sorted_rows
from tests.sequential import decode_with_python

CASES = {
    '{"temperature":25,"humidity":40}': (25, 40),
    '{"humidity": 40, "temperature": -3.7}': (-3, 40),
    '{"temperature":"23.9","humidity":"7"}': (23, 7),
    '{"temperature":25}{"humidity":9}': (25, 0),
    '{"temperature":25} "humidity":9': (25, 0),
    '{"humidity":1,"temperature":25,"humidity":2}': (25, 2),
    '{"temperature":1,"temperature":2}': (2, 0),
    '{"temperature":1,"temperature":null}': (0, 0),
    '{"temperature":"2147483647.9","temperature":2}': (2, 0),
    "{}": (0, 0),
    ' \t{\r\n"humidity" : 4e1 }\n': (0, 40),
    '{"temperature":-0.5}': (0, 0),
    '{"temperature":239E-1}': (23, 0),
    '{"temperature":0e999999999999}': (0, 0),
    '{"temperature":1e-999999999999}': (0, 0),
    '{"temperature":23.999999999999999999999999999999999999999}': (23, 0),
    '{"temperature":0.0239999999999999999999999e3}': (23, 0),
    '{"temperature":239999999999999.9999999999e-13}': (23, 0),
    '{"temperature":2147483647.99999999999,"humidity":-2147483648.9}': (
        2**31 - 1,
        -(2**31),
    ),
    r'{"te\u006Dperature":"\u00325"}': (25, 0),
    None: EMPTY_PAYLOAD,
    "": EMPTY_PAYLOAD,
    " \t\r\n": EMPTY_PAYLOAD,
    "\f": NOT_AN_OBJECT,
    "\ufeff{}": NOT_AN_OBJECT,
    "null": NOT_AN_OBJECT,
    "25": NOT_AN_OBJECT,
    '[{"temperature":25}]': NOT_AN_OBJECT,
    '{"temperature":25': NOT_AN_OBJECT,
    "{'temperature':25}": NOT_AN_OBJECT,
    '{"temperature":25,}': NOT_AN_OBJECT,
    '{"temperature":25 "humidity":1}': NOT_AN_OBJECT,
    '{"temperature":025}': NOT_AN_OBJECT,
    '{"temperature":05,"humidity":40}': NOT_AN_OBJECT,
    '{"temperature":25.}': NOT_AN_OBJECT,
    '{"temperature":NaN}': NOT_AN_OBJECT,
    '{"temperature":٢٥}': NOT_AN_OBJECT,
    '{"x":1,"temperature":}': NOT_AN_OBJECT,
    '{"x":"line\nbreak"}': NOT_AN_OBJECT,
    '{"Temperature":25}': UNKNOWN_FIELD,
    '{"temperature":true,"unit":null}': UNKNOWN_FIELD,
    '{"malformed":"x"}': UNKNOWN_FIELD,
    '{"a":{"b":[{"c":"}"}]}} tail': UNKNOWN_FIELD,
    '{"temperature":true}': BAD_VALUE,
    '{"temperature":{"x":1}}': BAD_VALUE,
    '{"temperature":"hot"}': BAD_VALUE,
    '{"temperature":""}': BAD_VALUE,
    '{"temperature":"null"}': BAD_VALUE,
    '{"temperature":" 25"}': BAD_VALUE,
    '{"temperature":"025"}': BAD_VALUE,
    r'{"temperature":"25\u000a"}': BAD_VALUE,
    '{"temperature":2147483648}': BAD_VALUE,
    '{"temperature":1,"humidity":1e400}': BAD_VALUE,
    '{"temperature":true,"temperature":2}': BAD_VALUE,
    '{"temperature":"hot","temperature":2}': BAD_VALUE,
    '{"temperature":"1-2","temperature":2}': BAD_VALUE,
    '{"temperature":"e","temperature":2}': BAD_VALUE,
    '{"temperature":3000000000,"temperature":2}': BAD_VALUE,
    '{"humidity":-3e9,"humidity":null}': BAD_VALUE,
    r'{"temperature":"1\u002c2"}': BAD_VALUE,
}


def decode_payloads(spark, payloads):
    records_df = make_df(
        spark,
        [make_record(offset, 0, payload) for offset, payload in enumerate(payloads)],
    )
    decoded = collect_sorted_rows(
        decode(records_df), "record_offset", "reason", "temperature", "humidity"
    )
    return [
        reason or (temperature, humidity)
        for _, reason, temperature, humidity in decoded
    ]


def test_decodes_known_payloads(spark):
    assert dict(zip(CASES, decode_payloads(spark, CASES))) == CASES


def test_fuzzed_payloads_match_reference_json_parser(spark):
    rng = random.Random(7)
    tokens = [
        *'{}[]",:.-+eE0019 \n\\',
        "",
        "null",
        '"humidity":',
        '"temperature":7,',
        r"\u0031",
    ]
    seeds = [payload for payload in CASES if payload]
    payloads = []
    for _ in range(30_000):
        text = rng.choice(seeds[:7] if rng.random() < 0.5 else seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 1) :]
            )
        payloads.append(text)

    comparisons = zip(
        payloads, decode_payloads(spark, payloads), map(decode_with_python, payloads)
    )
    assert [case for case in comparisons if case[1] != case[2]] == []


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ("{" + '"humidity":1,' * 50_000 + '"temperature":9}', (9, 1)),
        ('{"temperature":9' + " " * 500_000 + "}", (9, 0)),
        ('{"temperature":9' + " " * 500_000, NOT_AN_OBJECT),
        ('{"temperature":"9.' + "9" * 200_000 + '"}', (9, 0)),
        ('{"temperature":' + "9" * 200_000 + "}", BAD_VALUE),
        ('{"temperature":9,"dump":"' + "ab" * 500_000 + '"}', UNKNOWN_FIELD),
        ('{"' + "n" * 50_001 + '":1}', UNKNOWN_FIELD),
        ('{"temperature":' + "[" * 20_000 + "]" * 20_000 + "}", BAD_VALUE),
        ('{"temperature":' + "[" * 1001 + "]" * 1000 + "}}", NOT_AN_OBJECT),
    ],
    ids=[
        *(
            "many fields",
            "padding",
            "cut-off padding",
            "long fraction",
            "long number",
            "long text",
        ),
        *("long name", "deep array", "deep array closed wrongly"),
    ],
)
def test_long_payloads_are_fully_parsed(spark, payload, expected):
    assert decode_payloads(spark, [payload]) == [expected]


def test_explicit_zero_temperature_is_not_treated_as_missing(spark):
    payloads = ['{"temperature":0}', '{"temperature":0e0}']
    payloads += ['{"temperature":null}', '{"humidity":1}']
    records_df = make_df(
        spark,
        [make_record(offset, 0, payload) for offset, payload in enumerate(payloads)],
    )
    blank_flags = collect_sorted_rows(
        decode_readings(records_df), "record_offset", "is_blank"
    )
    assert blank_flags == [(0, False), (1, False), (2, True), (3, True)]


def test_null_key_records_are_validated_but_excluded_from_readings(spark):
    null_key_records = [
        make_record(0, 0, 30, key=None),
        make_record(1, 0, "?", key=None),
    ]
    records_df = make_df(spark, [*null_key_records, make_record(2, 0, 5, key="")])
    assert collect_sorted_rows(
        decode_readings(records_df), "record_key", "temperature"
    ) == [("", 5)]
    assert collect_sorted_rows(
        rejects(decode(records_df)), "record_offset", "payload"
    ) == [(1, "?")]


def test_rejects_are_counted_by_first_invalid_field(spark):
    errors_by_payload = {
        " ": (EMPTY_PAYLOAD, None),
        '{"x":1': (NOT_AN_OBJECT, None),
        '{"temperature":"err","code":1}': ("non-numeric string", "temperature"),
        '{"temperature":null,"humidity":"3e9","humidity":1}': (
            "out of range",
            "humidity",
        ),
        '{"temperature":[{"x":1}]}': ("array", "temperature"),
        '{"humidity":{"x":true}}': ("object", "humidity"),
        r'{"humidity":false}': ("boolean", "humidity"),
        r'{"humidity":"1","a\"\n":null,"b":1}': (UNKNOWN_FIELD, 'a"\n'),
        '{"":1}': (UNKNOWN_FIELD, ""),
        '{"' + "n" * 60_000 + '":1}': (UNKNOWN_FIELD, "n" * 60_000),
    }
    ts_key_pairs = [(5, "a"), (5, "a"), (7, "A"), (9, None)]
    records = [
        make_record(0, ts, payload, key)
        for payload in [*errors_by_payload, "{}"]
        for ts, key in ts_key_pairs
    ]
    reject_counts = collect_sorted_rows(
        count_reject_reasons(rejects(decode(make_df(spark, records))))
    )
    assert set(reject_counts) == {
        (*error, 4, 2, 5, 9) for error in errors_by_payload.values()
    }
