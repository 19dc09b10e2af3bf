"""Sequential reference implementation of the monitor, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict, namedtuple
from decimal import Decimal

from degreewatch.functions.payloads import (
    BAD_VALUE,
    EMPTY_PAYLOAD,
    NOT_AN_OBJECT,
    UNKNOWN_FIELD,
)
from tests.builders import EPOCH

Revision = namedtuple(
    "Revision",
    "partition_id record_key window_start reading_count record_offset temperature_sum",
)


def decode_with_python(payload):
    """Return (temperature, humidity) or a reject reason, using stdlib JSON and exact decimals."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_decimal(number):
        mantissa, _, exponent = number.lower().partition("e")
        return Decimal(f"{mantissa}e{max(-(10**9), min(int(exponent or 0), 10**9))}")

    text = payload.lstrip(" \t\r\n")
    if not text:
        return EMPTY_PAYLOAD
    parser = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str,
        parse_float=str,
        parse_constant=reject_constant,
    )
    try:
        members, _ = parser.raw_decode(text)
    except ValueError:
        return NOT_AN_OBJECT
    if not isinstance(members, tuple):
        return NOT_AN_OBJECT
    if dict(members).keys() - {"temperature", "humidity"}:
        return UNKNOWN_FIELD
    number_pattern = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", re.ASCII)
    if not all(
        value is None or number_pattern.fullmatch(str(value)) for _, value in members
    ):
        return BAD_VALUE
    if not all(
        -(2**31) - 1 < parse_decimal(value or "0") < 2**31 for _, value in members
    ):
        return BAD_VALUE
    return tuple(
        int(parse_decimal(dict(members).get(name) or "0"))
        for name in ("temperature", "humidity")
    )


def compute_reference_revisions(records, rules):
    """Return a sorted list of all revisions of every window."""
    stream_times = {}
    totals = defaultdict(lambda: (0, 0))
    revisions = []
    for key, payload, ts, partition, offset in sorted(
        records, key=lambda record: record.record_offset
    ):
        decoded = decode_with_python(payload or "")
        if key is None or isinstance(decoded, str):
            continue
        seconds = (ts - EPOCH).total_seconds()
        stream_times[partition] = max(seconds, stream_times.get(partition, seconds))
        start = seconds // rules.window_seconds * rules.window_seconds
        if start + rules.window_seconds + rules.grace_seconds > stream_times[partition]:
            total, count = totals[partition, key, start]
            total, count = totals[partition, key, start] = total + decoded[0], count + 1
            revisions.append(Revision(partition, key, start, count, offset, total))
    return sorted(revisions)


def compute_reference_totals(records, rules):
    """Return sorted (key, window start, sum, count) tuples, aggregated across partitions."""
    latest_revisions = {
        revision[:3]: revision
        for revision in compute_reference_revisions(records, rules)
    }
    totals = defaultdict(lambda: [0, 0])
    for (_, *window), revision in latest_revisions.items():
        totals[tuple(window)][0] += revision.temperature_sum
        totals[tuple(window)][1] += revision.reading_count
    return sorted((*window, *sum_and_count) for window, sum_and_count in totals.items())
