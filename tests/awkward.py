"""Synthetic edge-case tables for the tests, with deliberately corrupted payloads and bytes."""

import math
import random

from tests.builders import Record, at, write_data_dir

KEYS = [
    "hub",
    "hub",
    "hub",
    "a",
    "A",
    "a ",
    "",
    "fühler",
    "温度計",
    "\U0001f321",
    "\uffee",
    None,
]
TEMPERATURES = [22, 23, 23, 24, 24, 25, 30, 10, -3, -4, 85, -127]
EXTREMES = [2**31 - 1, 2**31 - 1, -(2**31), 10_000_000]
VALID_PAYLOADS = [
    *['{"temperature":%d,"humidity":40}'] * 6,
    '{"humidity": 7, "temperature": %d.9}',
    '{"temperature":"%d","humidity":"100"} tail',
    '\n{ "temperature" : 1 , "temperature" : %de0 }',
]
BLANK_PAYLOADS = ["{}", '{"temperature":null,"humidity":3}']
INVALID_PAYLOADS = [
    None,
    "",
    " \t",
    "[1]",
    '{"temperature":',
    '{"x":1}',
    '{"temperature":true}',
]
SAVED_TOTALS = [
    (47, 2),
    (-7, 2),
    (96, 4),
    (0, 0),
    (5, 0),
    (None, 1),
    (3, None),
    (2**31 - 1, 1),
]

# Per partition: starting offset, typical offset step and start time in seconds (before the epoch).
PARTITIONS = {
    0: (2**40, 50, -400),
    1: (-30, 1, -400),
    -7: (0, 1, -700),
    9: (5, 2, -380),
}


def generate_edge_case_records(seed=1):
    """Return shuffled records from several partitions, some out of order, duplicated or invalid."""
    rng = random.Random(seed)
    records = []
    for partition, (offset, step, base_time) in PARTITIONS.items():
        for index in range(260):
            offset += rng.randint(1, 2 * step)
            base_time += rng.choice([0, 5, 5, 10, 15]) + (420 if index == 150 else 0)
            clock_skew = rng.choice(
                [0] * 40 + [-0.000001, -30, -60, -90, -125, -400, -1000, 0.5]
            )
            clock_skew += 200 if index == 70 + partition else 0
            payload = _random_payload(rng, may_fail=partition != 9 and index > 30)
            records.append(
                Record(
                    rng.choice(KEYS),
                    payload,
                    at(base_time + clock_skew),
                    partition,
                    offset,
                )
            )
            if rng.random() < 0.1:
                offset += 1
                duplicate = rng.choice(records[-12:] if index > 12 else records[:3])
                records.append(
                    duplicate._replace(partition_id=partition, record_offset=offset)
                )
    stuck_payload = '{"temperature":%d,"humidity":5}'
    records += [
        Record("stuck", stuck_payload % (n // 25), at(2400 + 50 * n), 3, n)
        for n in range(60)
    ]
    records += [Record("gone", "{}", at(300 * n + (n > 2)), 4, n) for n in range(5)]
    records += [Record("a", "oops", at(0), 5, 0), Record(None, "{}", at(9000), 6, 0)]
    records += (
        rng.sample(records, 60)
        + [Record("hub", stuck_payload % 31, at(-390), 9, 4)] * 40
    )
    rng.shuffle(records)
    return records


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    records = generate_edge_case_records(seed)
    keys = [key for key in dict.fromkeys(KEYS) if key is not None]
    probe_keys = [f"probe-{index}" for index in range(14)]
    categories = [None, "x", "X"]
    sensors = [
        (
            key,
            site,
            rng.choice([None, "office", "freezer"]),
            rng.choice(categories),
            rng.choice(categories),
        )
        for key, site in [
            *zip(
                ["hub", "a", "", "温度計", "FÜHLER ", " a", "\uffee"],
                [1, 1, 1, 2, 2, None, None],
            ),
            *(
                (probe_key, 2 if index < 11 else 3)
                for index, probe_key in enumerate(probe_keys)
            ),
        ]
    ]
    records_to_fix = rng.choices(records[:150], k=120) + [
        Record(None, None, None, 99, 0)
    ]
    saved_totals = [
        (
            save_id,
            rng.choice(keys),
            at(60 * rng.randint(-14, -4)),
            *rng.choice(SAVED_TOTALS),
        )
        for save_id in range(150)
    ]
    return write_data_dir(
        data_dir,
        sensor_records=records,
        wire_records=[row for record in records for row in _to_wire_records(record)],
        payload_fixes=[
            (n, *record[3:], _random_payload(rng, True))
            for n, record in enumerate(records_to_fix)
        ],
        saved_totals=saved_totals + saved_totals[::9],
        reading_history=_generate_history(rng, keys + probe_keys),
        sensors=sensors,
        threshold_changes=[
            (
                n,
                rng.choice(keys[:5]),
                at(90 * rng.randint(-6, 12)),
                rng.choice([None, -5, 22, 40]),
            )
            for n in range(50)
        ],
    )


def _random_payload(rng, may_fail):
    draw = rng.random()
    if draw < 0.1 and may_fail:
        return rng.choice(INVALID_PAYLOADS)
    if draw < 0.15:
        return rng.choice(BLANK_PAYLOADS)
    return rng.choice(VALID_PAYLOADS) % rng.choice(
        EXTREMES if draw > 0.96 else TEMPERATURES
    )


def _to_wire_records(record):
    """Yield the record as Latin-1 (invalid UTF-8), and sometimes a row in a similarly named topic."""
    key, payload = (text and text.encode("latin-1", "replace") for text in record[:2])
    position = (record.partition_id, record.record_offset)
    yield (
        "temperatures",
        *position,
        key,
        payload and payload + b"\xed\xa0\x80\xf0\x9f",
        record.ts,
    )
    if record.record_offset % 5 == 0:
        yield ("Temperatures", *position, b"hub", b'{"temperature":99}', at(99_999))


def _generate_history(rng, keys):
    """Generate six days around the epoch. Phase-shifted daily cycles form chains of correlated sensors."""
    readings = [("flat", at(3600 * hour), 4, None) for hour in range(30)]
    readings += [
        ("lone", at(0), 2**31 - 1, 1),
        ("blank", at(0), None, None),
        (None, at(0), 1, 1),
    ]
    readings += [("wild", at(n), 0 if n > 9 else 4**n, 0) for n in range(200)]
    for index, key in enumerate(keys):
        outage_start = rng.randint(-60, 50)
        for hour in range(-72, 72):
            baseline = 22 + 6 * math.sin(
                hour * math.pi / 12 + 0.35 * index + index // 5
            )
            in_outage = outage_start <= hour < outage_start + index % 9
            counts = [0, 1, 1, 1, 2, 6 if key == "hub" else 1]
            for _ in range(0 if in_outage else rng.choice(counts)):
                fault_value = rng.choice([None, 85, -127] if index < 6 else [None])
                temperature = (
                    fault_value if rng.random() < 0.03 else int(baseline + rng.random())
                )
                ts = at(3600 * hour + rng.choice([0, 0, 1800, 3599.999999]))
                readings.append((key, ts, temperature, rng.choice([None, 40, 41])))
    rows = [(reading_id, *reading) for reading_id, reading in enumerate(readings)]
    return rows + rng.sample(rows, 80)
