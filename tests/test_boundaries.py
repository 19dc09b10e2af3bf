"""Boundary tests for batch reports and streaming queries, using small hand-computed cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, log
from typing import NamedTuple

import pytest

from degreewatch.catalog import QUERIES
from degreewatch.functions.times import DAY, HOUR
from tests.builders import at, write_data_dir, make_record, collect_sorted_rows


class Case(NamedTuple):
    """Input tables, the columns to compare (all if empty), and the expected rows."""

    tables: dict[str, list]
    columns: str
    expected: list[tuple]


def make_feed_tables(*readings):
    """Build sensor records in offset order from (time, temperature[, key[, partition]]) tuples."""
    return {
        "sensor_records": [
            make_record(offset, *reading) for offset, reading in enumerate(readings)
        ]
    }


def history(*readings):
    """Build reading history from (key, time, temperature) tuples, duplicating the first row."""
    rows = [
        (n, key, at(ts), degrees, None) for n, (key, ts, degrees) in enumerate(readings)
    ]
    return {"reading_history": rows + rows[:1]}


def make_site_tables(*keys):
    return {"sensors": [(key, 1, "office", "m", "1.0") for key in keys]}


def expected_kinetic_mean(*temperatures):
    rate = sum(exp(-10_000 / (celsius + 273.15)) for celsius in temperatures) / len(
        temperatures
    )
    return pytest.approx(-10_000 / log(rate) - 273.15)


def clocks():
    """Yield 20 minutes of readings from nine sensors in one partition; four have timing faults."""
    for now in range(0, 1200, 10):
        clock_skews = {"a": 0, "slow": -200, "b": 0, "c": 0, "fast": 90, "d": 0, "e": 0}
        yield from ((now + skew, 20, key) for key, skew in clock_skews.items())
        yield now + HOUR * (now == 900), 20, "leap"
        delivered_timestamps = (
            range(300, 610, 10) if now == 600 else [] if 300 <= now < 600 else [now]
        )
        yield from ((ts, 20, "offline") for ts in delivered_timestamps)


CASES = {
    "sensor_silences_stream": Case(
        make_feed_tables(
            (0, 1),
            (300, "?"),
            (600.000001, 1),
            (901, 1, "b"),
            (601, 1, "c"),
            (9999, 1, None),
        ),
        "",
        [("a", 300, 600.000001), ("a", 600.000001, None)],
    ),
    "moving_average_stream": Case(
        make_feed_tables((59, 30), (240, 17)),
        "window_start reading_count is_alert",
        [(start, 1 + (start == 0), start < 0) for start in range(-240, 300, 60)],
    ),
    "site_average_stream": Case(
        make_feed_tables((0, 30), (59, 30), (1, 11, "b"), (60, 24, "b"), (0, 24, "x"))
        | make_site_tables("a", "b"),
        "",
        [
            (None, 0, 1, 1, 24.0, True),
            (1, 0, 3, 2, 23.0, False),
            (1, 60, 1, 1, 24.0, True),
        ],
    ),
    "latest_reading_stream": Case(
        make_feed_tables((9, 1, "a", 1), (9, 2, "a", 1), (9, 3), (8, 4), (10, None)),
        "",
        [("a", 9, 2, 40)],
    ),
    "reject_rate_stream": Case(
        make_feed_tables(
            (0, 1),
            (1, " "),
            (2, "[]", None),
            (59.999999, '{"x":1}'),
            (60, '{"humidity":[]}'),
        ),
        "",
        [(0, 4, 1, 1, 1, 0, 0.75), (60, 1, 0, 0, 0, 1, 1.0)],
    ),
    "closed_windows_stream": Case(
        make_feed_tables(
            (0, 10), (60, 5), (120, 0, "b"), (1, 99), (179.999999, 0, "b")
        ),
        "",
        [(0, "a", 0, 60, 1, 10.0)],
    ),
    "alert_notifications_stream": Case(
        make_feed_tables((0, 23), (1, 24), (2, 25), (3, 24), (4, 23)),
        "record_offset action",
        [(2, "raise"), (4, "retract")],
    ),
    "deduplicated_average_stream": Case(
        make_feed_tables((0, 30), (0, 30), (0, 30, "a", 1), (0.000001, 30), (0, 12)),
        "",
        [("a", 0, 3, 24.0, True)],
    ),
    "temperature_spikes": Case(
        make_feed_tables(*enumerate([99, 0, 10, 0, 0, 11, 0, -11, 0])),
        "ts temperature",
        [(5, 11), (7, -11)],
    ),
    "stuck_sensors": Case(
        make_feed_tables(
            *((ts, 5, "stuck") for ts in [*range(9), 600]),
            *((ts, 5, "brief") for ts in [*range(9), 599.999999]),
            *((ts, 5, "few") for ts in [*range(8), 600]),
        ),
        "",
        [("stuck", 0, 600, 5, 40, 10)],
    ),
    "sensor_clock_lag": Case(
        make_feed_tables(*clocks()),
        "record_key diagnosis",
        [(key, "punctual") for key in "abcde"]
        + [("fast", "fast clock"), ("leap", "clock leap")]
        + [("offline", "backlog"), ("slow", "slow clock")],
    ),
    "partition_ledger": Case(
        make_feed_tables((120, 1), (59, 1), (60, 1), (0, 1, None), (0, "?", None)),
        "",
        [(0, 5, 1, 1, 1, 2, 0, 0, 4)],
    ),
    "resent_records": Case(
        {
            "sensor_records": [make_record(0, 0, 1)] * 2
            + [make_record(n, 5, None) for n in (3, 2, 2)]
        },
        "",
        [(0, 2, "a", 5, 2)],
    ),
    "registry_reconciliation": Case(
        make_feed_tables((1, "?"), (2, 1, " B "), (3, 1, "b\t"))
        | make_site_tables("a", "b"),
        "record_key status likely_key",
        [(" B ", "unregistered", "b"), ("a", "reporting", None)]
        + [("b", "silent", None), ("b\t", "unregistered", None)],
    ),
    "reject_rates_by_firmware": Case(
        make_feed_tables((0, "?"), (0, ""), (0, 1), (0, 1), (0, 1, "x"))
        | make_site_tables("a"),
        "",
        [(None, None, 1, 0, 0.0, None), ("m", "1.0", 4, 2, 0.5, "empty payload")],
    ),
    "threshold_sweep": Case(
        make_feed_tables((0, 20), (60, 19), (120, 20)),
        "",
        [
            (18, 3, 1, 1),
            (19, 2, 1, 2),
            *((degrees, 0, 0, 0) for degrees in range(20, 31)),
        ],
    ),
    "grace_sweep": Case(
        make_feed_tables((0, 20), (120, 0, "b"), (1, 40)),
        "",
        [(grace, 1, 0, 0, 1) for grace in (0, 30, 60)]
        + [(grace, 0, 1, 0, 0) for grace in (120, 300, 900)],
    ),
    "alert_episodes": Case(
        make_feed_tables((0, 24), (60, 30), (120, 23), (180, 24), (300, 25)),
        "",
        [("a", 0, 120, 2, 30.0), ("a", 180, 240, 1, 24.0), ("a", 300, 360, 1, 25.0)],
    ),
    "site_heat_incidents": Case(
        make_feed_tables(
            (0, 24), (0, 24, "b"), (60, 26), (60, 24, "c"), (120, 40), (120, 23, "b")
        )
        | make_site_tables(*"abc"),
        "",
        [(1, 0, 120, 2, 3, 26.0)],
    ),
    "hottest_sensors": Case(
        make_feed_tables(*((0, 24 + (key == "k"), key) for key in "kjihgfedcba")),
        "place record_key",
        list(enumerate("kabcdefghi", start=1)),
    ),
    "per_sensor_threshold_alerts": Case(
        make_feed_tables((0, 6), (60, 6), (120, 23), (180, 24))
        | {
            "threshold_changes": [
                (1, "a", at(60), 9),
                (2, "a", at(60), 5),
                (3, "a", at(61), None),
            ]
        },
        "window_start threshold change_id",
        [(60, 5, 2), (180, 23, 3)],
    ),
    "alerts_hidden_by_missing_temperature": Case(
        make_feed_tables(
            (0, 47), (1, "{}"), (60, 48), (61, "{}"), (120, 47), (121, 0), (180, "{}")
        ),
        "",
        [("a", 0, 2, 1, 23.0, 47.0)],
    ),
    "split_windows": Case(
        make_feed_tables(
            (0, 23), (0, 24, "a", 1), (60, 24), (60, 25, "a", 1), (120, 1), (120, 50)
        ),
        "window_start avg_temperature alert_disputed",
        [(0, 23.0, True), (60, 24.0, False)],
    ),
    "merged_live_updates": Case(
        make_feed_tables(
            (0, 30),
            (29.999999, 20),
            (30, 10),
            (119, 0, "b"),
            (31, 60),
            (120, 0, "b"),
            (32, 99),
        ),
        "record_key flushed_at merged_revisions avg_temperature is_open",
        [("a", 30, 2, 25.0, True), ("a", 60, 1, 20.0, True), ("a", 120, 1, 30.0, False)]
        + [("b", 120, 1, 0.0, True), ("b", 150, 1, 0.0, True)],
    ),
    "hourly_gap_fill": Case(
        history(("a", 0, 0), ("a", 7 * HOUR, 7), ("a", 15 * HOUR, 15)),
        "hour_start temperature is_filled",
        [(hour * HOUR, pytest.approx(hour), 0 < hour < 7) for hour in [*range(8), 15]],
    ),
    "heat_exposure": Case(
        history(("a", 0, 25), ("a", 0, 1), ("a", 3 * HOUR, 23), ("a", 3.5 * HOUR, 99)),
        "",
        [("a", 2.5, 2.0, 4.0)],
    ),
    "daily_climate_summary": Case(
        history(("a", 0, 23), ("a", DAY - 0.000001, 24), ("a", DAY, None)),
        "reading_date reading_count median_temperature hot_readings covered_hours",
        [(date(1970, 1, 1), 2, 23.5, 1, 2), (date(1970, 1, 2), 1, None, 0, 0)],
    ),
    "temperature_percentiles_approx": Case(
        history(*(("a", 0, degrees) for degrees in range(1, 22)))
        | make_site_tables("a"),
        "placement reading_count p05 p50 p95",
        [("office", 21, 2, 11, 20)],
    ),
    "mean_kinetic_temperature": Case(
        history(
            *(
                ("a", hour * HOUR, degrees)
                for hour, degrees in enumerate([20, 20, 20, 20, 82, 85])
            ),
            *(("oven", 0, 90), ("broken", 0, -127), ("mute", 0, None)),
        ),
        "record_key covered_hours error_code_count kinetic_temperature",
        [("a", 5, 1, expected_kinetic_mean(20, 20, 20, 20, 82)), ("broken", 0, 1, None)]
        + [("mute", 0, 0, None), ("oven", 1, 0, expected_kinetic_mean(90))],
    ),
    "hour_of_day_anomalies": Case(
        history(
            *(
                ("a", day * DAY, degrees)
                for day, degrees in enumerate([10, 10, 10, 15, 4])
            ),
            *(
                ("few", day * DAY, degrees)
                for day, degrees in enumerate([10, 10, 10, 99])
            ),
        ),
        "temperature deviation",
        [(4, -6.0)],
    ),
    "sensor_drift": Case(
        history(
            *((key, ts, 10) for key in "abcd" for ts in range(6)),
            *(
                (key, DAY + ts, 10 + 3 * (key == "c"))
                for key in "abc"
                for ts in range(6)
            ),
            *(("d", DAY + ts, 50) for ts in range(5)),
        )
        | make_site_tables(*"abcd"),
        "record_key drift",
        [("a", 0.0), ("b", 0.0), ("c", 3.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases concurrently, since query planning dominates their runtime."""

    def run_case(name, data_dir):
        result_df = QUERIES[name](
            spark.newSession(), write_data_dir(data_dir, **CASES[name].tables)
        )
        return collect_sorted_rows(result_df, *CASES[name].columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_boundary_case_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
