"""Test windows, averages, alerts and their log lines against hand-computed results."""

import random

import pytest

from degreewatch import Rules
from degreewatch.operators.series import smooth_exponentially
from degreewatch.plans.alerts.blind_spots import sum_overflow_windows
from degreewatch.plans.alerts.hot_periods import high_temperature_alerts
from degreewatch.plans.averages.changelogs import average_changelog, transient_alerts
from degreewatch.plans.averages.final import finalize_saved_totals, window_averages
from tests.builders import at, write_data_dir, make_df, make_record, collect_sorted_rows

TEMPERATURES = {
    "at the threshold": [23],
    "above": [24],
    "half above": [23, 24],
    "negative": [-3, -4],
    "cooling": [30, 10],
    "huge": [2_000_000_000, 2_000_000_000],
    None: [30],
}


@pytest.fixture(scope="module")
def one_minute(tmp_path_factory):
    readings = [
        (key, value) for key, values in TEMPERATURES.items() for value in values
    ]
    records = [
        make_record(offset, 60, value, key)
        for offset, (key, value) in enumerate(readings)
    ]
    return write_data_dir(tmp_path_factory.mktemp("minute"), sensor_records=records)


def test_averages_are_truncated_toward_zero(spark, one_minute):
    averages_df = window_averages(spark, one_minute)
    assert collect_sorted_rows(
        averages_df, "record_key", "avg_temperature", "mean_temperature"
    ) == [
        ("above", 24.0, 24.0),
        ("at the threshold", 23.0, 23.0),
        ("cooling", 20.0, 20.0),
        ("half above", 23.0, 23.5),
        ("huge", 2e9, 2e9),
        ("negative", -3.0, -3.5),
    ]


def test_alerts_only_on_averages_above_threshold(spark, one_minute):
    warning = "--> !!! HIGH TEMPERATURE !!! -- Average temperature is"
    assert collect_sorted_rows(
        high_temperature_alerts(spark, one_minute), "trace", "message"
    ) == [
        ("[above@60000/120000] => 24.0", f"{warning} 24.0, higher than 23°"),
        ("[huge@60000/120000] => 2.0E9", f"{warning} 2.0E9, higher than 23°"),
    ]


@pytest.mark.parametrize(
    ("rules", "keys"),
    [
        (Rules(exact_mean=True), {"above", "half above", "huge"}),
        (
            Rules(threshold=-3),
            {"above", "at the threshold", "cooling", "half above", "huge"},
        ),
    ],
)
def test_alerts_respect_custom_rules(spark, one_minute, rules, keys):
    alerts_df = high_temperature_alerts(spark, one_minute, rules)
    assert {key for (key,) in collect_sorted_rows(alerts_df, "record_key")} == keys


def test_alert_is_transient_when_average_drops_below_threshold(spark, one_minute):
    cooling_df = average_changelog(spark, one_minute).where("record_key = 'cooling'")
    assert collect_sorted_rows(cooling_df, "reading_count", "line") == [
        (1, "===> AVERAGE TEMPERATURE = 30.0"),
        (2, "===> AVERAGE TEMPERATURE = 20.0"),
    ]
    assert collect_sorted_rows(transient_alerts(spark, one_minute)) == [
        (0, "cooling", 60, 6, 1, 30.0, 20.0)
    ]


def test_detects_int32_sum_overflow(spark, one_minute):
    overflow_rows = collect_sorted_rows(
        sum_overflow_windows(spark, one_minute), "wrapped_avg", "alert_differs"
    )
    assert overflow_rows == [(-147483648.0, True)]


def test_window_start_is_inclusive_and_end_is_exclusive(spark, tmp_path):
    records = [
        make_record(n, ts, 1) for n, ts in enumerate([-0.000001, 0, 59.999999, 60])
    ]
    data_dir = write_data_dir(tmp_path, sensor_records=records)
    windows = collect_sorted_rows(
        window_averages(spark, data_dir), "window_start", "window_end", "reading_count"
    )
    assert windows == [(-60, 0, 1), (0, 60, 2), (60, 120, 1)]


def test_latest_save_replaces_resets_or_deletes_window(spark, tmp_path):
    totals = [("a", 99, 1), ("b", 99, 1), ("c", 99, 1)]
    totals += [("a", -7, 2), ("b", 0, 0), ("c", None, None)]
    saves = [
        (save_id, key, at(0), *state) for save_id, (key, *state) in enumerate(totals)
    ]
    finalized_df = finalize_saved_totals(
        spark, write_data_dir(tmp_path, saved_totals=saves)
    )
    assert collect_sorted_rows(finalized_df, "record_key", "avg_temperature") == [
        ("a", -3.0),
        ("b", 0.0),
    ]


@pytest.mark.parametrize("weight", [0.25, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(3)
    values = [
        2.0**31 if rng.random() < 0.002 else float(rng.randint(-30, 40))
        for _ in range(4000)
    ]
    expected = values[:1]
    for value in values[1:]:
        expected.append(weight * value + (1 - weight) * expected[-1])

    rows = [("a", at(180 * n), value) for n, value in enumerate(values)]
    series_df = make_df(
        spark, rows, "record_key STRING, window_start TIMESTAMP, value DOUBLE"
    )
    smoothed = collect_sorted_rows(
        smooth_exponentially(series_df, "value", weight), "window_start", "smoothed"
    )
    assert [value for _, value in smoothed] == pytest.approx(
        expected, rel=1e-10, abs=1e-9
    )


@pytest.mark.parametrize("settings", [{"window_seconds": 0}, {"grace_seconds": -1}])
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
