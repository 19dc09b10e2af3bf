"""The sketch-based reports stay within their error bounds."""

from pathlib import Path

import pandas as pd
import pytest

from degreewatch.plans.feed.accounting import active_sensors_approx
from degreewatch.plans.feed.lateness import lateness_percentiles_approx
from tests.builders import collect_sorted_rows
from tests.sequential import decode_with_python


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def keyed(data_dir):
    return pd.read_parquet(Path(data_dir, "sensor_records.parquet")).dropna(
        subset="record_key"
    )


def test_lateness_percentiles_are_observed_lags_within_rank_error(
    spark, data_dir, keyed
):
    is_valid = [
        isinstance(decode_with_python(payload or ""), tuple)
        for payload in keyed.payload
    ]
    readings = keyed[is_valid].sort_values("record_offset")
    all_lags = (
        readings.groupby("partition_id").ts.cummax() - readings.ts
    ) // pd.Timedelta("1ms")

    rows = collect_sorted_rows(lateness_percentiles_approx(spark, data_dir))
    assert [row[0] for row in rows] == [None, *sorted(set(readings.partition_id))]
    for partition, count, max_lag, *estimates in rows:
        lags = (
            all_lags
            if partition is None
            else all_lags[readings.partition_id == partition]
        )
        assert (count, max_lag) == (len(lags), lags.max())
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            assert (lags == estimate).any()
            assert (lags < estimate).mean() <= quantile + 0.001
            assert (lags <= estimate).mean() >= quantile - 0.001


def test_active_sensor_estimates_are_within_five_percent(spark, data_dir, keyed):
    exact_counts = {
        (grain, start.timestamp()): (len(keys), keys.nunique())
        for grain, freq in {"minute": "min", "hour": "h", "day": "D"}.items()
        for start, keys in keyed.record_key.groupby(keyed.ts.dt.floor(freq))
    }
    rows = collect_sorted_rows(active_sensors_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(exact_counts)
    for grain, start, record_count, active_keys in rows:
        exact_record_count, exact_key_count = exact_counts[grain, start]
        assert record_count == exact_record_count
        assert active_keys == pytest.approx(exact_key_count, rel=0.05)
