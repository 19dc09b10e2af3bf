"""The models are accurate on held-out data and do not leak future data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from degreewatch import DEFAULT_RULES
from degreewatch.models import daily_profiles, early_warning, forecast
from degreewatch.plans.averages.final import window_averages
from degreewatch.plans.inputs import (
    get_distinct_temperatures,
    load_history_temperatures,
    load_windowed_readings,
)
from degreewatch.sinks.tables import VersionedTable
from tests.builders import at, write_data_dir, make_record, collect_sorted_rows
from tests.comparison import assert_same_rows, run_reference_sql
from tests.shuffles import (
    get_shuffle_partition_counts,
    make_large_history,
    has_pre_shuffle_sort_or_agg,
)


@pytest.fixture(scope="module")
def history(sample_dir):
    history_pdf = pd.read_parquet(Path(sample_dir, "reading_history.parquet"))
    return history_pdf.dropna(subset=["record_key", "temperature"]).drop_duplicates(
        "reading_id"
    )


def stored(spark, path, schema):
    return VersionedTable(spark, str(path), schema).read()


def test_clusters_are_compact_and_sensors_are_assigned_to_nearest_centroid(
    spark, sample_dir, history, tmp_path
):
    by_hour = history.groupby(["record_key", history.ts.dt.hour]).temperature
    medians = by_hour.median().unstack().dropna()
    profiles = medians.sub(medians.mean(axis=1), axis=0)

    result_pdf = daily_profiles.daily_profile_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    result_pdf = result_pdf.set_index("record_key").sort_index()
    assert list(result_pdf.index) == list(profiles.index)
    assert set(result_pdf.cluster_id) <= {0, 1, 2, 3}

    centroids = profiles.groupby(result_pdf.cluster_id).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assigned_distances = [
        distances.at[key, cluster_id]
        for key, cluster_id in result_pdf.cluster_id.items()
    ]
    assert list(result_pdf.squared_distance) == pytest.approx(assigned_distances)
    assert (distances.idxmin(axis=1) == result_pdf.cluster_id).mean() >= 0.98
    assert (
        sum(assigned_distances)
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    saved_profiles = collect_sorted_rows(
        stored(spark, tmp_path / "mean_profiles", daily_profiles.MEAN_PROFILES)
    )
    np.testing.assert_allclose(
        [profile for *_, profile in saved_profiles], centroids, atol=1e-9
    )


def test_single_profile_forms_its_own_cluster(spark, tmp_path):
    hourly_readings = [(hour, "a", at(3600 * hour), hour, None) for hour in range(24)]
    data_dir = write_data_dir(
        tmp_path,
        reading_history=[*hourly_readings, (99, "one hour only", at(0), 1, None)],
    )
    assert collect_sorted_rows(
        daily_profiles.daily_profile_clusters(spark, data_dir)
    ) == [("a", 0, 0.0)]


def test_forecast_beats_per_sensor_median_baseline(
    spark, sample_dir, history, tmp_path
):
    result_pdf = (
        forecast.next_day_forecast(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    train_by_sensor = (
        history[history.ts < forecast.DEFAULT_CUTOFF].groupby("record_key").temperature
    )
    hours = pd.date_range(forecast.DEFAULT_CUTOFF, periods=24, freq="h")
    expected_index = pd.MultiIndex.from_product(
        [train_by_sensor.size().loc[lambda size: size >= 24].index, hours]
    )
    assert len(result_pdf) == len(expected_index)

    result_pdf = result_pdf.set_index(["record_key", "hour_start"]).reindex(
        expected_index
    )
    by_hour = history.groupby(["record_key", history.ts.dt.floor("h")]).temperature
    actual = by_hour.median().reindex(expected_index)
    np.testing.assert_array_equal(result_pdf.actual, actual)
    assert np.isfinite(result_pdf.forecast).all()

    model_error = (result_pdf.forecast - actual).abs().mean()
    baseline_error = actual.sub(train_by_sensor.median(), level=0).abs().mean()
    assert model_error <= 0.9 * baseline_error
    (saved_metrics,) = collect_sorted_rows(
        stored(spark, tmp_path / "errors", forecast.FORECAST_ERROR_SCHEMA)
    )
    assert saved_metrics == pytest.approx((actual.count(), model_error, baseline_error))


def test_forecast_does_not_leak_future_readings(spark, awkward_dir):
    readings_df = load_history_temperatures(spark, awkward_dir)
    cutoff = at(30 * 3600)
    with_future = forecast.forecast_day(readings_df, cutoff).drop("actual")
    past_df = readings_df.where(col("ts") < cutoff)
    without_future = forecast.forecast_day(past_df, cutoff).drop("actual").toArrow()
    assert without_future.num_rows > 0
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("rows", [20_000_000, 100_000_000])
def test_forecast_scales_shuffle_partitions_with_history_size(spark, rows):
    readings_df = get_distinct_temperatures(make_large_history(spark, rows))
    assert not has_pre_shuffle_sort_or_agg(readings_df)
    (num_partitions,) = get_shuffle_partition_counts(readings_df)
    assert num_partitions * 400_000 >= rows
    forecasts_df = forecast.forecast_day(
        readings_df, forecast.DEFAULT_CUTOFF, num_partitions
    )
    assert get_shuffle_partition_counts(forecasts_df)[:2] == [
        num_partitions,
        num_partitions,
    ]


def test_forecast_spreads_skewed_hour_across_partitions_and_deduplicates(spark):
    skewed_df = make_large_history(spark, 3000).withColumns(
        {"record_key": lit("hub"), "ts": lit(at(0))}
    )
    readings_df = get_distinct_temperatures(
        skewed_df.union(skewed_df.where("temperature > 20"))
    )
    assert readings_df.select(spark_partition_id()).distinct().count() > 1
    for input_df in (
        readings_df,
        readings_df.select("record_key", "ts", "temperature"),
    ):
        forecasts_df = forecast.forecast_day(input_df, at(3600))
        assert (
            collect_sorted_rows(forecasts_df, "forecast", "baseline")
            == [(14.5, 14.5)] * 24
        )


def test_upcoming_alerts_rank_high_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    risks_df = early_warning.alert_early_warning(
        spark, sample_dir, output=str(tmp_path)
    )
    rows = collect_sorted_rows(risks_df)

    windows_pdf = run_reference_sql(window_averages, sample_dir).to_pandas()
    starts = windows_pdf.window_start.map(pd.Timestamp.timestamp)
    alert_by_window = dict(
        zip(zip(windows_pdf.record_key, starts), windows_pdf.avg_temperature > 23)
    )
    assert [(key, start, alerted) for key, start, _, alerted in rows] == sorted(
        (
            key,
            start,
            any(
                alert_by_window.get((key, start + 60 * minutes_ahead))
                for minutes_ahead in range(1, 6)
            ),
        )
        for (key, start), is_alert in alert_by_window.items()
        if not is_alert and start >= early_warning.DEFAULT_CUTOFF.timestamp()
    )

    scored_pdf = pd.DataFrame(rows, columns=risks_df.columns)
    assert scored_pdf.risk.between(0, 1).all()
    mean_rank = scored_pdf.risk.rank()[scored_pdf.alerted].mean()
    auc = (mean_rank - (scored_pdf.alerted.sum() + 1) / 2) / (~scored_pdf.alerted).sum()
    assert auc >= 0.75
    evaluation = stored(
        spark, tmp_path / "evaluation", early_warning.EVALUATION
    ).first()
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.002)

    readings_df = load_windowed_readings(spark, sample_dir, DEFAULT_RULES)
    examples_df = early_warning.build_non_alert_examples(readings_df, DEFAULT_RULES)
    rescored_df = early_warning.score(
        examples_df, early_warning.load_model(spark, str(tmp_path))
    )
    held_out_df = rescored_df.where(col("window_start") >= early_warning.DEFAULT_CUTOFF)
    assert_same_rows(held_out_df.select(*risks_df.columns), risks_df)


def test_window_features_do_not_leak_future_readings(spark, awkward_dir):
    readings_df = load_windowed_readings(spark, awkward_dir, DEFAULT_RULES)
    is_past = col("window_start") < at(600)

    def collect_features(readings_df):
        examples_df = early_warning.build_non_alert_examples(
            readings_df, DEFAULT_RULES
        ).where(is_past)
        return collect_sorted_rows(examples_df, "record_key", "window_start", "signals")

    assert (
        collect_features(readings_df)
        == collect_features(readings_df.where(is_past))
        != []
    )


def test_risk_increases_with_temperature_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        sensor_records=[make_record(0, 0, 5, "cold"), make_record(1, 0, 23, "warm")],
    )
    (_, cold_risk), (_, warm_risk) = collect_sorted_rows(
        early_warning.alert_early_warning(spark, data_dir, cutoff=at(0)),
        "record_key",
        "risk",
    )
    assert 0 < cold_risk < warm_risk < 1
