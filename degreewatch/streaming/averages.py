"""Streaming windowed averages backed by Spark's state store."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.functions.times import DAY, add_seconds
from degreewatch.operators.decoding import decode_readings
from degreewatch.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    assign_windows,
    finalize_windows,
    compute_partial_totals,
    reading_total_aggs,
    merge_total_aggs,
)
from degreewatch.plans.inputs import stream_for_decoding
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import read_table
from degreewatch.streaming.job import StreamJob, upsert_into

SITE_AVERAGE_SCHEMA = (
    "site_id BIGINT, window_start TIMESTAMP, reading_count BIGINT, key_count BIGINT,"
    " avg_temperature DOUBLE, is_alert BOOLEAN"
)


def _with_event_time(
    df: DataFrame, ts: str, rules: Rules, forget_after_seconds: int | None
) -> DataFrame:
    """Add the ``event_time`` column used for windowing, with an optional watermark.

    ``forget_after_seconds`` is the watermark delay: once the stream's maximum ``ts`` is that far
    past a window's end, Spark evicts the window's state and drops its late rows. If it is None,
    late readings are always accepted and the state is unbounded.
    """
    timestamped = df.withColumn(
        "event_time", add_seconds(ts, _epoch_shift_seconds(rules))
    )
    if forget_after_seconds is None:
        return timestamped
    return timestamped.withWatermark("event_time", f"{forget_after_seconds} seconds")


def _with_window_start(df: DataFrame, rules: Rules) -> DataFrame:
    return df.withColumn(
        "window_start", add_seconds("window.start", -_epoch_shift_seconds(rules))
    )


def _epoch_shift_seconds(rules: Rules) -> int:
    """Return an event-time shift of about 2,000 years, rounded down to whole windows.

    Spark's watermark starts at the Unix epoch and would otherwise drop rows from before 1970.
    """
    return 2000 * 366 * DAY // rules.window_seconds * rules.window_seconds


def _event_time_window(rules: Rules, span: int = 1) -> Column:
    slide_seconds = rules.window_seconds
    return window(
        "event_time", f"{span * slide_seconds} seconds", f"{slide_seconds} seconds"
    )


class _KeyAverages(StreamJob):
    """Base class for jobs that upsert per-key window averages into ``averages``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.averages = VersionedTable(
            spark, f"{folder}/averages", schemas.AVERAGE_SCHEMA, WINDOW_KEY_COLUMNS
        )

    def result(self) -> DataFrame:
        return self.averages.read().drop("temperature_sum")


class WatermarkedAverages(_KeyAverages):
    """Computes tumbling-window averages over a stream that is roughly in event-time order.

    A window's state is retained until its grace period expires. All partitions share Spark's
    global watermark.
    """

    def writer(self, records: DataFrame) -> DataStreamWriter:
        rules = self.rules
        readings = _with_event_time(
            decode_readings(records), "ts", rules, rules.grace_seconds
        )
        totals = readings.groupBy("record_key", _event_time_window(rules)).agg(
            *reading_total_aggs()
        )
        return upsert_into(
            self.averages, finalize_windows(_with_window_start(totals, rules), rules)
        )


class MovingAverages(_KeyAverages):
    """Computes sliding averages over ``span`` base windows, sliding by one window at a time.

    Readings are pre-aggregated per base window, so only the partial totals are replicated ``span``
    times. Late readings are always accepted unless ``forget_after_seconds`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        span: int = 5,
        forget_after_seconds: int | None = None,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.span = span
        self.forget_after_seconds = forget_after_seconds

    def writer(self, records: DataFrame) -> DataStreamWriter:
        rules = self.rules
        partial_totals = compute_partial_totals(
            assign_windows(decode_readings(records), rules)
        )
        timestamped = _with_event_time(
            partial_totals, "window_start", rules, self.forget_after_seconds
        )
        totals = timestamped.groupBy(
            "record_key", _event_time_window(rules, self.span)
        ).agg(*merge_total_aggs())
        sliding_rules = replace(rules, window_seconds=self.span * rules.window_seconds)
        return upsert_into(
            self.averages,
            finalize_windows(_with_window_start(totals, rules), sliding_rules),
        )


class SiteAverages(StreamJob):
    """Maintains ``averages`` per site and window. Unmapped keys are grouped under a null site.

    Streaming aggregations do not support exact distinct counts, so one marker row per key and
    window is added to the input and summed. All state is in Spark's state store, and micro-batches
    never read earlier output. Late readings are always accepted unless ``forget_after_seconds``
    is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sensors: DataFrame,
        rules: Rules = DEFAULT_RULES,
        forget_after_seconds: int | None = None,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.forget_after_seconds = forget_after_seconds
        self.sites = sensors.select("record_key", "site_id")
        self.averages = VersionedTable(
            spark,
            f"{folder}/averages",
            SITE_AVERAGE_SCHEMA,
            ("site_id", "window_start"),
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        rules = self.rules
        dedup_keys = ["record_key", "window"]
        partial_totals = compute_partial_totals(
            assign_windows(decode_readings(records), rules)
        )
        timestamped = _with_event_time(
            partial_totals, "window_start", rules, self.forget_after_seconds
        )
        # Both union branches reuse this shuffle, provided they read the same columns from it.
        repartitioned = timestamped.select(
            "record_key", _event_time_window(rules), *TOTAL_COLUMNS
        ).repartition(*dedup_keys)
        key_markers = repartitioned.dropDuplicates(dedup_keys).withColumns(
            {"keys": lit(1), **{name: 0 * col(name) for name in TOTAL_COLUMNS}}
        )
        totals = (
            key_markers.unionByName(repartitioned.withColumn("keys", lit(0)))
            .join(self.sites, "record_key", "left")
            .groupBy("site_id", "window")
            .agg(*merge_total_aggs(), F.sum("keys").alias("key_count"))
        )
        return upsert_into(
            self.averages, finalize_windows(_with_window_start(totals, rules), rules)
        )

    def result(self) -> DataFrame:
        return self.averages.read()


def streaming_window_average(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay ``sensor_records`` in time order with a watermark and return the latest averages."""
    job = WatermarkedAverages(spark, new_work_dir(spark, "watermarked"), rules)
    return job.consume(
        Replay.in_time_order(read_table(spark, data_dir, "sensor_records"))
    )


def moving_average_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stream ``sensor_records`` into moving averages, which smooth out per-window noise."""
    job = MovingAverages(spark, new_work_dir(spark, "moving"), rules)
    return job.drain(stream_for_decoding(spark, data_dir))


def site_average_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stream ``sensor_records`` into site averages, weighting every reading equally."""
    sensors = read_table(spark, data_dir, "sensors")
    job = SiteAverages(spark, new_work_dir(spark, "sites"), sensors, rules)
    return job.drain(stream_for_decoding(spark, data_dir))
