"""Streaming jobs that emit window-close and alert events rather than every window update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.operators.changelog import find_alert_transitions, compute_revisions
from degreewatch.operators.decoding import decode_readings
from degreewatch.operators.offset_order import measure_skew
from degreewatch.operators.windows import assign_windows, finalize_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks.fan_out import cached, run_together
from degreewatch.sinks.tables import BatchLog
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import read_table
from degreewatch.streaming.job import StreamJob
from degreewatch.streaming.open_windows import OpenWindows

CLOSED_WINDOW_SCHEMA = (
    "partition_id BIGINT, record_key STRING, window_start TIMESTAMP, window_end TIMESTAMP,"
    " reading_count BIGINT, avg_temperature DOUBLE"
)
NOTIFICATION_SCHEMA = (
    "partition_id BIGINT, record_key STRING, window_start TIMESTAMP, reading_count BIGINT,"
    " record_offset BIGINT, avg_temperature DOUBLE, action STRING"
)


class ClosedWindows(StreamJob):
    """Appends each partition's windows to ``closed`` once, when their grace period expires."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.closed = BatchLog(spark, f"{folder}/closed", CLOSED_WINDOW_SCHEMA)
        self.open_windows = OpenWindows(spark, folder, rules)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return _temperatures(records, self.rules).writeStream.foreachBatch(
            self._write_batch
        )

    def result(self) -> DataFrame:
        return self.closed.read().drop("batch_id")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def publish_closed_windows(windows: DataFrame) -> None:
            self.closed.append(
                finalize_windows(windows.where("NOT is_open"), self.rules), batch_id
            )

        with cached(batch_df) as readings:
            self.open_windows.advance(readings, batch_id, publish_closed_windows)


class AlertNotifications(StreamJob):
    """Appends to ``notifications`` when a reading moves a window's average across the threshold."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.notifications = BatchLog(
            spark, f"{folder}/notifications", NOTIFICATION_SCHEMA
        )
        self.open_windows = OpenWindows(spark, folder, rules)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return _temperatures(records, self.rules).writeStream.foreachBatch(
            self._write_batch
        )

    def result(self) -> DataFrame:
        return self.notifications.read().drop("batch_id")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as readings:
            skew = measure_skew(readings, self.rules)
            revisions = compute_revisions(
                readings, self.rules, skew, self.open_windows.before(batch_id)
            )
            run_together(
                self.spark,
                lambda: self.notifications.append(
                    find_alert_transitions(revisions, self.rules), batch_id
                ),
                lambda: self.open_windows.advance(readings, batch_id),
            )


def closed_windows_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay ``sensor_records`` and return the closed windows, each published once."""
    job = ClosedWindows(spark, new_work_dir(spark, "closed-windows"), rules)
    return job.consume(
        Replay.in_offset_order(read_table(spark, data_dir, "sensor_records"))
    )


def alert_notifications_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay ``sensor_records`` and return a notification for each alert raised or retracted."""
    job = AlertNotifications(spark, new_work_dir(spark, "notifications"), rules)
    return job.consume(
        Replay.in_offset_order(read_table(spark, data_dir, "sensor_records"))
    )


def _temperatures(records: DataFrame, rules: Rules) -> DataFrame:
    return assign_windows(decode_readings(records).drop("humidity", "is_blank"), rules)
