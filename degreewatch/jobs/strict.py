"""Strict mode: an invalid payload stops its partition instead of being quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from degreewatch.functions.messages import format_alert_message, format_average
from degreewatch.operators.balance import lookup_join, repartition_small_scan
from degreewatch.operators.changelog import compute_revisions
from degreewatch.operators.decoding import POSITION_COLUMNS, decode
from degreewatch.operators.offset_order import measure_skew
from degreewatch.operators.windows import assign_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

REVISIONS = (
    "partition_id BIGINT, record_offset BIGINT, record_key STRING, window_start TIMESTAMP,"
    " window_end TIMESTAMP, reading_count BIGINT, avg_temperature DOUBLE"
)
REPORT = (
    "partition_id BIGINT, stop_offset BIGINT, reason STRING, processed_rows BIGINT,"
    " blocked_rows BIGINT, alert_revisions BIGINT"
)


class StrictRun:
    """Writes the revised ``averages``, their ``alerts`` and a ``report`` to a folder."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.averages = VersionedTable(
            spark, f"{folder}/averages", f"{REVISIONS}, is_alert BOOLEAN, line STRING"
        )
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", f"{REVISIONS}, message STRING"
        )
        self.report = VersionedTable(spark, f"{folder}/report", REPORT)

    def run(self, records: DataFrame) -> None:
        """Process every partition up to its first invalid payload, and report where it stopped."""
        repartitioned = repartition_small_scan(records, *POSITION_COLUMNS)
        required_cols = (*POSITION_COLUMNS, "record_key", "ts", "temperature", "reason")
        decoded = materialize(decode(repartitioned).select(*required_cols))
        stop_offsets = (
            decoded.where("reason IS NOT NULL")
            .groupBy("partition_id")
            .agg(
                F.min("record_offset").alias("stop_offset"),
                min_by("reason", "record_offset").alias("stop_reason"),
            )
        )
        flagged = lookup_join(decoded, stop_offsets, ["partition_id"]).selectExpr(
            "*", "stop_offset IS NULL OR record_offset < stop_offset AS is_processed"
        )
        keyed_records = flagged.where("is_processed AND record_key IS NOT NULL")
        readings = assign_windows(keyed_records, self.rules)
        revisions = compute_revisions(
            readings, self.rules, measure_skew(readings, self.rules)
        )
        self.averages.replace(revisions.withColumn("line", format_average()))
        alerts = self.averages.read().where("is_alert")
        self.alerts.replace(
            alerts.withColumn("message", format_alert_message(self.rules))
        )

        alert_counts = alerts.groupBy("partition_id").agg(
            count("*").alias("alert_revisions")
        )
        self.report.replace(
            flagged.groupBy(
                "partition_id", "stop_offset", col("stop_reason").alias("reason")
            )
            .agg(
                expr("count_if(is_processed) AS processed_rows"),
                expr("count_if(NOT is_processed) AS blocked_rows"),
            )
            .join(alert_counts, "partition_id", "left")
            .fillna({"alert_revisions": 0})
        )

    def stopped_partitions(self) -> int:
        """Count the partitions that stopped at an invalid payload in the last run."""
        return self.report.read().where("stop_offset IS NOT NULL").count()


def temperature_monitor_strict(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Process ``sensor_records`` in strict mode and report where each partition stopped."""
    job = StrictRun(spark, output or new_work_dir(spark, "strict"), rules)
    job.run(read_table(spark, data_dir, "sensor_records"))
    return job.report.read()
