"""Merge readings that arrived after the grace period into a backfill's windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from degreewatch.files import Folder
from degreewatch.functions.averages import average, is_alert
from degreewatch.jobs.backfill import Backfill
from degreewatch.operators.tally import WindowTotalsSummary
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    finalize_windows,
    window_totals,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks.fan_out import run_together
from degreewatch.sinks.provenance import check_rules
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

LATE_READINGS = (
    "partition_id BIGINT, record_offset BIGINT, record_key STRING, ts TIMESTAMP, temperature INT,"
    " window_start TIMESTAMP"
)


class Reconciliation:
    """Adds ``late_readings`` to a backfill's folder and corrects its averages and alerts."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        check_rules(Folder(spark, folder), rules)
        self.rules = rules
        self.stored = Backfill(spark, folder, rules)
        self.late_readings = VersionedTable(
            spark, f"{folder}/late_readings", LATE_READINGS
        )

    def run(self, records: DataFrame) -> DataFrame:
        """Correct the windows that have late readings and report how their alerts changed.

        Averages that are missing, or were computed from different records, are rebuilt first.
        """
        summary = WindowTotalsSummary(records, self.rules)
        self.late_readings.replace(summary.late_readings())
        if not self.stored.covers(summary):
            self.stored.store_windows(summary, self.late_readings.read())

        corrected = materialize(self._corrected_windows())
        run_together(
            records.sparkSession,
            lambda: self.stored.averages.upsert(corrected),
            lambda: self.stored.alerts.upsert(corrected, delete_where="NOT is_alert"),
        )
        outcome = (
            when(col("is_alert") == is_alert(self.rules, "live_avg"), "same")
            .when(col("is_alert"), "missed_alert")
            .otherwise("false_alert")
        )
        full_avg = col("avg_temperature").alias("full_avg")
        return corrected.select(
            *WINDOW_KEY_COLUMNS,
            "live_count",
            "late_count",
            "live_avg",
            full_avg,
            outcome.alias("outcome"),
        )

    def _corrected_windows(self) -> DataFrame:
        """Add late totals to live totals, subtracting previously merged ones for idempotency."""
        late_totals = window_totals(self.late_readings.read()).toDF(
            *WINDOW_KEY_COLUMNS, "late_sum", "late_count"
        )
        live_totals = self.stored.averages.read().selectExpr(
            *WINDOW_KEY_COLUMNS,
            "temperature_sum - late_sum AS live_sum",
            "reading_count - late_count AS live_count",
        )
        totals = (
            late_totals.join(live_totals, list(WINDOW_KEY_COLUMNS), "left")
            .fillna(0, ["live_sum", "live_count"])
            .withColumns(
                {
                    "temperature_sum": expr("live_sum + late_sum"),
                    "reading_count": expr("live_count + late_count"),
                    "live_avg": average(self.rules, "live_sum", "live_count"),
                }
            )
        )
        return finalize_windows(totals, self.rules)


def reconcile_late_readings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Merge late readings into their windows and report missed and false alerts."""
    job = Reconciliation(spark, output or new_work_dir(spark, "reconcile"), rules)
    return job.run(read_table(spark, data_dir, "sensor_records"))
