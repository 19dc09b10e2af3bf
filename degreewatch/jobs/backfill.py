"""Rebuild the monitor's final windows from stored records, in one batch."""

from pyspark.sql import DataFrame, SparkSession

from degreewatch.files import Folder
from degreewatch.operators.tally import WindowTotalsSummary
from degreewatch.operators.windows import WINDOW_KEY_COLUMNS, finalize_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import run_together
from degreewatch.sinks.provenance import MetadataMarker, pin_rules
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

# late_sum and late_count track the portion of the totals from late readings merged in afterwards.
FINAL_AVERAGES = f"{schemas.AVERAGE_SCHEMA}, late_sum BIGINT, late_count BIGINT"


class Backfill:
    """Writes the ``averages``, ``alerts`` and ``quarantine`` tables. Each run overwrites them."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._folder = Folder(spark, folder)
        self.rules = rules
        self.averages = VersionedTable(
            spark, f"{folder}/averages", FINAL_AVERAGES, WINDOW_KEY_COLUMNS
        )
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", schemas.ALERT_SCHEMA, WINDOW_KEY_COLUMNS
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        self._built_from = MetadataMarker(self._folder, "records")

    def run(self, records: DataFrame) -> None:
        """Write all three tables."""
        summary = WindowTotalsSummary(records, self.rules)
        run_together(
            records.sparkSession,
            lambda: self.store_windows(summary, summary.late_readings()),
            lambda: self.quarantine.replace(summary.rejects()),
        )

    def covers(self, summary: WindowTotalsSummary) -> bool:
        """Return whether the stored windows were built from exactly the records in ``summary``."""
        return self._built_from.read() == summary.fingerprint()

    def store_windows(
        self, summary: WindowTotalsSummary, late_readings: DataFrame
    ) -> None:
        """Write the averages and alerts for ``summary``, excluding late readings."""
        self._built_from.write("unfinished")
        windows = finalize_windows(
            summary.window_totals(without=late_readings), self.rules
        )
        self.averages.replace(
            windows.selectExpr("*", "0L AS late_sum", "0L AS late_count")
        )
        pin_rules(self._folder, self.rules, replace=True)
        self.alerts.replace(self.averages.read().where("is_alert"))
        self._built_from.write(summary.fingerprint())


def temperature_monitor_backfill(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Backfill from ``sensor_records`` and return the stored alerts."""
    backfill = Backfill(spark, output or new_work_dir(spark, "backfill"), rules)
    backfill.run(read_table(spark, data_dir, "sensor_records"))
    return backfill.alerts.read()
