"""Resume from the saved state of a previous monitor that stopped with windows still open."""

from pyspark.sql import DataFrame, SparkSession

from degreewatch.files import Folder
from degreewatch.jobs.intake import OffsetTracker
from degreewatch.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    get_latest_saved_totals,
    finalize_windows,
    window_totals,
)
from degreewatch.plans.inputs import decode_windowed_readings
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.provenance import pin_rules
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

MIGRATED_TOTALS = f"{schemas.AVERAGE_SCHEMA}, origin STRING"


class Takeover:
    """Maintains ``totals`` from the previous monitor's saved totals and subsequent records."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        pin_rules(Folder(spark, folder), rules)
        self.rules = rules
        self.totals = VersionedTable(
            spark, f"{folder}/totals", MIGRATED_TOTALS, WINDOW_KEY_COLUMNS
        )
        self._intake = OffsetTracker(spark, folder, self.totals)

    def restore(self, saves: DataFrame) -> None:
        """Initialize the table from each window's latest saved totals. Later calls are no-ops."""
        saved_totals = get_latest_saved_totals(saves).selectExpr(
            "*", "'saved' AS origin"
        )
        self.totals.replace(finalize_windows(saved_totals, self.rules), version=0)

    def merge(self, records: DataFrame) -> None:
        """Merge the records after each partition's last committed offset into their windows.

        A partition's committed records must be either replayed in full or omitted. A partial
        overlap is rejected because the records already counted cannot be identified.
        """
        comparison = self._intake.compare(records)
        if comparison.contradicts:
            raise ValueError(
                "these records overlap the merged ones without repeating them exactly"
            )
        stored = self.totals.read().selectExpr(
            *WINDOW_KEY_COLUMNS,
            "temperature_sum AS stored_sum",
            "reading_count AS stored_count",
            "origin",
        )
        merged = (
            window_totals(decode_windowed_readings(comparison.new, self.rules))
            .join(stored, list(WINDOW_KEY_COLUMNS), "left")
            .selectExpr(
                *WINDOW_KEY_COLUMNS,
                "temperature_sum + coalesce(stored_sum, 0) AS temperature_sum",
                "reading_count + coalesce(stored_count, 0) AS reading_count",
                "IF(origin IN ('saved', 'both'), 'both', 'new') AS origin",
            )
        )
        self._intake.accept(comparison)
        self.totals.upsert(finalize_windows(merged, self.rules))


def resume_from_saved_totals(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Merge ``sensor_records`` into ``saved_totals`` and return the stored table."""
    job = Takeover(spark, output or new_work_dir(spark, "takeover"), rules)
    job.restore(read_table(spark, data_dir, "saved_totals"))
    job.merge(read_table(spark, data_dir, "sensor_records"))
    return job.totals.read().select(
        *WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS, "avg_temperature", "is_alert", "origin"
    )
