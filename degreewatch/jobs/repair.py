"""Apply manually corrected payloads to the stored averages and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from degreewatch.files import Folder
from degreewatch.jobs.intake import OffsetTracker
from degreewatch.operators.decoding import POSITION_COLUMNS, decode, rejects
from degreewatch.operators.tally import WindowTotalsSummary
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    add_stored_totals,
    assign_windows,
    finalize_windows,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import run_together
from degreewatch.sinks.provenance import pin_rules
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

ORIGINAL_TOTALS = "record_key STRING, window_start TIMESTAMP, original_sum BIGINT, original_count BIGINT"


class PayloadRepair:
    """Keeps ``totals`` (including late readings) and ``quarantine`` in sync with payload fixes.

    A window's totals are saved to ``originals`` before its first fix. Deltas from fixes are always
    applied to that baseline, so fixes are idempotent and can be superseded, and only the fixed
    records need decoding.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        pin_rules(Folder(spark, folder), rules)
        self.rules = rules
        self.totals = VersionedTable(
            spark, f"{folder}/totals", schemas.AVERAGE_SCHEMA, WINDOW_KEY_COLUMNS
        )
        self.originals = VersionedTable(
            spark, f"{folder}/originals", ORIGINAL_TOTALS, WINDOW_KEY_COLUMNS
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        self._intake = OffsetTracker(spark, folder, self.totals)

    def run(self, records: DataFrame, fixes: DataFrame) -> DataFrame:
        """Apply the latest fix for each record and return the windows changed by this run.

        ``fixes`` is the complete fix log. If ``records`` is the previous input plus later records,
        only the later ones are decoded and added. Otherwise the tables are fully rebuilt.
        """
        self._take_in(records)
        fixed_records = materialize(_apply_fixes(records, fixes))
        changed_windows = materialize(self._changed_windows(fixed_records))
        unfixed_records = self.quarantine.read().join(
            fixed_records, list(POSITION_COLUMNS), "left_anti"
        )
        run_together(
            records.sparkSession,
            lambda: self.originals.upsert(changed_windows),
            lambda: self.quarantine.replace(
                unfixed_records.unionByName(rejects(fixed_records))
            ),
        )
        self.totals.upsert(changed_windows, delete_where="reading_count = 0")
        return changed_windows.selectExpr(
            *WINDOW_KEY_COLUMNS,
            "old_count",
            "reading_count AS new_count",
            "old_avg",
            "IF(reading_count > 0, avg_temperature, NULL) AS new_avg",
            "reading_count > 0 AND is_alert AS is_alert",
        )

    def _take_in(self, records: DataFrame) -> None:
        """Ingest the records with their original payloads. The totals are written last."""
        comparison = self._intake.compare(records)
        full_refresh = (
            comparison.omits or comparison.contradicts or not self._intake.is_settled()
        )
        summary = WindowTotalsSummary(
            records if full_refresh else comparison.new, self.rules
        )
        new_totals = summary.window_totals()
        self._intake.accept(comparison, full_refresh)
        if full_refresh:
            self.originals.replace(self.originals.read().where("false"))
            self.quarantine.replace(summary.rejects())
            self.totals.replace(finalize_windows(new_totals, self.rules))
        else:
            updated_originals = (
                self.originals.read()
                .join(new_totals, list(WINDOW_KEY_COLUMNS))
                .selectExpr(
                    *WINDOW_KEY_COLUMNS,
                    "original_sum + temperature_sum AS original_sum",
                    "original_count + reading_count AS original_count",
                )
            )
            self.originals.upsert(updated_originals)
            self.quarantine.replace(
                self.quarantine.read().unionByName(summary.rejects())
            )
            self.totals.upsert(
                finalize_windows(
                    add_stored_totals(new_totals, self.totals.read()), self.rules
                )
            )

    def _changed_windows(self, fixed_records: DataFrame) -> DataFrame:
        """Return the windows whose corrected totals differ from the stored totals."""
        deltas = (
            assign_windows(fixed_records.where("record_key IS NOT NULL"), self.rules)
            .groupBy(*WINDOW_KEY_COLUMNS)
            .agg(
                expr(
                    "coalesce(sum(temperature), 0) - coalesce(sum(received), 0) AS added_sum"
                ),
                expr("count(temperature) - count(received) AS added_count"),
            )
        )
        windows = (
            deltas.join(self.totals.read(), list(WINDOW_KEY_COLUMNS), "left")
            .join(self.originals.read(), list(WINDOW_KEY_COLUMNS), "left")
            .selectExpr(
                *deltas.columns,
                "coalesce(temperature_sum, 0) AS old_sum",
                "coalesce(reading_count, 0) AS old_count",
                "avg_temperature AS old_avg",
                "coalesce(original_sum, temperature_sum, 0) AS original_sum",
                "coalesce(original_count, reading_count, 0) AS original_count",
            )
            .selectExpr(
                "*",
                "original_sum + added_sum AS temperature_sum",
                "original_count + added_count AS reading_count",
            )
            .where("temperature_sum <> old_sum OR reading_count <> old_count")
        )
        return finalize_windows(windows, self.rules)


def replay_fixed_payloads(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Apply ``payload_fixes`` to the ``sensor_records`` averages and return the changed windows."""
    job = PayloadRepair(spark, output or new_work_dir(spark, "repair"), rules)
    records = read_table(spark, data_dir, "sensor_records")
    return job.run(records, read_table(spark, data_dir, "payload_fixes"))


def _apply_fixes(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Decode each fixed record's latest fix, keeping the original temperature as ``received``."""
    latest_fixes = fixes.groupBy(*POSITION_COLUMNS).agg(
        max_by("payload", "fix_id").alias("replacement")
    )
    patched = decode(records.join(latest_fixes, list(POSITION_COLUMNS))).selectExpr(
        *POSITION_COLUMNS,
        "record_key",
        "ts",
        "temperature AS received",
        "replacement AS payload",
    )
    return decode(patched)
