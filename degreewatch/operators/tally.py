"""Summarize stored records for the batch jobs in a single decoding pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, struct, when, xxhash64

from degreewatch.functions.times import add_seconds, period_start
from degreewatch.operators.balance import lookup_join, repartition_small_scan
from degreewatch.operators.decoding import decode, decode_readings
from degreewatch.operators.lateness import (
    PARTITION_WINDOW_START_COLUMNS,
    arrived_after,
    compute_closing_offsets,
)
from degreewatch.operators.offset_order import expand_duplicates
from degreewatch.operators.windows import (
    PARTITION_WINDOW_KEY_COLUMNS,
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    assign_windows,
    reading_total_aggs,
    merge_total_aggs,
)
from degreewatch.rules import Rules
from degreewatch.session import materialize


class WindowTotalsSummary:
    """Materialized per-partition window totals (including late readings) and rejected records.

    The totals include their minimum offsets, which determine each window's closing offset. Late
    readings can then be filtered by offset, so only those few are decoded a second time.
    """

    def __init__(self, records: DataFrame, rules: Rules) -> None:
        self._records = records
        self._rules = rules
        repartitioned = repartition_small_scan(
            records, "record_key", period_start("ts", rules.window_seconds)
        )
        reject = when(
            ~col("is_valid"), struct("record_offset", "ts", "payload", "reason")
        )
        # A grace period that is not a multiple of the window size expires inside a later window.
        deadline = add_seconds(
            "window_start", rules.grace_seconds % rules.window_seconds
        )
        self._groups = materialize(
            assign_windows(decode(repartitioned), rules)
            .withColumns({"reject": reject, "past_deadline": col("ts") >= deadline})
            .groupBy(*PARTITION_WINDOW_KEY_COLUMNS, "past_deadline", "reject")
            .agg(
                *reading_total_aggs(),
                F.min("record_offset").alias("record_offset"),
                F.min("ts").alias("ts"),
            )
        )
        self._keyed = self._groups.where("reject IS NULL AND record_key IS NOT NULL")

    def rejects(self) -> DataFrame:
        """Return the records with an invalid payload, along with the rejection reason."""
        collapsed = self._groups.where("reject IS NOT NULL").selectExpr(
            "partition_id", "record_key", "reject.*", "reading_count AS copies"
        )
        return expand_duplicates(collapsed).select(*collapsed.columns).drop("copies")

    def row_counts(self) -> DataFrame:
        """Count ``rejected_rows`` and valid ``keyless_rows`` and ``keyed_rows`` per partition."""
        conditions = {
            "rejected_rows": "reject IS NOT NULL",
            "keyless_rows": "reject IS NULL AND record_key IS NULL",
            "keyed_rows": "reject IS NULL AND record_key IS NOT NULL",
        }
        sums = (
            f"sum(IF({cond}, reading_count, 0)) AS {name}"
            for name, cond in conditions.items()
        )
        return self._groups.groupBy("partition_id").agg(*map(expr, sums))

    def late_readings(self) -> DataFrame:
        """Return the windowed readings that arrived after their window closed."""
        grace_periods = {"closing_offset": self._rules.grace_seconds}
        closing_offsets = compute_closing_offsets(
            self._keyed, self._rules.window_seconds, grace_periods
        )
        windowed = assign_windows(self._records, self._rules)
        with_offsets = lookup_join(
            windowed, closing_offsets, PARTITION_WINDOW_START_COLUMNS
        )
        late_records = with_offsets.where(arrived_after("closing_offset"))
        return assign_windows(decode_readings(late_records), self._rules)

    def window_totals(self, without: DataFrame | None = None) -> DataFrame:
        """Return totals per key and window across all partitions.

        ``without`` holds windowed readings to subtract, such as late readings.
        """
        partial_totals = self._keyed.select(*WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS)
        if without is not None:
            partial_totals = partial_totals.union(
                without.selectExpr(*WINDOW_KEY_COLUMNS, "-bigint(temperature)", "-1L")
            )
        return (
            partial_totals.groupBy(*WINDOW_KEY_COLUMNS)
            .agg(*merge_total_aggs())
            .where("reading_count > 0")
        )

    def fingerprint(self) -> str:
        """Return a checksum covering all window totals, first offsets and rejected records."""
        return str(
            self._groups.agg(bit_xor(xxhash64(*self._groups.columns))).first()[0]
        )
