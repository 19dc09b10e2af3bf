"""Window state for jobs that track stream time (maximum event time seen) per topic partition.

Spark's watermark is global and advances only between micro-batches, so which rows it drops depends
on the batch boundaries. This module instead merges each micro-batch with the previous batch's open
windows, using the same operators as a batch run. Results are exact regardless of batch boundaries,
and no partition or key has to be processed by a single task.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from degreewatch.operators.lateness import MIN_OFFSET_SENTINEL, mark_late
from degreewatch.operators.windows import (
    PARTITION_WINDOW_KEY_COLUMNS,
    TOTAL_COLUMNS,
    merge_total_aggs,
)
from degreewatch.rules import Rules
from degreewatch.session import defaults
from degreewatch.sinks.fan_out import cached
from degreewatch.sinks.tables import VersionedTable

STATE_SCHEMA = (
    "partition_id BIGINT, record_key STRING, window_start TIMESTAMP, ts TIMESTAMP,"
    " temperature_sum BIGINT, reading_count BIGINT, added_sum BIGINT, added_count BIGINT,"
    " is_open BOOLEAN"
)

# Let AQE coalesce a cached aggregate. Otherwise each output gets one file per shuffle partition.
_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class OpenWindows:
    """The open windows of each partition, stored as one table version per micro-batch.

    Each window stores the maximum ``ts`` of its readings. The reading that last advanced a
    partition's stream time is always in an open window, so stream times need no separate table.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules) -> None:
        self._table = VersionedTable(spark, f"{folder}/open_windows", STATE_SCHEMA)
        self._rules = rules

    def before(self, batch_id: int) -> DataFrame:
        """Return the windows open at the start of a batch, with their totals and maximum ``ts``."""
        previous_state = self._table.read(before=batch_id)
        return previous_state.where("is_open").select(
            *PARTITION_WINDOW_KEY_COLUMNS, "ts", *TOTAL_COLUMNS
        )

    def advance(
        self,
        readings: DataFrame,
        batch_id: int,
        publish: Callable[[DataFrame], Any] | None = None,
    ) -> None:
        """Merge a batch's on-time windowed readings into the state and persist the open windows.

        If given, ``publish`` is then called with every window that was open at any point in the
        batch. ``added_sum`` and ``added_count`` hold the batch's contribution. A window whose
        ``is_open`` is false closed in this batch and will not be emitted again.
        """
        previous_state = self.before(batch_id).withColumn(
            "record_offset", lit(MIN_OFFSET_SENTINEL)
        )
        new_readings = readings.selectExpr(
            "*", "temperature AS temperature_sum", "1 AS reading_count"
        )
        windows = (
            mark_late(
                new_readings.unionByName(previous_state, allowMissingColumns=True),
                self._rules,
            )
            .where("NOT is_late")
            .groupBy(*PARTITION_WINDOW_KEY_COLUMNS)
            .agg(
                *merge_total_aggs(),
                expr("max(ts) AS ts"),
                expr("coalesce(sum(temperature), 0) AS added_sum"),
                expr("count(temperature) AS added_count"),
                expr("bool_and(closing_offset IS NULL) AS is_open"),
            )
        )
        if publish is None:
            self._table.replace(windows.where("is_open"), batch_id)
            return
        with defaults(windows.sparkSession, _COALESCE_PARTITIONS_CONF), cached(windows):
            self._table.replace(windows.where("is_open"), batch_id)
            publish(windows)
