"""Apply history retention: keep recent readings and roll older ones up into daily totals."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from degreewatch.functions.times import DAY, period_start
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import SCHEMAS, read_table

DEFAULT_CUTOFF = datetime(2025, 6, 27, tzinfo=UTC)

DAILY_TOTALS = (
    "record_key STRING, period_start TIMESTAMP, reading_count BIGINT, temperature_count BIGINT,"
    " temperature_sum BIGINT, min_temperature INT, max_temperature INT, humidity_count BIGINT,"
    " humidity_sum BIGINT"
)
_KEY_AND_DAY = ("record_key", "period_start")
# Output column -> (expression for a single reading, aggregate function that merges partial totals).
_TOTAL_AGGREGATIONS = {
    "reading_count": ("1L", "sum"),
    "temperature_count": ("bigint(temperature IS NOT NULL)", "sum"),
    "temperature_sum": ("bigint(temperature)", "sum"),
    "min_temperature": ("temperature", "min"),
    "max_temperature": ("temperature", "max"),
    "humidity_count": ("bigint(humidity IS NOT NULL)", "sum"),
    "humidity_sum": ("bigint(humidity)", "sum"),
}


class RetainedHistory:
    """Maintains raw ``readings`` from a cutoff onward and ``daily`` totals per key before it.

    Each load writes its id range and cutoff first and is committed once both tables reach the same
    version. An interrupted load is retried with the stored range and cutoff, so every reading is
    counted in exactly one row. Null keys are grouped like any other key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = VersionedTable(
            spark, f"{folder}/readings", SCHEMAS["reading_history"]
        )
        self.daily = VersionedTable(
            spark, f"{folder}/daily", DAILY_TOTALS, _KEY_AND_DAY
        )
        self._loads = VersionedTable(
            spark,
            f"{folder}/loads",
            "after_id BIGINT, last_id BIGINT, cutoff_micros BIGINT",
        )

    def load(self, history: DataFrame, cutoff: datetime) -> None:
        """Ingest readings after the last loaded id, then roll up all readings before the cutoff."""
        if self._loads.next_version() > self.readings.next_version():
            self._finish_load(history)
        previous_load = self._loads.read().first()
        last_loaded_id = previous_load and previous_load.last_id
        self._loads.replace(
            _filter_after_id(history, last_loaded_id).agg(
                lit(last_loaded_id).cast("long").alias("after_id"),
                coalesce(F.max("reading_id"), lit(last_loaded_id)).alias("last_id"),
                unix_micros(lit(cutoff)).alias("cutoff_micros"),
            )
        )
        self._finish_load(history)

    def read(self) -> DataFrame:
        """Return the union of both tables as totals, with ``tier`` set to ``raw`` or ``daily``."""
        raw = _to_partial_totals(self.readings.read()).withColumn("tier", lit("raw"))
        daily = self.daily.read().withColumn("tier", lit("daily"))
        combined = raw.unionByName(daily, allowMissingColumns=True)
        return combined.select(
            "tier", *_KEY_AND_DAY, "reading_id", *_TOTAL_AGGREGATIONS
        )

    def _finish_load(self, history: DataFrame) -> None:
        version = self.readings.next_version()
        load = self._loads.read().first()
        new_readings = _filter_after_id(history, load.after_id).where(
            col("reading_id") <= lit(load.last_id)
        )
        readings = self.readings.read().unionByName(
            new_readings.select(*self.readings.columns).distinct()
        )
        is_expired = col("ts") < timestamp_micros(lit(load.cutoff_micros))
        expired = _to_partial_totals(readings.where(is_expired))
        expired_by_day = expired.withColumn(
            "period_start", period_start("period_start", DAY)
        )
        new_totals = materialize(_merge_totals(expired_by_day))
        join_condition = F.expr(
            " AND ".join(f"stored.{name} <=> added.{name}" for name in _KEY_AND_DAY)
        )
        stored = (
            self.daily.read()
            .alias("stored")
            .join(new_totals.alias("added"), join_condition, "semi")
        )
        self.daily.upsert(_merge_totals(new_totals.unionByName(stored)), version)
        self.readings.replace(readings.where(~is_expired), version)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
    loads: int = 3,
) -> DataFrame:
    """Ingest ``reading_history`` in daily loads, rolling expired readings up into daily totals."""
    job = RetainedHistory(spark, output or new_work_dir(spark, "retention"))
    history = read_table(spark, data_dir, "reading_history")
    quantiles = [load_number / loads for load_number in range(1, loads + 1)]
    last_ids = (
        history.agg(percentile_approx("reading_id", quantiles, 100)).first()[0] or []
    )
    for load_number, last_id in enumerate(last_ids[:-1], start=1):
        job.load(
            history.where(col("reading_id") <= last_id),
            cutoff - timedelta(loads - load_number),
        )
    job.load(history, cutoff)
    return job.read()


def _filter_after_id(history: DataFrame, reading_id: int | None) -> DataFrame:
    return (
        history if reading_id is None else history.where(col("reading_id") > reading_id)
    )


def _to_partial_totals(readings: DataFrame) -> DataFrame:
    total_exprs = (
        f"{expr} AS {name}" for name, (expr, _) in _TOTAL_AGGREGATIONS.items()
    )
    return readings.selectExpr(
        "record_key", "ts AS period_start", "reading_id", *total_exprs
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _TOTAL_AGGREGATIONS.items()
    )
    return totals.groupBy(*_KEY_AND_DAY).agg(*agg_exprs)
