"""Predict whether a sensor that is not alerting will alert within the next few windows.

The logistic regression uses the sensor's current margin to the alert threshold, its recent average
margin and its recent alert rate. A window's features never use data from after the window ends.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, expr, lit, unix_seconds

from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    finalize_windows,
    reading_total_aggs,
)
from degreewatch.plans.inputs import load_windowed_readings
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks.tables import VersionedTable

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2025, 7, 1, 0, 15, tzinfo=UTC)
HORIZON_WINDOWS = 5
LOOKBACK_WINDOWS = (5, 30)
# Clip bounds, in degrees from the alert threshold. Extremes (freezers, error codes) add no signal.
MARGIN_RANGE = (-8, 4)

RISKS = "record_key STRING, window_start TIMESTAMP, risk DOUBLE, alerted BOOLEAN"
EVALUATION = "model_path STRING, area_under_roc DOUBLE"


def build_non_alert_examples(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return non-alert windows with features (``signals``) and a future-alert label (``alerted``)."""

    def margin_sql(temperature: str) -> str:
        lower, upper = MARGIN_RANGE
        return f"least(greatest({temperature} - ({rules.threshold + 1}D), {lower}), {upper})"

    totals = readings.groupBy(*WINDOW_KEY_COLUMNS).agg(
        *reading_total_aggs(), F.max("temperature").alias("peak")
    )
    windows = finalize_windows(totals, rules).selectExpr(
        "*",
        f"{margin_sql('temperature_sum / reading_count')} AS margin",
        "CAST(is_alert AS DOUBLE) AS heat",
        f"unix_seconds(window_start) DIV {rules.window_seconds} AS window_index",
    )
    key_window = Window.partitionBy("record_key").orderBy("window_index")
    current_features = map(
        expr, ("margin", "exp(margin)", margin_sql("peak"), "ln(reading_count)")
    )
    rolling_features = (
        avg(column).over(key_window.rangeBetween(-lookback, 0))
        for lookback in LOOKBACK_WINDOWS
        for column in ("margin", "heat")
    )
    future_alerts = count_if("is_alert").over(
        key_window.rangeBetween(1, HORIZON_WINDOWS)
    )
    return (
        windows.withColumns(
            {
                "signals": array(*current_features, *rolling_features),
                "alerted": future_alerts > 0,
            }
        )
        .where("NOT is_alert")
        .select(*WINDOW_KEY_COLUMNS, "margin", "signals", "alerted")
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model, or return None if the examples do not contain both classes."""
    if not _has_both_outcomes(examples):
        return None
    labelled = examples.select(
        array_to_vector("signals").alias("features"),
        expr("CAST(alerted AS DOUBLE) AS label"),
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add a ``risk`` from 0 to 1. Without a model, fall back to the sigmoid of ``margin``."""
    if model is None:
        return examples.withColumn("risk", expr("1 / (1 + exp(-margin))"))
    scored = model.transform(
        examples.withColumn("features", array_to_vector("signals"))
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(risks: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``alerted``, or None if either class is missing."""
    if not _has_both_outcomes(risks):
        return None
    labelled = risks.selectExpr("risk", "CAST(alerted AS DOUBLE) AS label")
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def load_model(spark: SparkSession, folder: str) -> LogisticRegressionModel | None:
    """Load the model saved in ``folder`` by the latest training run, if any."""
    evaluation = (
        VersionedTable(spark, f"{folder}/evaluation", EVALUATION).read().first()
    )
    model_path = evaluation and evaluation.model_path
    return LogisticRegressionModel.load(model_path) if model_path else None


def alert_early_warning(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on ``sensor_records`` before the cutoff and score each later non-alert window.

    Training uses only windows whose entire horizon precedes the cutoff. Scores are written to the
    ``risks`` table; ``evaluation`` records the saved model's path and its ROC AUC on those windows.
    """
    output_dir = output or new_work_dir(spark, "early-warning")
    examples = materialize(
        build_non_alert_examples(load_windowed_readings(spark, data_dir, rules), rules)
    )
    seconds_to_cutoff = lit(cutoff.timestamp()) - unix_seconds("window_start")

    model = train(
        examples.where(
            seconds_to_cutoff >= (1 + HORIZON_WINDOWS) * rules.window_seconds
        )
    )
    model_path = None
    if model is not None:
        model_path = f"{output_dir}/models/{uuid.uuid4().hex}"
        model.save(model_path)

    risks = VersionedTable(spark, f"{output_dir}/risks", RISKS)
    risks.replace(score(examples.where(seconds_to_cutoff <= 0), model))
    auc = area_under_roc(risks.read())
    logger.info("area under the ROC curve on the held-out windows: %s", auc)
    evaluation = spark.range(1).select(
        lit(model_path).cast("string").alias("model_path"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    VersionedTable(spark, f"{output_dir}/evaluation", EVALUATION).replace(evaluation)
    return risks.read()


def _has_both_outcomes(examples: DataFrame) -> bool:
    return bool(
        examples.selectExpr("bool_or(alerted) AND NOT bool_and(alerted)").first()[0]
    )
