"""Sigma clipping: iteratively remove each key's outliers until none remain.

Equal temperatures are kept or removed together, so clipping runs on each key's histogram of integer
degrees. Each Spark job runs several iterations, after which only unconverged keys continue.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from degreewatch.operators.quantiles import build_histogram
from degreewatch.session import materialize

CLIP_ITERATIONS_PER_JOB = 4

_VALUE = "CAST(temperature AS DECIMAL(10))"
_INLIER_COUNT = "IF(removed_in = 0, occurrences, 0)"
_INLIER_MOMENTS = {
    "n": f"sum({_INLIER_COUNT})",
    "total": f"sum({_INLIER_COUNT} * {_VALUE})",
    "squares": f"sum({_INLIER_COUNT} * {_VALUE} * {_VALUE})",
}
# The variance times n squared is an integer, so a value exactly at the threshold is compared
# without floating-point error. Doubles are a fallback only for overflow beyond 38 digits.
_SCALED_VARIANCE = "(try_multiply(n, squares) - try_multiply(total, total))"
_APPROX_SCALED_VARIANCE = "greatest(n * double(squares) - pow(total, 2), 0)"


def clip_outliers(readings: DataFrame, sigmas: int) -> DataFrame:
    """Return the sigma-clipped temperature ``mean`` and ``deviation`` per ``record_key``.

    Each iteration removes all values more than ``sigmas`` population standard deviations from the
    mean of the remaining inliers. ``clips`` counts the iterations that removed a value;
    ``kept_count`` and ``removed_count`` count readings.
    """
    active = build_histogram(readings, ["record_key"], "temperature")
    active = active.withColumn("removed_in", lit(0))
    converged = []
    for iteration in count(1):
        active = _clip_once(active, iteration, sigmas)
        if iteration % CLIP_ITERATIONS_PER_JOB == 0:
            has_changed = (
                F.max("removed_in").over(Window.partitionBy("record_key")) == iteration
            )
            clipped = materialize(active.withColumn("changing", has_changed))
            converged.append(clipped.where("NOT changing"))
            active = clipped.where("changing").drop("changing")
            if active.isEmpty():
                break

    return (
        reduce(DataFrame.unionByName, converged)
        .groupBy("record_key")
        .agg(
            *(expr(moment).alias(name) for name, moment in _INLIER_MOMENTS.items()),
            F.sum("occurrences").alias("readings"),
            F.max("removed_in").alias("clips"),
        )
        .selectExpr(
            "record_key",
            "n AS kept_count",
            "readings - n AS removed_count",
            "clips",
            "double(total) / n AS mean",
            f"sqrt(coalesce({_SCALED_VARIANCE}, {_APPROX_SCALED_VARIANCE})) / n AS deviation",
        )
    )


def _clip_once(histogram: DataFrame, iteration: int, sigmas: int) -> DataFrame:
    """Set ``removed_in`` to ``iteration`` for the remaining values that are now outliers."""
    distance = f"(n * {_VALUE} - total)"
    is_outlier = f"""coalesce(
        try_multiply({distance}, {distance}) > try_multiply({sigmas**2}, {_SCALED_VARIANCE}),
        pow({distance}, 2) > {sigmas**2} * {_APPROX_SCALED_VARIANCE})"""
    key_window = Window.partitionBy("record_key")
    moments = {
        name: expr(moment).over(key_window) for name, moment in _INLIER_MOMENTS.items()
    }
    return histogram.withColumns(moments).selectExpr(
        "record_key",
        "temperature",
        "occurrences",
        f"IF(removed_in = 0 AND {is_outlier}, {iteration}, removed_in) AS removed_in",
    )
