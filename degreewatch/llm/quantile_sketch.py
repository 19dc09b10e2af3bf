"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts non-negative values in buckets whose bounds grow geometrically, so each quantile has
at most 1% relative error (Masson et al., "DDSketch", 2019). Merging sums the bucket counts. It is
lossless and order-independent, so the result is the same on any cluster.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values in this bucket (about 1e-9 or less) are treated as zero.
_ZERO_BUCKET = -1024


def build_sketches(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build one sketch per group, as rows of ``bucket`` and ``n``. Null values are ignored."""
    index = ceil(log(when(col(value_col) > 0, col(value_col))) / math.log(_GROWTH))
    bucket = greatest(index, lit(_ZERO_BUCKET)).alias("bucket")
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, for example to combine several days or sources."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one column per named quantile."""
    window = Window.partitionBy(*group_cols)
    bucket_value = 2 * F.pow(lit(_GROWTH), "bucket") / (_GROWTH + 1)
    ranked = sketches.select(
        *group_cols,
        when(col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0).alias("value"),
        F.sum("n").over(window.orderBy("bucket")).alias("rank"),
        F.sum("n").over(window).alias("total"),
    )
    return ranked.groupBy(*group_cols).agg(
        F.max("total").alias("n"),
        *(
            F.min(when(col("rank") >= quantile * col("total"), col("value"))).alias(
                name
            )
            for name, quantile in quantiles.items()
        ),
    )
