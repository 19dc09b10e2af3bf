"""Exact medians and quantiles of low-cardinality values, such as whole degrees.

Rows are first aggregated into a histogram. A group then has one row per distinct value,
regardless of its number of readings, and only those rows are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr


def build_histogram(
    rows: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count ``occurrences`` per group and value (0 for null), and compute any extra aggregates."""
    return rows.groupBy(*by, value_col).agg(
        count(value_col).alias("occurrences"), *extra_aggs
    )


def with_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``at_or_below`` and ``group_total``, required by :func:`median` and :func:`quantile`."""
    cumulative_spec = Window.partitionBy(*by).orderBy(value_col)
    group_spec = cumulative_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = F.sum("occurrences")
    return histogram.withColumns(
        {
            "at_or_below": occurrences.over(cumulative_spec),
            "group_total": occurrences.over(group_spec),
        }
    )


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its middle value, or the mean of the middle two."""
    contains_midpoint = (
        "group_total BETWEEN 2 * (at_or_below - occurrences) AND 2 * at_or_below"
    )
    return avg(expr(f"IF({contains_midpoint}, {value_col}, NULL)"))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a cumulative histogram to the lowest value whose CDF reaches ``probability``."""
    return F.min(
        expr(f"IF(at_or_below >= {probability} * group_total, {value_col}, NULL)")
    )


def compute_medians(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median`` and ``value_count``, its number of non-null values."""
    return compute_histogram_medians(
        build_histogram(rows, by, value_col), by, value_col
    )


def compute_histogram_medians(
    histogram: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the same result as :func:`compute_medians` from a precomputed histogram."""
    return (
        with_cumulative_counts(histogram, by, value_col)
        .groupBy(*by)
        .agg(
            median(value_col).alias("median"), F.sum("occurrences").alias("value_count")
        )
    )
