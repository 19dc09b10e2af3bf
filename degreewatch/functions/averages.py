"""Column expressions that compute averages from sums and counts, and flag alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from degreewatch.rules import Rules


def mean(total: str = "temperature_sum", count: str = "reading_count") -> Column:
    """Return the untruncated mean, or null if there are no readings."""
    return expr(f"try_divide({total}, {count})")


def average(
    rules: Rules, total: str = "temperature_sum", count: str = "reading_count"
) -> Column:
    """Return the average, or null if there are no readings.

    The result is truncated toward zero unless ``rules.exact_mean`` is set.
    """
    if rules.exact_mean:
        return mean(total, count)
    return expr(f"IF({count} = 0, NULL, CAST({total} DIV {count} AS DOUBLE))")


def is_alert(rules: Rules, avg: str = "avg_temperature") -> Column:
    """Return whether the average exceeds the threshold. A null average evaluates to false."""
    return expr(f"coalesce({avg} > {rules.threshold}, false)")
