"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_start(ts: str, seconds: int | str) -> Column:
    """Floor ``ts`` to the start of its epoch-aligned period of length ``seconds``."""
    micros = f"unix_micros({ts})"
    period_micros = f"({seconds}) * {MICROS_PER_SECOND}L"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {period_micros}))")


def add_seconds(ts: str, seconds: int | str) -> Column:
    """Add ``seconds``, given as a constant or a column name, to ``ts``."""
    return expr(
        f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def micros_between(start_ts: str, end_ts: str) -> Column:
    """Return the number of microseconds from ``start_ts`` to ``end_ts``."""
    return expr(f"unix_micros({end_ts}) - unix_micros({start_ts})")


def utc_date(ts: str) -> Column:
    """Return the UTC date of ``ts``."""
    return expr(f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {DAY}) AS INT))")


def utc_hour(ts: str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return expr(f"CAST(pmod(unix_seconds({ts}), {DAY}) DIV {HOUR} AS INT)")
