"""Column expressions that format the monitor's log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from degreewatch.rules import Rules

# Downstream log consumers depend on these exact formats.
RAW_RECORD_LINE = "{} => {}"
READING_LINE = "Temperature = {} - Humidity = {}"
AVERAGE_LINE = "===> AVERAGE TEMPERATURE = {}"
ALERT_TRACE = "[{}@{}/{}] => {}"
ALERT_MESSAGE = (
    "--> !!! HIGH TEMPERATURE !!! -- Average temperature is {}, higher than {}°"
)


def format_raw_record() -> Column:
    """Format a record's raw key and payload."""
    return _format_template(RAW_RECORD_LINE, "record_key", "payload")


def format_reading() -> Column:
    """Format a reading's decoded temperature and humidity."""
    return _format_template(READING_LINE, "temperature", "humidity")


def format_average() -> Column:
    """Format a window's current average."""
    return _format_template(AVERAGE_LINE, "avg_temperature")


def format_alert_trace() -> Column:
    """Format an alert's key, window bounds in epoch milliseconds, and average."""
    bounds = ("unix_millis(window_start)", "unix_millis(window_end)")
    return _format_template(ALERT_TRACE, "record_key", *bounds, "avg_temperature")


def format_alert_message(rules: Rules) -> Column:
    """Format the alert message shown to operators."""
    return _format_template(ALERT_MESSAGE, "avg_temperature", str(rules.threshold))


def _format_template(template: str, *exprs: str) -> Column:
    """Fill a template with SQL expressions, avoiding the per-row parsing of ``format_string``."""
    fragments = (f"', coalesce(CAST({expr} AS STRING), 'null'), '" for expr in exprs)
    return F.expr(f"concat('{template.format(*fragments)}')")
