"""Temperature monitoring for fleets of sensors, on Spark tables and streams."""

from degreewatch.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
