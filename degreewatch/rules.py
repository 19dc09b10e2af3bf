"""Configuration for windowed averaging and alerting."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Window size, grace period and alert threshold.

    Attributes:
        window_seconds: Length of the tumbling windows, which are aligned to the Unix epoch.
        grace_seconds: How long a window accepts late readings after it ends.
        threshold: A window alerts when its average is strictly above this many degrees.
        exact_mean: Use the exact mean. By default averages are truncated to whole degrees, so
            readings of 23 and 24 average 23.0 and do not alert.
    """

    window_seconds: int = 60
    grace_seconds: int = 60
    threshold: int = 23
    exact_mean: bool = False

    def __post_init__(self) -> None:
        if self.window_seconds <= 0:
            raise ValueError(
                f"window_seconds must be positive, got {self.window_seconds}"
            )
        if self.grace_seconds < 0:
            raise ValueError(
                f"grace_seconds must not be negative, got {self.grace_seconds}"
            )


DEFAULT_RULES = Rules()
