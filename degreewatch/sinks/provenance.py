"""Provenance metadata that prevents later runs from building on incompatible job output."""

from degreewatch.files import Folder
from degreewatch.rules import Rules


class MetadataMarker:
    """A short metadata value stored in an empty subdirectory's name. The last write wins."""

    def __init__(self, folder: Folder, topic: str) -> None:
        self._folder = folder
        self._prefix = f"_{topic}-"

    def read(self) -> str | None:
        """Return the latest value, or ``None`` if none has been written."""
        names = self._names()
        return names[-1].split("-", 2)[2] if names else None

    def write(self, value: str) -> None:
        """Write a new marker if the value has changed."""
        if value != self.read():
            self._folder.make(f"{self._prefix}{len(self._names()):06d}-{value}")

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(self._prefix)]


def read_pinned_rules(folder: Folder) -> str | None:
    """Return the serialized rules used for the windows in ``folder``, if a job has run there."""
    return MetadataMarker(folder, "rules").read()


def check_rules(folder: Folder, rules: Rules, include_alert_rules: bool = True) -> None:
    """Raise if ``rules`` differ from the pinned rules, to avoid mixing results in one table.

    A job that only logs alerts and stores no current alert state can disable
    ``include_alert_rules`` to allow changes to ``threshold`` and ``exact_mean``.
    """
    pinned_rules = read_pinned_rules(folder)
    if pinned_rules not in (None, _serialize_rules(rules, include_alert_rules)):
        description = pinned_rules.replace(",", " ")
        raise ValueError(
            f"{folder.path} was written with {description}; other rules need a new folder"
        )


def pin_rules(
    folder: Folder,
    rules: Rules,
    include_alert_rules: bool = True,
    replace: bool = False,
) -> None:
    """Record the rules in ``folder``. Only a job that overwrites all windows may change them."""
    if not replace:
        check_rules(folder, rules, include_alert_rules)
    MetadataMarker(folder, "rules").write(_serialize_rules(rules, include_alert_rules))


def _serialize_rules(rules: Rules, include_alert_rules: bool) -> str:
    window_rules = f"window,{rules.window_seconds}s,grace,{rules.grace_seconds}s"
    mean_mode = "exact" if rules.exact_mean else "truncated"
    return (
        f"{window_rules},threshold,{rules.threshold},{mean_mode},mean"
        if include_alert_rules
        else window_rules
    )
