"""Registry of named queries and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from degreewatch.jobs import (
    backfill,
    consolidate,
    incremental,
    reconcile,
    repair,
    retention,
    strict,
    takeover,
)
from degreewatch.models import daily_profiles, early_warning, forecast
from degreewatch.plans.alerts import backtests, blind_spots, hot_periods
from degreewatch.plans.averages import changelogs, final
from degreewatch.plans.feed import accounting, lateness, probe_faults, records
from degreewatch.plans.history import baselines, climate, zones
from degreewatch.streaming import (
    averages,
    doors,
    exactly_once,
    health,
    logs,
    monitor,
    window_events,
)

Query = Callable[..., DataFrame]

_MODULES = (
    *(monitor, logs, window_events, exactly_once, averages, health, doors),
    *(
        backfill,
        strict,
        incremental,
        takeover,
        repair,
        reconcile,
        consolidate,
        retention,
    ),
    *(final, changelogs, hot_periods, blind_spots, backtests),
    *(records, lateness, accounting, probe_faults),
    *(climate, baselines, zones),
    *(daily_profiles, forecast, early_warning),
)

# Register every public function in these modules that takes a session and a data directory.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def sql_statement(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query with default settings, or None if it has none.

    The SQL is loaded from the ``.sql`` file next to the query's module. Tests compare both results.
    """
    sql_file = files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_steps = files("degreewatch.operators") / "shared_steps.sql"
    return f"{shared_steps.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
