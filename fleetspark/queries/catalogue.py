"""Look up query functions by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from fleetspark.queries import (
    complaints,
    fleet,
    history,
    intake,
    lines,
    odometer,
    runs,
    spares,
    tracking,
    warranty,
    wear,
    work_orders,
)

_REPORT_MODULES = (
    intake,
    work_orders,
    complaints,
    odometer,
    spares,
    lines,
    warranty,
    tracking,
    history,
    fleet,
    wear,
)


def get_report_queries() -> dict[str, Callable]:
    """Return the read-only report queries, keyed by name."""
    return {
        name: query
        for module in _REPORT_MODULES
        for name, query in _get_public_functions(module).items()
    }


def get_all_queries() -> dict[str, Callable]:
    """Return all report queries and job dry runs, keyed by name."""
    return get_report_queries() | _get_public_functions(runs)


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
