"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from refundry.jobs import (
    agents,
    cleaning,
    exceptions,
    full_run,
    incremental,
    intake,
    learning,
    publishing,
    quality,
    reconciliation,
    refunds,
    review,
    text,
)

_MODULES = (
    full_run,
    intake,
    cleaning,
    reconciliation,
    refunds,
    agents,
    text,
    exceptions,
    quality,
    review,
    publishing,
    incremental,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
