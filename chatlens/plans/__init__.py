"""Named queries over a *data folder*, which contains one ``<table>.parquet`` per table.

A plan is a function of ``(spark, data_dir)`` that applies operators to tables and returns a DataFrame. Plans
that run jobs use a ``Sandbox`` and do not modify the data folder. If a plan can be expressed in SQL, the adjacent
``<PLAN>_SQL`` constant is an independent reference implementation in DuckDB SQL, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chatlens.plans import (
    activity,
    content,
    conversations,
    coverage,
    ingest,
    insights,
    media,
    pseudonyms,
    streams,
)

_MODULES = (
    activity,
    content,
    conversations,
    pseudonyms,
    coverage,
    ingest,
    media,
    streams,
    insights,
)


class Plan(NamedTuple):
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: Plan(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
