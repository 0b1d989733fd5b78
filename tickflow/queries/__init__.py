"""Every job and report as a function of a session and a snapshot folder (see `tickflow.sources.snapshot`).

Reports read the snapshot's tables. Jobs are replayed: their input is restored to a scratch directory using the
deployment layout, the job runs there, and its output is read back. The snapshot itself is never modified.

Where a query has a DuckDB equivalent, the SQL is defined next to the function, in a constant of the same name with
an `_SQL` suffix. It shares no code with the Spark version, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take `(spark, snapshot)`, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "snapshot"]
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of `query` over the snapshot's tables, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
