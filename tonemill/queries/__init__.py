"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use the
session's shared scratch directory; call the job in ``plans`` or ``streaming`` directly to choose
the path. Queries expressible in plain SQL have an accompanying ``*_SQL`` constant in DuckDB's
dialect, and the tests check that both return the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def get_catalog() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Callable:
    """Look up a query by name."""
    catalog = get_catalog()
    if name not in catalog:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(catalog))}"
        )
    return catalog[name]
