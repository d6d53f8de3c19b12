"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "loading",
    "addresses",
    "geocoding",
    "linking",
    "vacancy",
    "sales",
    "quality",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subject's `queries` module, keyed by name."""
    modules = [
        import_module(f"platbook.plans.{subject}.queries") for subject in SUBJECTS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
