"""Registry of the jobs and reports that can be run by name on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("sources", "plans", "quality", "reports", "models", "streaming")


def discover_runnables() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    runnables = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(importlib.import_module(module_info.name)).items():
                if _is_runnable(obj) and obj.__module__ == module_info.name:
                    runnables[name] = obj
    return runnables


def _is_runnable(obj: object) -> bool:
    return (
        inspect.isfunction(obj)
        and not obj.__name__.startswith("_")
        and list(inspect.signature(obj).parameters)[:2] == ["spark", "data_dir"]
    )
