"""Query discovery for the CLI and for schedulers that select a job by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tillroll import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that build a DataFrame from ``(spark, data_dir)``."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
