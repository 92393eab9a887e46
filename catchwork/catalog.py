"""Discover jobs and built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from catchwork import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _list_public_functions() -> list[Callable]:
    modules = (
        import_module(module_info.name)
        for package in (models, plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _is_query(function: Callable) -> bool:
    return function.__module__.endswith((".queries", ".steps"))


def queries() -> dict[str, Query]:
    """Return the public functions of the `queries` and `steps` modules. Each takes a session and a data directory."""
    return {
        function.__name__: function
        for function in _list_public_functions()
        if _is_query(function)
    }


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the `run_*` entry points that write to an output directory, keyed by CLI command name."""
    return {
        function.__name__.removeprefix("run_").replace("_", "-"): function
        for function in _list_public_functions()
        if function.__name__.startswith("run_")
        and "output" in inspect.signature(function).parameters
    }
