"""Discovery of the jobs that run on a snapshot folder."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postflow import models, plans, streaming

type Job = Callable[[SparkSession, str], DataFrame]


def discover_snapshot_jobs() -> dict[str, Job]:
    """Return public batch, streaming and model functions taking ``(spark, data_dir)``, by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (streaming, plans, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
