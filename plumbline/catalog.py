"""Catalog of reports, jobs and streams: the public functions whose first parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline import jobs, plans, streaming


def catalog() -> dict[str, Callable[..., DataFrame]]:
    entry_points = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and _is_data_dir_job(function):
                    entry_points[name] = function
    return entry_points


def _is_data_dir_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
