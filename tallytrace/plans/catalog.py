"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallytrace.plans import (
    audit,
    detection,
    evaluation,
    exploration,
    features,
    formatting,
    injection,
    loading,
    modelling,
    pipelines,
    streams,
)

_MODULES = (
    exploration,
    formatting,
    loading,
    detection,
    features,
    injection,
    modelling,
    evaluation,
    pipelines,
    audit,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    required = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
