"""Job registry. A job is a public function of `(spark, data_dir)` and keyword-only options that returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.plans import (
    audits,
    baskets,
    dashboard,
    estimates,
    extracts,
    forecasts,
    history,
    loading,
    refresh,
    reports,
    segments,
    summary,
    warehouse,
)
from tillhouse.streaming import facts, feeds

Job = Callable[..., DataFrame]

_LOADING_MODULES = (warehouse, extracts, loading, history, audits, refresh)
_ANALYSIS_MODULES = (
    reports,
    summary,
    dashboard,
    estimates,
    forecasts,
    segments,
    baskets,
)
_STREAMING_MODULES = (feeds, facts)


def options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after `spark` and `data_dir`."""
    return list(inspect.signature(job).parameters.values())[2:]


def is_required(option: inspect.Parameter) -> bool:
    """Return whether the option has no default value."""
    return option.default is option.empty


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    is_match = (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
    return is_match and all(
        option.kind is option.KEYWORD_ONLY for option in options(func)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs in the given modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and not name.startswith("_") and _is_job(func)
    }


COMMANDS = discover_jobs(*_LOADING_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)

# Commands with no required options, which can run with only a data directory.
JOBS = {
    name: job
    for name, job in COMMANDS.items()
    if not any(map(is_required, options(job)))
}
