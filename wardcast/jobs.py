"""Job registry used by the CLI, keyed by job name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardcast.plans import (
    any_table,
    diagnostics,
    explaining,
    forecasting,
    loading,
    maps,
    model_catalog,
    preparation,
    profiling,
    publishing,
    serving,
    training,
    updating,
    workflow,
)
from wardcast.streaming import arrivals, counts, predictions

JOB_MODULES = (
    workflow,
    loading,
    profiling,
    preparation,
    training,
    explaining,
    model_catalog,
    serving,
    forecasting,
    any_table,
    diagnostics,
    maps,
    publishing,
    updating,
    arrivals,
    counts,
    predictions,
)

# A job is any public function defined in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
