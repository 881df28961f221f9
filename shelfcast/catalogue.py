"""Discovery of jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    data_quality,
    features,
    forecasts,
    hand_back,
    history,
    intake,
    model_review,
    scoring,
    segments,
    training,
)
from shelfcast.streaming import adaptation, arrivals, matching, monitoring, serving
from shelfcast.streaming import scoring as stream_scoring

_BATCH_MODULES = (intake, scoring, hand_back, features, segments, training, history)
_REPORT_MODULES = (model_review, forecasts, data_quality)
_STREAM_MODULES = (stream_scoring, arrivals, monitoring, serving, matching, adaptation)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in (*_BATCH_MODULES, *_REPORT_MODULES, *_STREAM_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and get_parameter_names(member)[:2] == ["spark", "data_dir"]
    }


def get_parameter_names(job: Callable) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
