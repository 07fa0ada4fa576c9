"""Job registry."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from foldsafe import streaming
from foldsafe.plans import (
    blending,
    cohorts,
    evaluation,
    experiments,
    explanation,
    features,
    imputation,
    intake,
    profiling,
    release,
    training,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    intake,
    profiling,
    features,
    imputation,
    cohorts,
    training,
    explanation,
    evaluation,
    blending,
    release,
    experiments,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def load_expected_sql(job: Job) -> str | None:
    """Return the reference DuckDB query stored next to a job's module, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
