"""Registry of all jobs and reports, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    evaluation,
    experiments,
    exploration,
    forecasts,
    intake,
    logs,
    monitoring,
    preparation,
    release,
    retraining,
    scoring,
    service,
    serving,
    supplied,
    validation,
)
from shelfcast.streaming import monitoring as monitoring_streams
from shelfcast.streaming import scoring as scoring_streams
from shelfcast.streaming import totals as total_streams

MODULES = (
    intake,
    preparation,
    validation,
    exploration,
    forecasts,
    experiments,
    evaluation,
    release,
    scoring,
    serving,
    supplied,
    logs,
    monitoring,
    retraining,
    service,
    total_streams,
    scoring_streams,
    monitoring_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
