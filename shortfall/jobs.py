"""Job registry used by the CLI and tests."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from shortfall.plans import (
    audits,
    branches,
    estimates,
    extraction,
    history,
    ingest,
    predictions,
    products,
    reports,
    restating,
    runs,
    steps,
)
from shortfall.streaming import indicators as indicator_streams
from shortfall.streaming import lines as line_streams
from shortfall.streaming import products as product_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        runs,
        restating,
        reports,
        ingest,
        extraction,
        history,
        audits,
        branches,
        products,
        estimates,
        predictions,
    ),
    *(indicator_streams, line_streams, product_streams),
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are `(spark, source)`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default settings, or None if there is none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
