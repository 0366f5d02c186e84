"""Registry of jobs by name. A job is a public function in one of the `jobs` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.plans.estimates import jobs as estimates
from tillhouse.plans.layouts import jobs as layouts
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.reports import jobs as reports
from tillhouse.plans.shop import jobs as shop
from tillhouse.plans.warehouse import jobs as warehouse
from tillhouse.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    name: job
    for module in (warehouse, shop, quality, reports, layouts, estimates, streaming)
    for name, job in _discover_jobs(module).items()
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default parameters, or None if it has none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
