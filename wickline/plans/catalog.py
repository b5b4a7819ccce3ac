"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.feeds import jobs as feeds
from wickline.plans.market import jobs as market
from wickline.plans.models import jobs as models
from wickline.plans.operations import jobs as operations
from wickline.plans.serving import jobs as serving
from wickline.plans.streams import jobs as streams
from wickline.plans.tables import jobs as tables

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (feeds, streams, tables, serving, operations, market, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
