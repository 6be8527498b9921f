"""Registry of jobs by name. Each job takes a SparkSession, a data directory and options, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmart.entities import jobs as entities
from lendmart.forecasts import jobs as forecasts
from lendmart.plans import jobs as plans
from lendmart.quality import jobs as quality
from lendmart.reports import jobs as reports
from lendmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: member
    for module in (plans, streaming, quality, reports, entities, forecasts)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
