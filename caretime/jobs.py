"""Registry of the jobs that run directly against a source location, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caretime.analytics import queries as analytics
from caretime.calendars import queries as calendars
from caretime.layers import queries as layers
from caretime.learning import queries as learning
from caretime.plans import queries as plans
from caretime.quality import queries as quality

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (layers, calendars, quality, plans, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
