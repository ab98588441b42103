"""The named queries: every function of a session and a data folder in a ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from weekone.jobs import queries as jobs
from weekone.models import queries as models
from weekone.monitoring import queries as monitoring
from weekone.plans import queries as plans
from weekone.quality import queries as quality
from weekone.streaming import queries as streaming


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each query under the name of its function."""
    return {
        name: function
        for module in (jobs, plans, quality, monitoring, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
