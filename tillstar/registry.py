"""Job registry: the public functions of the ``jobs`` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.plans.chat import jobs as chat
from tillstar.plans.cost import jobs as cost
from tillstar.plans.loyalty import jobs as loyalty
from tillstar.plans.models import jobs as models
from tillstar.plans.monitoring import jobs as monitoring
from tillstar.plans.quality import jobs as quality
from tillstar.plans.search import jobs as search
from tillstar.plans.security import jobs as security
from tillstar.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        models,
        loyalty,
        quality,
        monitoring,
        cost,
        security,
        search,
        chat,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
