"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbtide.plans import (
    evaluation,
    features,
    ingestion,
    retention,
    scoring,
    segments,
    streams,
    training,
    upkeep,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in (
            ingestion,
            features,
            segments,
            training,
            evaluation,
            scoring,
            upkeep,
            retention,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
