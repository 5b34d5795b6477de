"""Catalog of all named queries, for the CLI and for programmatic iteration."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundwatch.queries import (
    alerts,
    archives,
    daily,
    dashboard,
    fundamentals,
    indicators,
    listing,
    market,
    matching,
    quotes,
    registry,
    streams,
    valuation,
)

_MODULES = (
    daily,
    registry,
    listing,
    matching,
    quotes,
    fundamentals,
    valuation,
    indicators,
    alerts,
    dashboard,
    market,
    archives,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
