"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rateloom.plans import (
    collection,
    fitted,
    ingestion,
    live,
    market,
    modelling,
    quality,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (collection, ingestion, modelling, quality, market, live, fitted)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
