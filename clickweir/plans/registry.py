"""Registry of plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import (
    aggregates,
    counts,
    event_table,
    learning,
    operations,
    recovery,
    reports,
    result_table,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    counts,
    result_table,
    event_table,
    aggregates,
    recovery,
    operations,
    reports,
    learning,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
