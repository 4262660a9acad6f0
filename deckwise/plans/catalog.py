"""Registry for looking up the built-in reports by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from deckwise.plans import (
    cards,
    decks,
    estimates,
    games,
    leaderboards,
    logs,
    matchups,
    models,
    players,
    updates,
)

_MODULES = (
    logs,
    games,
    decks,
    leaderboards,
    updates,
    cards,
    matchups,
    players,
    estimates,
    models,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions, keyed by name."""
    return collect_public_functions(*_MODULES)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
