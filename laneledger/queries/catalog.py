"""Catalog that exposes the predefined queries over a folder of tables to the CLI by name."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Iterable
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from laneledger.queries import (
    alerts,
    audits,
    feeds,
    models,
    plate_reads,
    sheets,
    transactions,
    transmittals,
    trips,
)
from laneledger.rules import Rules

_QUERY_MODULES = (
    transmittals,
    trips,
    transactions,
    plate_reads,
    feeds,
    sheets,
    alerts,
    audits,
    models,
)

_SETTING_PARSERS = {
    dt.date: lambda text: dt.date.fromisoformat(
        f"{text}-01" if text.count("-") == 1 else text
    ),
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    int: int,
    float: float,
    Rules: Rules.from_toml,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, by name, in definition order."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_settings(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the parameters that affect a query's result, such as its month, with defaults."""
    parameters = inspect.signature(query).parameters
    return {name: parameters[name].default for name in _get_setting_parsers(query)}


def parse_settings(
    query: Callable[..., DataFrame], raw_args: Iterable[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for a query.

    A month is parsed as its first day, and rules are given as the path to a TOML file.
    """
    parsers = _get_setting_parsers(query)
    settings = {}
    for setting in raw_args:
        name, _, text = setting.partition("=")
        try:
            settings[name] = parsers[name](text)
        except (KeyError, OSError, ValueError):
            raise ValueError(f"{query.__name__} doesn't take {setting!r}") from None
    return settings


def _get_setting_parsers(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    param_types = {
        name: (*get_args(hint), hint)[0] for name, hint in get_type_hints(query).items()
    }
    return {
        name: _SETTING_PARSERS[param_type]
        for name, param_type in param_types.items()
        if param_type in _SETTING_PARSERS and name != "rules"
    }
