"""Data quality check suites defined in TOML, with one section per table and one entry per check type.

    [polls]
    not_null = ["poll_id", "started_at"]
    unique = ["poll_id"]
    accepted_values.state = ["running", "done"]
    relationships.watchlist_id = "watchlists.watchlist_id"

Built-in suites are stored in this package's directory.
"""

import tomllib
from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
)
from rateloom.sources.storage import SharedPath

Suite = Mapping[str, Mapping[str, Any]]

_CHECK_TYPES = {
    check.name for check in (NotNull, Unique, AcceptedValues, Relationships)
}


def read_suite(spark: SparkSession, path: str) -> Suite:
    """Read a suite from a TOML file on any filesystem that Spark supports."""
    file = SharedPath(spark, path)
    if not file.exists():
        raise FileNotFoundError(path)
    return tomllib.loads(file.read_text())


def load_builtin_suite(name: str) -> Suite:
    """Load a built-in suite: ``models`` or ``landed_calls``."""
    return tomllib.loads(files(__name__).joinpath(f"{name}.toml").read_text())


def build_model_suite(accepted_bases: Sequence[str]) -> Suite:
    """Return the built-in ``models`` suite with its accepted base currencies overridden."""
    overrides = {AcceptedValues.name: {"base_currency": list(accepted_bases)}}
    return {
        model: {**config, **overrides}
        for model, config in load_builtin_suite("models").items()
    }


def build_checks(
    config: Mapping[str, Any], resolve_table: Callable[[str], DataFrame]
) -> list[Check]:
    """Build the checks for one suite section. ``resolve_table`` looks up parent tables for relationship checks."""
    if unknown := config.keys() - _CHECK_TYPES:
        raise ValueError(
            f"Unknown kinds of check: {sorted(unknown)}. There are {sorted(_CHECK_TYPES)}."
        )
    checks: list[Check] = [
        *map(NotNull, config.get(NotNull.name, [])),
        *map(Unique, config.get(Unique.name, [])),
        *(
            AcceptedValues(column, values)
            for column, values in config.get(AcceptedValues.name, {}).items()
        ),
    ]
    for column, parent in config.get(Relationships.name, {}).items():
        table, _, field = parent.rpartition(".")
        checks.append(Relationships(column, resolve_table(table), field))
    return checks
