"""Registry of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "pointcount.jobs",
    "pointcount.plans",
    "pointcount.streaming",
    "pointcount.models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def expected_sql(name: str) -> str | None:
    """Load the DuckDB statement in ``sql/<name>.sql``, or return None if it does not exist.

    Statements query a data folder's tables. Each ``{{other}}`` placeholder is expanded to the
    statement with that name.
    """

    def expand_include(placeholder: re.Match) -> str:
        included_sql = expected_sql(placeholder[1])
        if included_sql is None:
            raise LookupError(
                f"{name}.sql includes {placeholder[1]}.sql, which does not exist"
            )
        return f"(\n{included_sql})"

    for package in _PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}", expand_include, file.read_text(encoding="utf-8")
            )
    return None
