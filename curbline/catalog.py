"""Registry of the built-in queries and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "loads",
    "quality",
    "matching",
    "analytics",
    "streaming",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module in definition order."""
    module = import_module(f"curbline.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session, a data directory and any options."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def load_expected_sql(name: str) -> str | None:
    """Load the reference DuckDB SQL for a query or step from ``<package>/sql/<name>.sql``.

    The SQL is written independently of the Spark code. Returns ``None`` if there is no such file,
    as for results that cannot be expressed in SQL.
    """
    for package in PACKAGES:
        sql_file = resources.files(f"curbline.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_sql(sql_file.read_text(encoding="utf-8"))
    return None


def expand_sql(text: str) -> str:
    """Replace each ``${name}`` placeholder with the reference SQL of that name."""
    template = Template(text)
    fragments = {name: load_expected_sql(name) for name in template.get_identifiers()}
    if missing := [name for name, sql in fragments.items() if sql is None]:
        raise LookupError(f"no SQL named {', '.join(missing)}")
    return template.safe_substitute(fragments)
