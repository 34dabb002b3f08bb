"""Look up the built-in jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from spinledger import plans

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions of every subpackage's `jobs` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{__package__}.{subpackage}.jobs")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def result_sql(job: Job) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if it has no SQL equivalent."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return (
        with_view_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def unchecked_columns(sql: str) -> list[str]:
    """Return the columns that a query omits as implementation-dependent, such as estimates."""
    match = re.search(r"^-- Open columns: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []


def with_view_definitions(sql: str) -> str:
    """Make a query self-contained by prepending the shared views it references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that a query depends on, in topological order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        sql_file = files(plans) / "views" / f"{name}.sql"
        if sql_file.is_file():
            view_sql = sql_file.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
