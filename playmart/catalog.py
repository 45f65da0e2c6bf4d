"""Discover the library's tables, built-in queries and their reference SQL.

A query is a public function taking `(spark, data_dir)`. If its result can be expressed exactly in
SQL, its package's `sql` directory contains a `.sql` file of the same name. That SQL targets DuckDB,
reads views named after the input tables, and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playmart.model import STAR_TABLES, row_quarantine, text_quarantine_table
from playmart.spec import Table

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "matching",
    "analytics",
    "learning",
    "streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {
        name: function
        for module in _import_query_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }
    return dict(sorted(queries.items()))


def discover_tables() -> list[Table]:
    """Return all declared tables, plus the quarantine tables for staging and the star schema."""
    tables = {
        item
        for m in _import_query_modules()
        for item in vars(m).values()
        if isinstance(item, Table)
    }
    tables |= {
        text_quarantine_table(table)
        for table in tables
        if table.name.startswith("staging_")
    }
    tables |= {row_quarantine(table) for table in STAR_TABLES}
    return sorted(tables, key=lambda table: table.name)


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def build_sql(name: str) -> str:
    """Return the statement in `<name>.sql` with its dependencies prepended as CTEs.

    A line like `-- uses: facts, activity_log = staged_events` includes other SQL files as
    CTEs, named after the file or the alias before the equals sign.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        item.split(" = ")
        for line in _USES_PATTERN.findall(sql)
        for item in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[0]} AS (\n{build_sql(names[-1])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _import_query_modules() -> list[ModuleType]:
    return [
        importlib.import_module(f"playmart.{package}.{module_info.name}")
        for package in _QUERY_PACKAGES
        for module_info in pkgutil.iter_modules([str(_ROOT / package)])
    ]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith(("_", "read_"))
    )
