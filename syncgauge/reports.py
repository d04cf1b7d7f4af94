"""Report registry: discovers every `run_<name>(spark, folder)` in `plans` and `streaming`."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from syncgauge import plans, streaming

Report = Callable[..., DataFrame]


@cache
def reports() -> dict[str, Report]:
    """Return all reports keyed by name, in alphabetical order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    reports_by_name = {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_")
    }
    return dict(sorted(reports_by_name.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query that reproduces a report's result with its default arguments.

    The query expects each table as a view of the same name. An `{{other}}` placeholder is expanded
    recursively to the SQL file of that name.
    """
    sql = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_reference_sql(match[1])}", sql
    )
