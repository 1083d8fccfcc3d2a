"""Discovery of predefined queries and their SQL definitions by name."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    queries = {}
    for path in sorted(PLANS_DIR.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the query packages and `extra_dirs`, keyed by name."""
    paths = [
        *PLANS_DIR.glob("*/*.sql"),
        *(path for directory in extra_dirs for path in directory.glob("*.sql")),
    ]
    return {path.stem: path for path in paths}


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build the DuckDB statement that computes the expected result of `name` from the input tables.

    A definition can reference another as the table `$other`; these dependencies become CTEs.
    """
    files = find_sql_files(*extra_dirs)
    ctes = {}

    def add_cte(cte_name: str) -> None:
        template = Template(files[cte_name].read_text(encoding="utf-8"))
        dependencies = template.get_identifiers()
        for dependency in dependencies:
            add_cte(dependency)
        ctes[cte_name] = template.safe_substitute(
            {dependency: dependency for dependency in dependencies}
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
