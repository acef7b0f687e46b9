"""DuckDB SQL equivalents of the queries, used to validate their results independently."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(query: Callable) -> bool:
    """Return whether the query has a SQL equivalent. Estimates and fitted models have none."""
    return (_SQL_DIR / f"{query.__name__}.sql").is_file()


def get_statement(query: Callable) -> str:
    """Return the SQL equivalent of ``query``. It reads views named after the input tables."""
    return inline_sql_dependencies(
        (_SQL_DIR / f"{query.__name__}.sql").read_text("utf-8")
    )


def inline_sql_dependencies(sql: str) -> str:
    """Make a statement self-contained by inlining the SQL files it references as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            for file in (_SQL_DIR / f"{name}.sql", _SQL_DIR / "shared" / f"{name}.sql"):
                if name not in ctes and file.is_file():
                    cte_sql = file.read_text("utf-8")
                    collect_dependencies(cte_sql)
                    ctes[name] = cte_sql

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
