"""Reference DuckDB SQL used by the tests to verify query results.

``<query>.sql`` reads the raw tables by name. A ``{part}`` placeholder expands to the contents of
``parts/<part>.sql`` in parentheses; ``{part:column}`` also replaces ``$1`` with the given column.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?::([a-z_.0-9]+))?\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def get_query_sql(query_name: str) -> str:
    """Return a query's reference SQL with all placeholders expanded."""
    return expand_placeholders(_read_resource(f"{query_name}.sql"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace placeholders with the SQL fragments they reference."""

    def expand_match(match: re.Match[str]) -> str:
        fragment = _read_resource(f"parts/{match[1]}.sql").replace("$1", match[2] or "")
        return f"({expand_placeholders(fragment)})"

    return _PLACEHOLDER_PATTERN.sub(expand_match, sql)


def _read_resource(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
