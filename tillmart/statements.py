"""Reference SQL (DuckDB dialect) that defines each query's expected result, for validating the Spark jobs.

Each statement is stored as ``sql/<name>.sql`` in the package that contains the query. A ``${other}``
placeholder expands to the text of the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_statements(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}\n", sql)


def load_statement(name: str) -> str:
    """Load a SQL statement with all placeholders expanded."""
    return expand_statements(
        _find_sql_files()[name].read_text(encoding="utf-8").strip()
    )


def has_statement(name: str) -> bool:
    return name in _find_sql_files()
