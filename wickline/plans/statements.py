"""Reference DuckDB SQL for each job, written for readability rather than scale.

Tests compare job output against these queries. A ``{{name}}`` placeholder includes another
statement as a subquery; common subqueries are in ``shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a query and expand its includes. The query expects views named after the tables."""
    return expand_includes(_SQL_FILES[name].read_text())


def expand_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql.strip()
    )
