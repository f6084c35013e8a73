"""Load the DuckDB reference statements in ``sql/``, which define expected query results and are not tuned for scale.

A statement can reference another as ``{name}``, or as ``{name(argument)}`` if it takes a ``$1`` parameter.
Shared subqueries are in ``sql/steps`` and shared expressions in ``sql/cells``.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INNERMOST_PLACEHOLDER = re.compile(
    r"\{([a-z_]+)(?:\(((?:(?!\{[a-z]).)*?)\))?\}", re.DOTALL
)


def names() -> list[str]:
    """Return the sorted names of queries that have a SQL equivalent."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


@cache
def statement(name: str) -> str:
    """Load the named statement and expand it into self-contained SQL over the input tables."""
    (file,) = _SQL_DIR.rglob(f"{name}.sql")
    return expand_sql(file.read_text("utf-8").strip())


def expand_sql(sql: str) -> str:
    """Recursively replace each placeholder with the referenced statement, wrapped in parentheses."""
    while _INNERMOST_PLACEHOLDER.search(sql):
        sql = _INNERMOST_PLACEHOLDER.sub(
            lambda match: f"({statement(match[1]).replace('$1', match[2] or '')})", sql
        )
    return sql
