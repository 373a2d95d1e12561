"""Reference implementations of the queries in DuckDB SQL.

Each query has a SQL file of the same name in its package, and the tests compare their results.
A ``{{name}}`` placeholder refers to the result of another SQL file. This package holds the files
shared by multiple query groups.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in files("quaymark.queries").iterdir()
    if folder.is_dir()
    for file in folder.iterdir()
    if file.name.endswith(".sql")
}


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL file, recursively inlining referenced files as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
