"""Load SQL statements from each package's ``sql`` folder.

Most are unoptimised reference implementations in plain DuckDB SQL. They document what a query
returns, and the tests check the Spark version against them. A ``{{name}}`` placeholder in a file
expands to the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def statement(name: str) -> str:
    """Return the contents of ``<name>.sql``, with placeholders expanded recursively."""
    for package in files("playmart").iterdir():
        path = package / "sql" / f"{name}.sql"
        if package.is_dir() and path.is_file():
            template = path.read_text(encoding="utf-8")
            return re.sub(r"\{\{(\w+)\}\}", lambda match: statement(match[1]), template)
    raise LookupError(f"No package has a statement called {name}")
