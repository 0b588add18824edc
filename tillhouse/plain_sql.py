"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs independently.

Each statement is stored in the `sql` folder next to its query. `{{name}}` expands to the statement of that name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _FILES


def statement(name: str) -> str:
    """Return the named SQL statement with placeholders expanded. It reads views named after a data folder's tables."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
