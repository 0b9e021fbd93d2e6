"""Reference SQL definitions of the queries.

Each query that can be expressed in SQL has a ``.sql`` file of the same name next to its code, written in the DuckDB
dialect for the default dates. The SQL favours clarity over scalability, and the tests compare the query against it.
A ``{{name}}`` placeholder includes another such file as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load SQL statements by name, with includes expanded, from packages in this library and under ``extra_roots``."""
    roots = (Path(__file__).parent, *extra_roots)
    templates = {
        file.stem: file.read_text("utf-8")
        for root in roots
        for file in root.glob("*/*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
