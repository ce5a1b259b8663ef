"""Load the DuckDB SQL reference queries used to verify report results independently.

Each NAME.sql file is stored next to its PySpark implementation. In a SQL template, `{{other}}` inlines
other.sql as a subquery, and `{{other(rows)}}` also replaces its `$input` placeholder with the relation `rows`.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL definitions in this package and `extra_dirs`, keyed by name, with includes expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: path.read_text("utf-8")
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def expand_template(name: str, relation: str | None = None) -> str:
        sql = (
            templates[name].replace("$input", relation) if relation else templates[name]
        )
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_template(*match.groups())})", sql
        )

    return {name: expand_template(name) for name in templates}
