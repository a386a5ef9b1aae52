"""Reference DuckDB SQL for each query. The tests compare the Spark jobs' results against these statements.

The statements are in the `sql` folder next to the queries. A `{name}` placeholder expands to the
statement of that name as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files(package) / "sql" for package in ("orderlens.plans", "orderlens.streaming")
]


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders. The SQL expects views named after the input tables."""
    for folder in _SQL_FOLDERS:
        if (sql_file := folder / f"{name}.sql").is_file():
            return re.sub(
                r"\{([a-z_]+)}",
                lambda match: f"({load_statement(match[1])})",
                sql_file.read_text(encoding="utf-8"),
            )
    raise KeyError(name)
