"""Reference DuckDB SQL for the exact corpus queries, used by the tests to verify their results."""

from importlib.resources import files

REPEATED_PASSAGES_SQL = (
    files("orderlens.llm") / "sql" / "repeated_passages.sql"
).read_text(encoding="utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (
    files("orderlens.llm") / "sql" / "near_duplicate_groups.sql"
).read_text(encoding="utf-8")
