"""Safe quoting and escaping of identifiers and literals in SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,/()<=>+-]*")


def quote_identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote_identifier, columns))


def literal(value: object) -> str:
    """Render `value` as a SQL literal that round-trips exactly. Sequences become arrays.

    Labels come from the data, so strings with quotes, backslashes or other special characters are
    hex-encoded to keep their meaning independent of parser settings.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"{int(value)}L"
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"array({', '.join(map(literal, value))})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an `IN` predicate over literals, or `FALSE` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def map_lookup(value: str, mapping: Mapping[object, object]) -> str:
    """Build a `CASE` expression that looks up the value in a small mapping. Unmatched values map to null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} END" if cases else "NULL"


def stack(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a `stack` generator that expands each input row into the given rows of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({names(columns)})"


def raise_error(message: str, value: str) -> str:
    """Build an expression that fails the job when evaluated and reports the offending value."""
    return f"raise_error(concat({literal(message)}, ': ', coalesce(string({value}), 'null')))"
