"""String expressions for labels and postal codes. Labels are case-, accent- and whitespace-sensitive."""

from orderlens.functions.sql import raise_error, literal

UNKNOWN = "Unknown"
OTHER = "Other"

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def coalesce_unknown(text: str) -> str:
    """Replace null with `Unknown`."""
    return f"coalesce({text}, {literal(UNKNOWN)})"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_fractional(number: str) -> str:
    """Check whether the number has a fractional part."""
    return f"({number} % 1 != 0)"


def format_zipcode(column: str) -> str:
    """Format a numeric postal code as digits, or `Unknown` if null. Fractional values fail the job."""
    digits = coalesce_unknown(f"string(CAST({column} AS DECIMAL(38, 0)))")
    return f"IF({is_fractional(column)}, {raise_error(f'fractional {column}', column)}, {digits})"
