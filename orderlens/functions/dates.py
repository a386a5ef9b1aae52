"""Order timestamp expressions. Timestamps are timezone-naive, so the session time zone never shifts them."""

from orderlens.functions.sql import raise_error, literal

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Timestamp format used in extracts. Leading zeros are allowed.
EXTRACT_TIMESTAMP_FORMAT = "M/d/yyyy H:mm"


def is_valid_timestamp(text: str) -> str:
    """Check whether a string is a valid timestamp in the extract format. Parses as UTC to avoid DST gaps."""
    return f"isnotnull(try_to_timestamp(concat({text}, 'Z'), '{EXTRACT_TIMESTAMP_FORMAT}X'))"


def parse_timestamp(column: str) -> str:
    """Parse a string column as a timestamp. Null or malformed values fail the job regardless of ANSI mode."""
    return f"coalesce(to_timestamp_ntz({column}, '{EXTRACT_TIMESTAMP_FORMAT}'), {raise_error(f'unparsable {column}', column)})"


def format_timestamp(timestamp: str) -> str:
    """Format a whole-second timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return f"string({timestamp})"


def weekday_name(timestamp: str) -> str:
    """Return the full English name of the weekday."""
    return f"{literal(WEEKDAY_NAMES)}[weekday({timestamp})]"


def format_year_month(year: str, month: str) -> str:
    """Format a year and month as `yyyy-MM`."""
    return f"concat(lpad(string({year}), 4, '0'), '-', lpad(string({month}), 2, '0'))"
