"""Date and duration helpers. Malformed or invalid dates parse to null instead of raising an error."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def now_sql() -> str:
    """Return a SQL timestamp literal for the current UTC time, fixed at call time."""
    return f"TIMESTAMP_NTZ '{utc_now().isoformat()}'"


def _parse_date_if_matches(
    date_col: str, pattern: str, year: str, month: str, day: str
) -> Column:
    date_expr = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return F.expr(f"CASE WHEN {date_col} RLIKE r'{pattern}' THEN {date_expr} END")


def parse_day_month_year(date_col: str) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format, such as ``27-04-2023``."""
    day, month, year = (f"split_part({date_col}, '-', {part})" for part in (1, 2, 3))
    return _parse_date_if_matches(
        date_col, r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z", year, month, day
    )


def parse_post_date(date_col: str) -> Column:
    """The date in ``Sat Apr 01 09:15:02 PDT 2023``; weekday, time and zone play no role."""
    pattern = r"^[^ ]+ [A-Za-z]{3} [0-9]{2} [^ ]+ [^ ]+ (?!0000)[0-9]{4}\z"
    month = f"substr({date_col}, instr({date_col}, ' ') + 1, 3)"
    day = f"substr({date_col}, instr({date_col}, ' ') + 5, 2)"
    return _parse_date_if_matches(
        date_col,
        pattern,
        f"right({date_col}, 4)",
        f"array_position(array{MONTHS}, {month})",
        day,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
