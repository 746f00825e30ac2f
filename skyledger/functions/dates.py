"""Helpers for the archive's ``yyyyMMdd`` date strings. Each function takes a column name.

Dates are parsed with integer arithmetic. This is about twice as fast as a datetime pattern, which
matters because it runs for every observation, and is independent of the session's parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_year(date_col: str = "date") -> Column:
    """Parse the first four characters as an integer, ignoring the rest; null if that fails."""
    return F.expr(f"try_cast(substring({date_col}, 1, 4) AS int)")


def is_valid_date(date_col: str = "date") -> Column:
    """Check whether the string is exactly eight digits forming a valid date; null if it is null."""
    year, month, day = _date_parts_sql(date_col)
    # Eight characters that cast to an eight-digit number cannot contain a sign or a space, so
    # the slower regex is rarely evaluated.
    return F.expr(f"""
        CASE WHEN octet_length({date_col}) != 8 OR {date_col} NOT BETWEEN '00010101' AND '99991231'
                  THEN false
             WHEN coalesce(try_cast({date_col} AS int), 0) < 10000000 AND {date_col} RLIKE '[^0-9]'
                  THEN false
             WHEN {month} NOT BETWEEN 1 AND 12 THEN false
             WHEN {day} BETWEEN 1 AND 28 THEN true
             ELSE {day} BETWEEN 29 AND day(last_day(make_date({year}, {month}, 1)))
        END""")


def parse_date(date_col: str = "date") -> Column:
    """Parse the string as a date; null unless it passes :func:`is_valid_date`."""
    return F.when(
        is_valid_date(date_col),
        F.expr(f"make_date({', '.join(_date_parts_sql(date_col))})"),
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def _date_parts_sql(date_col: str) -> tuple[str, str, str]:
    date_int = f"try_cast({date_col} AS int)"
    return (
        f"int({date_int} div 10000)",
        f"int({date_int} div 100 % 100)",
        f"({date_int} % 100)",
    )
