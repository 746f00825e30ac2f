"""String parsing helpers that never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation. A bare cast would also accept NaN, Infinity, 1d and hexadecimal floats,
# and would overflow to infinity beyond 308 digits.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]{1,308}(?:\.[0-9]*)?|\.[0-9]+) *\z"


def is_blank(text: Column | str) -> Column:
    """Check whether the string is empty or all spaces."""
    return F.trim(text) == ""


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_as(text: Column, sql_type: str) -> Column:
    """Cast the text to ``string``, ``int`` or ``double``; null if it cannot be parsed."""
    if sql_type == "double":
        text = F.when(text.rlike(DECIMAL_PATTERN), text)
    return text if sql_type == "string" else text.try_cast(sql_type)


def extract_country_code(station_id: Column | str = "station_id") -> Column:
    """Return the two-character country code prefix of a station id."""
    return F.substring(station_id, 1, 2)
