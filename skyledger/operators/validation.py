"""Validate the raw lines of the year files, classifying each as accepted or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import is_valid_date
from skyledger.functions.text import is_blank
from skyledger.operators.joins import join_lookup
from skyledger.operators.quality import get_listed_station_ids
from skyledger.schemas import OBSERVATION_COLUMNS
from skyledger.sources.year_files import with_fields

ACCEPTED = "accepted"

# Stricter than the readers: no spaces, no plus sign, and digits on both sides of a decimal point.
_VALID_VALUE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def with_validation_outcome(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``outcome``: the first check that the ``line`` column fails, or ``accepted``.

    The checks are ``blank``, ``field_count``, ``missing_key``, ``bad_date``, ``bad_value`` and
    ``unknown_station``. Fields are not trimmed.
    """
    parsed = with_fields(lines).selectExpr(
        "*",
        "get(fields, 0) AS station_id",
        "get(fields, 1) AS date",
        "get(fields, 2) AS element",
        "get(fields, 3) AS value",
    )
    rejection_reason = (
        F.when(is_blank("line"), "blank")
        .when(F.size("fields") != len(OBSERVATION_COLUMNS), "field_count")
        .when(F.expr("'' IN (station_id, date, element)"), "missing_key")
        .when(~is_valid_date(), "bad_date")
        .when(~F.col("value").rlike(_VALID_VALUE_PATTERN), "bad_value")
    )
    validated = parsed.select(
        *lines.columns, "station_id", rejection_reason.alias("defect")
    )
    return join_lookup(
        validated, get_listed_station_ids(stations), ["station_id"]
    ).selectExpr(
        *lines.columns,
        f"coalesce(defect, if(is_listed, '{ACCEPTED}', 'unknown_station')) AS outcome",
    )
