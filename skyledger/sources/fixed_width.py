"""Readers for the four fixed-width metadata files.

Each line produces one row. Fields are trimmed, and are null if they are blank, lie past the
end of the line or contain an unparseable number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import blank_to_null, parse_as
from skyledger.schemas import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATE_LAYOUT,
    STATION_LAYOUT,
    Layout,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of part files, into a single ``line`` column."""
    return spark.read.schema("line string").text(path)


def parse_fixed_width(
    lines: DataFrame, layout: Layout, keep_line: bool = False
) -> DataFrame:
    """Parse the ``line`` column into the typed columns defined by ``layout``."""
    fields = [
        parse_as(blank_to_null(F.substring("line", start, width)), dtype).alias(name)
        for name, start, width, dtype in layout
    ]
    return lines.select(*fields, "line") if keep_line else lines.select(*fields)


def deduplicate_lines_by_key(lines: DataFrame, layout: Layout) -> DataFrame:
    """Keep the lexicographically smallest line per key (the first field), dropping blank keys."""
    key = blank_to_null(F.substring("line", layout[0].start, layout[0].width))
    deduplicated = (
        lines.filter(key.isNotNull()).groupBy(key).agg(F.min("line").alias("line"))
    )
    return deduplicated.select("line")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read each station's coordinates, elevation, state, name, network flags and WMO ID."""
    return parse_fixed_width(read_lines(spark, path), STATION_LAYOUT)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the elements listed for each station, with their first and last year."""
    return parse_fixed_width(read_lines(spark, path), INVENTORY_LAYOUT)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read country codes and names."""
    return parse_fixed_width(read_lines(spark, path), COUNTRY_LAYOUT)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read state and province codes and names."""
    return parse_fixed_width(read_lines(spark, path), STATE_LAYOUT)
