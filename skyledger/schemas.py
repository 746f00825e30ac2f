"""File layouts, table schemas and domain constants for the archive."""

from typing import NamedTuple

# The five core elements: precipitation (0.1 mm), snowfall and snow depth (mm), and the
# maximum and minimum temperature (0.1 degrees Celsius).
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

# Sentinel for an unknown elevation in the station file.
UNKNOWN_ELEVATION = -999.9

# Sentinel for a missing reading in the archive.
MISSING_VALUE = -9999


class Field(NamedTuple):
    """A field in a fixed-width line; ``start`` is a 1-based character position."""

    name: str
    start: int
    width: int
    type: str = "string"


Layout = tuple[Field, ...]

# The published formats of the four metadata files.
STATION_LAYOUT: Layout = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 8, "double"),
    Field("longitude", 22, 9, "double"),
    Field("elevation", 32, 6, "double"),
    Field("state_code", 39, 2),
    Field("name", 42, 30),
    Field("gsn_flag", 73, 3),
    Field("hcn_crn_flag", 77, 3),
    Field("wmo_id", 81, 5),
)
INVENTORY_LAYOUT: Layout = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 8, "double"),
    Field("longitude", 22, 9, "double"),
    Field("element", 32, 4),
    Field("first_year", 37, 4, "int"),
    Field("last_year", 42, 4, "int"),
)
COUNTRY_LAYOUT: Layout = (Field("country_code", 1, 2), Field("country_name", 4, 50))
STATE_LAYOUT: Layout = (Field("state_code", 1, 2), Field("state_name", 4, 47))

# The CSV columns of a year file, in order.
OBSERVATION_TYPES = {
    "station_id": "string",
    "date": "string",
    "element": "string",
    "element_value": "double",
    "measurement_flag": "string",
    "quality_flag": "string",
    "source_flag": "string",
    "observation_time": "string",
}
OBSERVATION_COLUMNS = tuple(OBSERVATION_TYPES)
OBSERVATION_KEY = ("station_id", "date", "element")
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in OBSERVATION_TYPES.items()
)

STATION_COLUMNS = tuple(field.name for field in STATION_LAYOUT)


def layout_to_ddl(layout: Layout) -> str:
    """Return the DDL schema string for a fixed-width layout."""
    return ", ".join(f"{field.name} {field.type}" for field in layout)


TABLE_SCHEMAS = {
    "daily": OBSERVATION_SCHEMA,
    "daily_backfill": OBSERVATION_SCHEMA,
    "daily_updates": (
        f"update_id bigint, received_at timestamp, change_kind string, {OBSERVATION_SCHEMA}"
    ),
    "stations": layout_to_ddl(STATION_LAYOUT),
    "inventory": layout_to_ddl(INVENTORY_LAYOUT),
    "countries": layout_to_ddl(COUNTRY_LAYOUT),
    "states": layout_to_ddl(STATE_LAYOUT),
    "map_regions": "fips string, region_name string",
    "daily_lines": "file_name string, line string",
    "station_lines": "line string",
    "inventory_lines": "line string",
    "country_lines": "line string",
    "state_lines": "line string",
}
