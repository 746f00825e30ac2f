"""Distances on a spherical Earth. Arguments are column names or SQL expressions.

Spatial searches use Cartesian coordinates: ``x``, ``y`` and ``z`` in km from the Earth's centre.
The straight-line (chord) distance between two points is monotonic in their great-circle distance
and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Added to the search radius so that floating-point error never drops a matching pair.
DISTANCE_TOLERANCE_KM = 1e-6


def great_circle_km(
    lon1: str, lat1: str, lon2: str, lat2: str, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the haversine distance between two points in degrees; null if any input is null."""
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1}))"
        f" * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    return _arc_length_km(f"sqrt({haversine})", radius_km)


def to_cartesian(lon: str = "longitude", lat: str = "latitude") -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` columns. Equivalent coordinates map to the same point."""
    parallel_radius = (
        f"if(abs({lat}) = 90, 0, {EARTH_RADIUS_KM}D * cos(radians({lat})))"
    )
    lon_radians = f"radians(if({lon} = -180, 180, {lon}))"
    return {
        "x": F.expr(f"{parallel_radius} * cos({lon_radians})"),
        "y": F.expr(f"{parallel_radius} * sin({lon_radians})"),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def chord_sql(left_template: str = "{}1", right_template: str = "{}2") -> str:
    """Build SQL for the chord length between two points; ``{}`` in each template is the axis."""
    deltas = [
        f"({left_template.format(axis)} - {right_template.format(axis)})"
        for axis in AXES
    ]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def chord_to_km(chord: str) -> Column:
    """Convert a chord length to a great-circle distance."""
    return _arc_length_km(f"({chord}) / {2 * EARTH_RADIUS_KM}D", EARTH_RADIUS_KM)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length, capped at the Earth's diameter."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _arc_length_km(half_angle_sine: str, radius_km: float) -> Column:
    # For antipodal points, rounding can push the sine just above 1, where asin returns NaN.
    return F.expr(f"{2.0 * radius_km}D * nanvl(asin({half_angle_sine}), pi() / 2)")
