"""Interpolate station rainfall onto a one-degree global grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import EARTH_RADIUS_KM
from skyledger.operators.station_days import compute_yearly_station_rainfall
from skyledger.spatial.distances import with_distance


def interpolate_rainfall_grid(
    daily: DataFrame, stations: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Estimate mean daily rainfall per year and cell from stations within a radius of its centre.

    Stations are weighted by inverse squared distance, with a minimum distance of 1 km. Cells are
    identified by their south-west corner. Each site is exploded into the cells within its radius,
    which avoids a join against a grid table.
    """
    positions = stations.select("station_id", "latitude", "longitude").dropna()
    site_years = (
        compute_yearly_station_rainfall(daily)
        .join(positions, "station_id")
        .groupBy("latitude", "longitude", "year")
        .agg(F.count("*").alias("stations"), F.sum("mean_rain").alias("rain"))
    )
    cells = _explode_bounding_box_cells(site_years, radius_km)
    return (
        with_distance(
            cells, "longitude", "latitude", "cell_lon + 0.5D", "cell_lat + 0.5D"
        )
        .filter(F.col("distance") <= radius_km)
        .withColumn("weight", F.expr("pow(greatest(distance, 1), -2)"))
        .groupBy("cell_lat", "cell_lon", "year")
        .agg(
            F.expr("sum(stations) AS num_stations"),
            F.expr("sum(weight * rain) / sum(weight * stations) AS avg_rain"),
        )
    )


def _explode_bounding_box_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per grid cell in the bounding box of each site's search radius."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = f"{math.degrees(angular_radius)}D"
    # A circle that contains a pole spans all longitudes.
    lon_delta = (
        f"if(abs(latitude) + {lat_delta} >= 90, 180,"
        f" degrees(asin(least({math.sin(angular_radius)}D / cos(radians(latitude)), 1))))"
    )
    south = f"greatest(floor(latitude - {lat_delta}), -90)"
    north = f"least(floor(latitude + {lat_delta}), 89)"
    return (
        sites.selectExpr(
            "*",
            f"floor(longitude - {lon_delta}) AS west",
            f"floor(longitude + {lon_delta}) AS east",
        )
        .selectExpr("*", f"explode(sequence(int({south}), int({north}))) AS cell_lat")
        .selectExpr("*", "explode(sequence(west, least(east, west + 359))) AS meridian")
        .selectExpr(
            *sites.columns,
            "cell_lat",
            "int(pmod(meridian + 180, 360) - 180) AS cell_lon",
        )
    )
