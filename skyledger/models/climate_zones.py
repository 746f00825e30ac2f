"""Clustering of stations into climate zones by annual temperature profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.station_days import station_days
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.workspace import checkpoint_dataframe

# Poor initialization can leave a cluster empty, in which case k-means retries with the next seed.
_SEEDS = range(5)


def build_station_profiles(daily: DataFrame) -> DataFrame:
    """Return each station's ``profile`` (monthly mean TMAX and TMIN) and its mean, ``mean_temp``.

    Stations missing any of the 24 values are dropped.
    """
    mean_exprs = [
        f"avg({column}) FILTER (WHERE month = {month})"
        for column in ("tmax", "tmin")
        for month in range(1, 13)
    ]
    return (
        station_days(daily, TEMPERATURE_ELEMENTS)
        .withColumn("month", F.month("obs_date"))
        .groupBy("station_id")
        .agg(F.expr(f"array({', '.join(mean_exprs)}) AS profile"))
        .withColumn(
            "mean_temp",
            F.expr("reduce(profile, 0D, (sum, x) -> sum + x) / size(profile)"),
        )
        .filter("mean_temp IS NOT NULL")
    )


def assign_climate_zones(daily: DataFrame, num_zones: int = 6) -> DataFrame:
    """Assign a k-means ``zone`` to each station with a complete profile.

    Zones are numbered from coldest to warmest, starting at 0.
    """
    profiles = checkpoint_dataframe(build_station_profiles(daily))
    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    num_zones = min(num_zones, profiles.select("profile").distinct().count())
    if num_zones < 2:
        return profiles.select("station_id", "mean_temp", F.lit(0).alias("zone"))
    model = _fit_kmeans(profiles, num_zones)
    centroid_temps = [centroid.mean() for centroid in model.clusterCenters()]
    clusters_by_temp = sorted(
        range(len(centroid_temps)), key=centroid_temps.__getitem__
    )
    zone = (F.array_position(F.lit(clusters_by_temp), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(profiles).select(
        "station_id", "mean_temp", zone.alias("zone")
    )


def _fit_kmeans(profiles: DataFrame, num_zones: int) -> KMeansModel:
    for seed in _SEEDS:
        # Spark's k-means fails if initialized with too few centroids. Each init step finds at
        # least one, so run k steps.
        model = KMeans(k=num_zones, seed=seed, initSteps=num_zones, maxIter=100).fit(
            profiles
        )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left one of {num_zones} zones empty from {len(_SEEDS)} starts."
    )
