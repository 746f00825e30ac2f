"""Join country metrics to the regions of a boundary map, which has only a few hundred rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_regions(regions: DataFrame) -> DataFrame:
    """Add ``num``, a zero-based index of the regions ordered by name."""
    name_window = Window.orderBy("region_name", "fips")
    return regions.select((F.row_number().over(name_window) - 1).alias("num"), "*")


def join_regions(regions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner join regions to country metrics on ``fips`` = ``country_code``."""
    return regions.join(metrics, F.col("fips") == F.col("country_code")).drop(
        "country_code"
    )


def get_top_regions(region_metrics: DataFrame, metric: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` regions by ``metric``, breaking ties by ascending region name."""
    order_by = [F.desc(metric), F.asc("region_name")]
    top_regions = region_metrics.dropna(subset=[metric]).orderBy(*order_by).limit(n)
    return top_regions.select(
        F.lit(metric).alias("metric"),
        F.row_number().over(Window.orderBy(*order_by)).alias("place"),
        "fips",
        "region_name",
        F.col(metric).alias("metric_value"),
    )
