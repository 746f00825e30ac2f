"""Spatial joins that bucket points into cubic grid cells and use the cell as the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    DISTANCE_TOLERANCE_KM,
    chord_sql,
    chord_to_km,
    km_to_chord,
    to_cartesian,
)
from skyledger.operators.joins import many_to_many_join
from skyledger.workspace import checkpoint_dataframe

CELL_COLUMNS = tuple(f"cell_{axis}" for axis in AXES)

# Upper bound on the chord between any two points on the globe.
MAX_CHORD_KM = 2 * EARTH_RADIUS_KM + DISTANCE_TOLERANCE_KM


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y``, ``z`` columns, dropping rows without a latitude or longitude."""
    return df.dropna(subset=["latitude", "longitude"]).withColumns(to_cartesian())


def select_station_points(stations: DataFrame) -> DataFrame:
    """Select the id and Cartesian coordinates of each station that has a location."""
    return with_cartesian_coordinates(stations).select("station_id", *AXES)


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``exclude``."""
    return df.toDF(*[name if name in exclude else name + suffix for name in df.columns])


def with_cell(df: DataFrame, col_template: str = "{}") -> DataFrame:
    """Add each point's :data:`CELL_COLUMNS`, using column ``side`` as the cell size."""
    cell_exprs = [
        f"floor({col_template.format(axis)} / side) AS {cell}"
        for axis, cell in zip(AXES, CELL_COLUMNS)
    ]
    return df.selectExpr("*", *cell_exprs)


def explode_cells_within_radius(
    df: DataFrame, min_corner: str, max_corner: str
) -> DataFrame:
    """Explode to one row per grid cell within column ``reach`` of the given bounding box.

    Cells entirely above or below the Earth's surface contain no points and are filtered out.
    """
    for axis, cell in zip(AXES, CELL_COLUMNS):
        min_cell = f"floor(({min_corner.format(axis)} - reach - {DISTANCE_TOLERANCE_KM}) / side)"
        max_cell = f"floor(({max_corner.format(axis)} + reach + {DISTANCE_TOLERANCE_KM}) / side)"
        df = df.selectExpr("*", f"explode(sequence({min_cell}, {max_cell})) AS {cell}")
    centre_norm = (
        f"side * sqrt({' + '.join(f'pow({cell} + 0.5D, 2)' for cell in CELL_COLUMNS)})"
    )
    return df.filter(
        f"abs({centre_norm} - {EARTH_RADIUS_KM}D) <= side * sqrt(3) / 2 + {DISTANCE_TOLERANCE_KM}"
    )


def grid_join(
    probes: DataFrame,
    candidates: DataFrame,
    on: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Join each probe (``x1``, ...) to the candidates (``x2``, ...) within its chord ``reach``.

    ``on`` lists additional join keys; rows that match on them must have the same ``side``.
    Adds ``distance`` in great-circle km. Skewed cells are spread across tasks.
    """
    probes = explode_cells_within_radius(probes, "{}1", "{}1").drop("side")
    candidates = with_cell(candidates, "{}2").drop("side")
    return (
        many_to_many_join(probes, candidates, [*CELL_COLUMNS, *on], num_partitions)
        .filter(f"{chord_sql()} <= reach")
        .withColumn("distance", chord_to_km(chord_sql()))
        .drop("reach", *CELL_COLUMNS)
    )


def pairs_within(
    first: DataFrame, second: DataFrame, km: float | None, on: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`grid_join` with a fixed great-circle radius, or no limit if ``km`` is None."""
    max_chord = MAX_CHORD_KM if km is None else km_to_chord(km)
    # With cells twice as wide as the search radius, a probe covers two cells per axis.
    cell_size = F.lit(2 * (max_chord + DISTANCE_TOLERANCE_KM))
    probes = first.withColumns({"reach": F.lit(max_chord), "side": cell_size})
    return grid_join(probes, second.withColumn("side", cell_size), on)


def with_z_order_neighbour_chords(
    sites: DataFrame, each_way: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``chords``, the sorted chord lengths from a site to itself and its Z-order neighbours.

    Sites adjacent on the curve are usually close in space, which gives cheap upper bounds for
    exact searches. The curve is range-partitioned; a site near a partition boundary has fewer
    chords, which only loosens its bound.
    """
    sort_cols = [*within, "_curve", *AXES]
    window = (
        Window.partitionBy("_range", *within)
        .orderBy(*sort_cols)
        .rowsBetween(-each_way, each_way)
    )
    return (
        sites.withColumn("_curve", F.expr(_z_order_sql()))
        .repartitionByRange(*sort_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_nearby", F.collect_list(F.struct(*AXES)).over(window))
        .selectExpr(
            *sites.columns,
            f"sort_array(transform(_nearby, other -> {chord_sql('{}', 'other.{}')})) AS chords",
        )
    )


def with_spatial_partition(points: DataFrame, num_regions: int) -> DataFrame:
    """Add ``region``, a zero-based id for spatially compact partitions of roughly equal size.

    Stations without coordinates also get a region. The range boundaries are sampled, so the
    result is checkpointed to keep the assignment stable.
    """
    partitioned = points.repartitionByRange(
        num_regions, F.expr(_z_order_sql()), "station_id"
    )
    return checkpoint_dataframe(
        partitioned.withColumn("region", F.spark_partition_id())
    )


def _z_order_sql(bits: int = 20) -> str:
    """Build SQL for a Z-order (Morton) key, as a struct of ``coarse`` and ``fine`` bits.

    The coarse part alone only has a resolution of about twelve metres.
    """
    scale = (4**bits - 1) / (2 * EARTH_RADIUS_KM)
    quantised = [f"bigint(({axis} + {EARTH_RADIUS_KM}D) * {scale}D)" for axis in AXES]

    def interleave_bits(operator: str) -> str:
        # Parsing binary digits as octal spreads the bits to every third position.
        spread = [
            f"bigint(conv(bin({coord} {operator} {2**bits}), 8, 10))"
            for coord in quantised
        ]
        return " + ".join(
            f"{2**shift} * {axis_bits}" for shift, axis_bits in enumerate(spread)
        )

    return f"struct({interleave_bits('div')} AS coarse, {interleave_bits('%')} AS fine)"
