"""Single-linkage spatial clustering for local station networks and rain events.

Point-to-point edges are never materialised. Points are bucketed into grid cells small enough that
all points in a cell are within the link distance, and two cells are connected as soon as one linked
pair is found. The graph therefore has one node per occupied cell, regardless of point density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    AXES,
    DISTANCE_TOLERANCE_KM,
    chord_sql,
    km_to_chord,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.operators.station_days import station_days
from skyledger.spatial.box_search import (
    find_closest_site_pairs,
    deduplicate_sites,
    find_candidate_box_pairs,
    with_initial_box,
)
from skyledger.spatial.grid import CELL_COLUMNS, select_station_points
from skyledger.workspace import checkpoint_dataframe

# Minimum daily precipitation that counts as heavy rain, in tenths of a mm (10 mm).
HEAVY_RAIN = 100

# Approximate number of sites sampled per cell. The samples resolve most edges without a search.
WITNESSES = 32


def cluster_stations_by_proximity(
    stations: DataFrame, link_km: float = 10.0
) -> DataFrame:
    """Return each station's ``group_id`` (the smallest id in its cluster) and ``group_size``.

    Stations at most ``link_km`` apart share a cluster. Those without coordinates are singletons.
    """
    points = checkpoint_dataframe(
        _assign_grid_cubes(select_station_points(stations), link_km)
    )
    nodes = points.groupBy("box").agg(
        F.expr("min(station_id) node"), F.expr("count(*) crowd")
    )
    edges = _find_cube_edges(join_lookup(points, nodes, ["box"]))
    cells = checkpoint_dataframe(
        nodes.join(connected_components(edges), "node", "left").selectExpr(
            "box", "coalesce(component, node) AS group_id", "crowd AS stations"
        )
    )
    group_sizes = cells.groupBy("group_id").agg(F.sum("stations").alias("group_size"))
    cell_groups = join_lookup(cells.drop("stations"), group_sizes, ["group_id"])
    clustered = join_lookup(
        points.select("station_id", "box"), cell_groups, ["box"]
    ).drop("box")
    unlocated = stations.filter("latitude IS NULL OR longitude IS NULL")
    return clustered.unionByName(
        unlocated.selectExpr("station_id", "station_id AS group_id", "1L AS group_size")
    )


def detect_rain_events(
    daily: DataFrame, stations: DataFrame, link_km: float = 100.0
) -> DataFrame:
    """Cluster trusted heavy-rain station-days in space and time, returning one row per event.

    Two station-days are linked if they are at most one day and ``link_km`` apart. An event is keyed
    by ``start_date`` and that day's ``first_station``. Stations without coordinates are excluded.

    Each station-day is exploded into two time buckets (``layer``), its own date and the next, so
    all points in a bucket are at most a day apart. Consecutive days in a cell are always linked,
    so they share one graph node, which connects the buckets.
    """
    heavy_rain = station_days(
        daily.filter(F.col("element_value") >= HEAVY_RAIN), ["PRCP"]
    )
    days = _with_run_id(
        checkpoint_dataframe(
            heavy_rain.join(select_station_points(stations), "station_id")
        ),
        link_km,
    )
    partition_cols = ["layer", *CELL_COLUMNS]
    bucketed = days.selectExpr("*", "explode(array(obs_date, obs_date + 1)) AS layer")
    points = (
        _assign_grid_cubes(bucketed, link_km, ["layer"])
        .repartition(*partition_cols)
        .withColumn("crowd", F.count("*").over(Window.partitionBy(*partition_cols)))
        # The edge search identifies points by station_id alone, so make it unique across layers.
        .withColumn("station_id", F.concat_ws(" ", "layer", "station_id"))
    )
    return (
        join_lookup(
            days, connected_components(_find_cube_edges(points, ["layer"])), ["node"]
        )
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            F.expr("min(obs_date) AS start_date"),
            F.expr("min(struct(obs_date, station_id)).station_id AS first_station"),
            F.expr("max(obs_date) AS end_date"),
            F.expr("count(DISTINCT station_id) AS num_stations"),
            F.expr("count(*) AS num_station_days"),
            F.expr("sum(prcp) AS total_rain"),
            F.expr("max(prcp) AS peak_rain"),
        )
        .drop("event")
    )


def _assign_grid_cubes(
    points: DataFrame, link_km: float, within: Sequence[str] = ()
) -> DataFrame:
    max_chord = km_to_chord(link_km)
    cell_size = (max_chord - DISTANCE_TOLERANCE_KM) / math.sqrt(3)
    if cell_size <= 0:
        raise ValueError(f"link_km must be positive, not {link_km}")
    grid_params = {"reach": F.lit(max_chord), "side": F.lit(cell_size)}
    return with_initial_box(points.withColumns(grid_params), within)


def _with_run_id(days: DataFrame, link_km: float) -> DataFrame:
    """Add ``node``, a unique id for each run of consecutive days in a cell (gaps and islands)."""
    window = Window.partitionBy("box").orderBy("obs_date")
    is_consecutive = F.datediff("obs_date", F.lag("obs_date").over(window)).eqNullSafe(
        1
    )
    cell_days = _assign_grid_cubes(days, link_km)
    # The generated ids depend on partitioning, so checkpoint them before they are used.
    runs = checkpoint_dataframe(
        cell_days.select("box", "obs_date")
        .distinct()
        .withColumn("goes_on", is_consecutive)
        .withColumn("start", F.when(~F.col("goes_on"), F.monotonically_increasing_id()))
        .select(
            "box",
            "obs_date",
            F.last("start", ignorenulls=True).over(window).alias("node"),
        )
    )
    return checkpoint_dataframe(
        cell_days.join(runs, ["box", "obs_date"]).select(*days.columns, "node")
    )


def _find_cube_edges(points: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return an edge for each pair of nodes whose cells have points within the link distance.

    All points in a cell must share the same ``node`` and have the cell's point count in ``crowd``.
    Cells are first compared using a sample of their sites. The bounding-box search runs only when
    the samples show no link and do not cover every site.
    """
    sites = deduplicate_sites(
        points, [*within, "box", *CELL_COLUMNS, "reach", "side", "node", "crowd"]
    )
    is_sampled = F.pmod(F.xxhash64(*AXES), "crowd") < WITNESSES
    sampled_sites = F.collect_list(F.when(is_sampled, F.struct(*AXES)))
    # `doubt` is null for confirmed edges and non-null for unresolved pairs; others emit no row.
    classify_sql = f"""explode(CASE
        WHEN {chord_sql("a.lead.{}", "b.lead.{}")} <= reach
          OR exists(witnesses1, p -> exists(witnesses2, q -> {chord_sql("p.{}", "q.{}")} <= reach))
            THEN array(NULL)
        WHEN size(witnesses1) < a.size OR size(witnesses2) < b.size THEN array(struct(reach, a, b))
        END) AS doubt"""
    classified_pairs = checkpoint_dataframe(
        find_candidate_box_pairs(
            sites, within, node=F.min("node"), witnesses=sampled_sites
        )
        .filter("node1 != node2")
        .selectExpr("node1", "node2", classify_sql)
    )
    unresolved = classified_pairs.filter("doubt IS NOT NULL").select(
        "node1", "node2", "doubt.*"
    )
    resolved_edges = find_closest_site_pairs(sites, unresolved, any_pair=True).select(
        "node1", "node2"
    )
    return classified_pairs.filter("doubt IS NULL").drop("doubt").union(resolved_edges)
