"""Station distance queries: pairwise distances, closest pairs and k-nearest neighbours."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    chord_sql,
    chord_to_km,
    great_circle_km,
    km_to_chord,
)
from skyledger.operators.census import filter_stations_by_country
from skyledger.operators.columns import with_country_code
from skyledger.operators.joins import Lookup, join_lookup, get_shuffle_partitions
from skyledger.operators.sizing import compute_num_partitions
from skyledger.spatial.box_search import (
    TIE_KM,
    find_closest_site_pairs,
    deduplicate_sites,
    find_colocated_neighbours,
    find_candidate_box_pairs,
    rounds_to_zero,
    round_to_metres,
    with_initial_box,
)
from skyledger.spatial.grid import (
    CELL_COLUMNS,
    MAX_CHORD_KM,
    grid_join,
    with_cartesian_coordinates,
    pairs_within,
    select_station_points,
    add_column_suffix,
    with_cell,
    explode_cells_within_radius,
    with_z_order_neighbour_chords,
)
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

# Stations up to this far apart are treated as the same site.
SAME_SITE_KM = 1.0

# Sized to avoid spills, since a task sorts several candidates for each neighbour it returns.
NEIGHBOURS_PER_TASK = 200_000

NEAREST_FIRST = ("distance", "station_id1", "station_id2")


def with_distance(
    df: DataFrame,
    lon1: str,
    lat1: str,
    lon2: str,
    lat2: str,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Add the great-circle ``distance`` in km between two positions given in degrees."""
    return df.withColumn("distance", great_circle_km(lon1, lat1, lon2, lat2, radius_km))


def select_station_locations(stations: DataFrame, suffix: str) -> DataFrame:
    """Select the id, name and coordinates of located stations, suffixed for one side of a join."""
    locations = with_cartesian_coordinates(stations).selectExpr(
        "station_id", "latitude AS lat", "longitude AS lon", "name", *AXES
    )
    return add_column_suffix(locations, suffix)


def compute_station_pair_distances(
    stations: DataFrame,
    country_code: str = "NZ",
    min_km: float = SAME_SITE_KM,
    max_km: float | None = None,
) -> DataFrame:
    """Compute distances for a country's unordered station pairs more than ``min_km`` apart.

    Without ``max_km`` the output is quadratic in the number of stations. The work is distributed
    across all tasks, but ``max_km`` should still be set for large countries.
    """
    country_stations = filter_stations_by_country(stations, country_code)
    left = select_station_locations(country_stations, "1")
    right = select_station_locations(country_stations, "2")
    if max_km is None:
        pairs = _generate_unordered_pairs(left, right).withColumn(
            "distance", chord_to_km(chord_sql())
        )
    else:
        pairs = pairs_within(left, right, max_km).filter("station_id1 < station_id2")
    cartesian_cols = [axis + suffix for axis in AXES for suffix in "12"]
    return pairs.filter(F.col("distance") > min_km).drop(*cartesian_cols)


def get_closest_pairs(pairs: DataFrame, n: int | None = None) -> DataFrame:
    """Sort pairs by ascending distance, keeping only the first ``n`` if given."""
    sorted_pairs = pairs.orderBy(*NEAREST_FIRST)
    return sorted_pairs if n is None else sorted_pairs.limit(n)


def closest_pair_per_country(
    stations: DataFrame, min_km: float = SAME_SITE_KM
) -> DataFrame:
    """Find each country's closest pair over ``min_km`` apart, ranked by whole metres, then ids.

    Neighbours on a Z-order curve give each country an approximate closest pair, whose distance
    bounds the radius of the exact search.
    """
    group_cols = ["country_code"]
    min_chord = km_to_chord(min_km)
    sites = deduplicate_sites(
        with_country_code(select_station_points(stations)), group_cols
    )
    upper_bound = f"min(array_min(filter(chords, chord -> chord > {min_chord}D)))"
    bounds = (
        with_z_order_neighbour_chords(sites, each_way=4, within=group_cols)
        .groupBy(*group_cols)
        .agg(F.expr(f"coalesce({upper_bound} + {TIE_KM}D, {MAX_CHORD_KM}D) AS reach"))
        .withColumn("side", F.col("reach"))
    )
    sites = checkpoint_dataframe(
        with_initial_box(join_lookup(sites, bounds, group_cols), group_cols)
    )
    closest = find_closest_site_pairs(
        sites, find_candidate_box_pairs(sites, group_cols), longer_than=min_chord
    )
    return closest.drop("metres")


def nearest_stations(
    stations: DataFrame, k: int = 5, within: Sequence[str] = ()
) -> DataFrame:
    """Find each located station's ``k`` nearest neighbours, ranked by whole metres, then id.

    Neighbours must match on the ``within`` columns; there is no distance limit.

    Each site gets a radius guaranteed to contain ``k`` others and searches a grid whose resolution
    matches that radius: fine in dense areas, coarse in sparse ones. This keeps the candidates per
    site few at any density. Stations at the same site share one search. Below half a metre any
    number of stations may tie, so a bounding-box search finds the smallest ids instead.
    """
    site_cols = [*within, *AXES]
    points = checkpoint_dataframe(
        with_cartesian_coordinates(stations).select("station_id", *site_cols)
    )
    # Searches return k + 1 rows to allow for the self-match, so no site can contribute more.
    candidates = _top_n_per_group(points, site_cols, ["station_id"], k + 1)
    radius = f"coalesce(get(chords, {k}), {MAX_CHORD_KM}D)"
    probes, metrics = measured_snapshot(
        with_z_order_neighbour_chords(
            points.select(*site_cols).distinct(), each_way=k, within=within
        ).select(
            *site_cols,
            rounds_to_zero(radius).alias("is_crowded"),
            F.expr(f"{radius} + {TIE_KM}D AS reach"),
            F.expr("int(ceil(log(4, reach))) AS level"),
        ),
        levels=F.collect_set("level"),
        crowded=F.count_if("is_crowded"),
        sites=F.count("*"),
    )
    num_partitions = compute_num_partitions(
        stations.sparkSession, metrics["sites"] * (k + 1), NEIGHBOURS_PER_TASK
    )
    sparse_probes = probes.filter("NOT is_crowded")
    pairs = _find_pairs_within_radius(
        sparse_probes, candidates, metrics["levels"], within, num_partitions
    )
    if metrics["crowded"]:
        colocated = find_colocated_neighbours(
            probes.filter("is_crowded"), candidates, k + 1, within
        )
        pairs = pairs.unionByName(colocated)
    pairs = pairs.withColumn("metres", round_to_metres(F.col("distance")))
    nearest = _top_n_per_group(pairs, site_cols, ["metres", "neighbour_id"], k + 1)
    # The self-match is dropped, so decrement the rank of every neighbour that sorts after it.
    rank_sql = "place - int(metres > 0 OR neighbour_id > station_id) AS neighbour_rank"
    return (
        join_lookup(points, nearest, site_cols, "inner")
        .selectExpr(*within, "station_id", rank_sql, "neighbour_id", "distance")
        .filter(f"neighbour_id != station_id AND neighbour_rank <= {k}")
    )


def _find_pairs_within_radius(
    probes: DataFrame,
    stations: DataFrame,
    levels: Sequence[int],
    within: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Pair each probe with every station within ``reach``, as ``neighbour_id`` and ``distance``.

    Each probe searches the grid at its ``level``. If the probed cells are few enough to broadcast,
    a semi-join ensures that a station is shuffled only for the levels where its cell is probed.
    """
    grid_keys = [*within, "level"]
    cell_size = F.expr("pow(4, level)")
    probes = probes.withColumnsRenamed({axis: f"{axis}1" for axis in AXES}).withColumn(
        "side", cell_size
    )
    candidates = (
        add_column_suffix(stations.select("station_id", *within, *AXES), "2", within)
        .withColumn("level", F.explode(F.lit(list(levels)).cast("array<int>")))
        .withColumn("side", cell_size)
    )
    cells = (
        explode_cells_within_radius(probes, "{}1", "{}1")
        .select(*grid_keys, *CELL_COLUMNS)
        .distinct()
    )
    cell_lookup = Lookup(cells, cells.columns)
    if cell_lookup.is_small:
        candidates = cell_lookup.join(with_cell(candidates, "{}2"), "left_semi").drop(
            *CELL_COLUMNS
        )
    return grid_join(probes, candidates, grid_keys, num_partitions).selectExpr(
        *within,
        *[f"{axis}1 AS {axis}" for axis in AXES],
        "station_id2 AS neighbour_id",
        "distance",
    )


def _generate_unordered_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Generate each pair of stations once, with the smaller id first.

    Stations are hashed into buckets, and each bucket is joined with itself and all higher ones.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_buckets = math.isqrt(8 * num_partitions)
    low_df = left.selectExpr(
        "struct(*) AS a", f"pmod(hash(station_id1), {num_buckets}) AS low"
    )
    high_df = right.selectExpr(
        "struct(*) AS b", f"pmod(hash(station_id2), {num_buckets}) AS high"
    )
    low_df = low_df.selectExpr(
        "*", f"explode(sequence(low, {num_buckets - 1})) AS high"
    )
    high_df = high_df.selectExpr("*", "explode(sequence(0, high)) AS low")
    join_keys = ["low", "high"]
    joined = low_df.repartition(num_partitions, *join_keys).join(
        high_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    is_ordered = "a.station_id1 < b.station_id2"
    column_pairs = list(zip(left.columns, right.columns))
    return joined.filter(f"low < high OR {is_ordered}").selectExpr(
        *[
            f"if({is_ordered}, a.{col1}, b.{col2}) AS {col1}"
            for col1, col2 in column_pairs
        ],
        *[
            f"if({is_ordered}, b.{col2}, a.{col1}) AS {col2}"
            for col1, col2 in column_pairs
        ],
    )


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark prunes before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
