"""Closest-pair search that prunes bounding boxes instead of comparing all pairs of points.

A radius join produces every close pair, which is quadratic in dense areas. Most of those pairs
can be skipped when only the closest pair, or the existence of one, is needed. This module uses the
dual-tree method of Gray and Moore (2001), evaluated one level at a time with joins:

1. Points are grouped into boxes. Each box has its bounding corners, its point count (``size``)
   and a representative point (``lead``), the one with the smallest station id.
2. For a pair of boxes, the two representatives form a candidate pair, and the minimum distance
   between the boxes is a lower bound for every other pair.
3. Box pairs that cannot improve on the best candidate are pruned. The remaining boxes are split,
   and the search repeats on their children. Small boxes split directly into single points.

Typical station lists need one split, and dense clusters a few more. The same boxes are used to
break nearest-neighbour ties by station id when many neighbours are equally close.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import AXES, chord_sql, chord_to_km
from skyledger.operators.joins import join_lookup, get_shuffle_partitions
from skyledger.spatial.grid import CELL_COLUMNS, with_cell, explode_cells_within_radius
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

# Pairs are sorted by whole metres, so a pair up to this much farther apart may still rank first.
TIE_KM = 0.001

SMALL_BOX = 32
SPLITS_PER_AXIS = 4

# Must be a power of two, so that a point and its cell round to the same block.
CUBES_PER_BLOCK_SIDE = 8


def _euclidean_norm_sql(delta: str) -> str:
    return f"sqrt({' + '.join(f'{delta} * {delta}'.format(axis) for axis in AXES)})"


# Chord lengths between boxes a and b: lower bound, upper bound, and between their representatives.
_GAP = _euclidean_norm_sql(
    "greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)"
)
_SPAN = _euclidean_norm_sql("greatest(a.high.{0} - b.low.{0}, b.high.{0} - a.low.{0})")
_LEADS = chord_sql("a.lead.{}", "b.lead.{}")

# True if either box contains points other than its representative.
_IS_COARSE = "a.size > 1 OR b.size > 1"


def round_to_metres(km: Column) -> Column:
    """Round a distance in km to whole metres, the precision used to rank pairs."""
    return F.floor(km * 1000 + 0.5)


def rounds_to_zero(chord: str) -> Column:
    """Return whether a chord corresponds to a distance of less than half a metre."""
    return round_to_metres(chord_to_km(chord)) == 0


def deduplicate_sites(points: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points by location, keeping the smallest station id."""
    return points.groupBy(*within, *AXES).agg(F.min("station_id").alias("station_id"))


def with_initial_box(points: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Assign each point its initial ``box``, the grid cell of width ``side`` that contains it."""
    return with_cell(points).withColumn("box", F.concat_ws(" ", *CELL_COLUMNS, *within))


def find_candidate_box_pairs(
    sites: DataFrame, within: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return each unordered pair ``a``, ``b`` of initial boxes that may be within ``reach``.

    Self-pairs are included. Each box has few matches, because the join is on cells, not points.
    The join key is a block of cells, so a box is shuffled about twice, not once per cell in range.

    ``extra_aggs`` are aggregates over each box's sites, returned with the suffixes 1 and 2.
    """
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    boxes = _aggregate_boxes(
        sites, [*within, "reach", "side", *CELL_COLUMNS], *aggregates
    )
    cell = f"struct({', '.join(CELL_COLUMNS)})"
    block = [
        f"floor({axis} / {CUBES_PER_BLOCK_SIDE}) AS {axis}" for axis in CELL_COLUMNS
    ]
    a_cols, b_cols = (
        [f"{name} AS {name}{suffix}" for name in extra_aggs] for suffix in "12"
    )
    probes = boxes.selectExpr(
        *within,
        "reach",
        f"side * {CUBES_PER_BLOCK_SIDE} AS side",
        f"struct({', '.join(block)}) AS home",
        f"{cell} AS cube_a",
        "summary AS a",
        *a_cols,
    )
    candidates = boxes.selectExpr(
        *within, f"{cell} AS cube_b", *block, "summary AS b", *b_cols
    )
    return (
        explode_cells_within_radius(probes, "a.low.{}", "a.high.{}")
        .filter(f"{cell} >= home")
        .join(candidates, [*within, *CELL_COLUMNS])
        .filter(f"{_GAP} <= reach AND ({cell} > home OR cube_a <= cube_b)")
        .select(
            *within,
            "reach",
            "a",
            "b",
            *[name + suffix for name in extra_aggs for suffix in "12"],
        )
    )


def find_closest_site_pairs(
    sites: DataFrame,
    box_pairs: DataFrame,
    longer_than: float = -1.0,
    any_pair: bool = False,
) -> DataFrame:
    """Return the closest pair of sites for each group that has a qualifying pair.

    ``sites`` comes from :func:`with_initial_box`, and ``box_pairs`` from
    :func:`find_candidate_box_pairs`. Columns of ``box_pairs`` other than ``reach``, ``a`` and ``b``
    are the grouping keys. A pair qualifies if its chord is greater than ``longer_than`` and at most
    ``reach``. Pairs are ranked by ``metres``, ``station_id1`` and ``station_id2``; with
    ``any_pair``, a group's search stops as soon as a qualifying pair is found.
    """
    group_cols = [name for name in box_pairs.columns if name not in ("reach", "a", "b")]
    lead_pair = F.struct(
        *_sort_key(_LEADS), chord_to_km(_LEADS).alias("distance")
    ).alias("pair")
    may_improve = F.isnull("metres")
    if not any_pair:
        lower_bound = F.struct(*_sort_key(f"greatest({_GAP}, {longer_than}D)"))
        may_improve |= lower_bound < F.struct("metres", "station_id1", "station_id2")

    candidate_dfs = []
    while True:
        box_pairs, splittable_metrics = measured_snapshot(
            box_pairs.filter(f"{_GAP} <= reach AND {_SPAN} > {longer_than}D"),
            count=F.count_if(F.expr(_IS_COARSE)),
        )
        qualifying_pairs = box_pairs.filter(
            f"{_LEADS} <= reach AND {_LEADS} > {longer_than}D"
        )
        candidate_dfs.append(qualifying_pairs.select(*group_cols, lead_pair))
        best_pairs = (
            reduce(DataFrame.union, candidate_dfs)
            .groupBy(*group_cols)
            .agg(F.min("pair").alias("best"))
            .select(*group_cols, "best.*")
        )
        if not splittable_metrics["count"]:
            return best_pairs

        unresolved, unresolved_metrics = measured_snapshot(
            join_lookup(box_pairs.filter(_IS_COARSE), best_pairs, group_cols)
            .filter(may_improve)
            .selectExpr(
                *group_cols, f"least(reach, distance + {TIE_KM}D) AS reach", "a", "b"
            ),
            count=F.count("*"),
        )
        if not unresolved_metrics["count"]:
            return best_pairs
        sites = checkpoint_dataframe(
            _split_boxes(sites, unresolved.selectExpr("inline(array(a, b))"))
        )
        box_pairs = _expand_to_child_pairs(
            unresolved, _aggregate_boxes(sites, ["parent"])
        )


def find_colocated_neighbours(
    probes: DataFrame, stations: DataFrame, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Find the ``n`` smallest station ids less than half a metre from each probe.

    Probes must be distinct points. Returns their coordinates, ``neighbour_id`` and ``distance``.
    Each probe's boxes are sorted by representative id and pruned after the ``n``-th co-located
    representative. Only the few remaining boxes are split, however many stations are co-located.
    """
    probe_cols = [*within, *AXES]
    grid_params = {"reach": F.lit(TIE_KM / 2), "side": F.lit(TIE_KM)}
    frontier = explode_cells_within_radius(
        probes.select(*probe_cols).withColumns(grid_params), "{}", "{}"
    )
    frontier = frontier.select(
        *probe_cols, F.concat_ws(" ", *CELL_COLUMNS, *within).alias("parent")
    )
    probed_boxes = frontier.selectExpr("parent AS box").distinct()
    sites = with_initial_box(stations.withColumns(grid_params), within)
    sites = checkpoint_dataframe(join_lookup(sites, probed_boxes, ["box"], "left_semi"))
    boxes = _aggregate_boxes(sites, within).select(*within, "summary.*")

    min_chord = _euclidean_norm_sql("greatest({0} - b.high.{0}, b.low.{0} - {0}, 0)")
    lead_chord = chord_sql("{}", "b.lead.{}")
    probe_window = Window.partitionBy(*probe_cols).orderBy("b.lead.station_id")
    preceding_rows = probe_window.rowsBetween(Window.unboundedPreceding, -1)
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    while True:
        sites = checkpoint_dataframe(_split_boxes(sites, boxes, within))
        child_boxes = _aggregate_boxes(sites, [*within, "parent"]).withColumnRenamed(
            "summary", "b"
        )
        candidates, splittable_metrics = measured_snapshot(
            join_lookup(
                frontier.repartition(num_partitions, *probe_cols),
                child_boxes,
                [*within, "parent"],
                "inner",
            )
            .filter(rounds_to_zero(min_chord))
            .select(
                *probe_cols,
                "b",
                F.count_if(rounds_to_zero(lead_chord))
                .over(preceding_rows)
                .alias("ahead"),
            )
            .filter(F.col("ahead") < n),
            count=F.count_if(F.col("b.size") > 1),
        )
        if not splittable_metrics["count"]:
            neighbour_id = F.col("b.lead.station_id").alias("neighbour_id")
            return candidates.select(
                *probe_cols, neighbour_id, chord_to_km(lead_chord).alias("distance")
            )
        frontier = candidates.selectExpr(*probe_cols, "b.box AS parent")
        boxes = candidates.select(*within, "b.*")


def _sort_key(chord: str) -> list[Column]:
    """Build the sort key for a box pair's representatives, using ``chord`` as their distance."""
    return [
        round_to_metres(chord_to_km(chord)).alias("metres"),
        F.expr("least(a.lead.station_id, b.lead.station_id) AS station_id1"),
        F.expr("greatest(a.lead.station_id, b.lead.station_id) AS station_id2"),
    ]


def _aggregate_boxes(
    sites: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    def corner_sql(agg_func: str) -> str:
        return f"struct({', '.join(f'{agg_func}({axis}) AS {axis}' for axis in AXES)})"

    summary_sql = f"""struct(
        box, count(*) AS size, min(struct(station_id, x, y, z)) AS lead,
        {corner_sql("min")} AS low, {corner_sql("max")} AS high) AS summary"""
    return (
        sites.groupBy("box", *group_cols)
        .agg(F.expr(summary_sql), *extra_aggs)
        .drop("box")
    )


def _split_boxes(
    sites: DataFrame, boxes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign the sites in ``boxes`` to child boxes, recording the previous box as ``parent``."""
    extent = f"greatest({', '.join(f'high.{axis} - low.{axis}' for axis in AXES)})"
    parents = boxes.selectExpr(
        *within,
        "box",
        "size",
        "lead.station_id AS lead_id",
        f"{extent} AS extent",
        *[f"low.{axis} AS low_{axis}" for axis in AXES],
    ).distinct()
    bins = [
        f"least(floor(({axis} - low_{axis}) / extent * {SPLITS_PER_AXIS}), {SPLITS_PER_AXIS - 1})"
        for axis in AXES
    ]
    child_id = f"if(size <= {SMALL_BOX}, '=' || station_id, concat({', '.join(bins)}, lead_id))"
    return join_lookup(sites, parents, [*within, "box"], "inner").selectExpr(
        *within, "station_id", *AXES, "box AS parent", f"{child_id} AS box"
    )


def _expand_to_child_pairs(box_pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each box pair into its child pairs, repartitioning to spread the join fan-out."""
    return (
        box_pairs.selectExpr("* EXCEPT (a)", "a.box AS parent_a", "b.box AS parent_b")
        .join(child_boxes.toDF("parent_a", "a"), "parent_a")
        .filter(f"{_GAP} <= reach")
        .drop("b")
        .repartition(get_shuffle_partitions(child_boxes.sparkSession), "parent_b")
        .join(child_boxes.toDF("parent_b", "b"), "parent_b")
        .filter("parent_a != parent_b OR a.box <= b.box")
        .select(*box_pairs.columns)
    )
