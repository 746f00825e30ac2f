"""Detect and correct breaks in temperature series caused by instrument or site changes.

Neighbouring stations have similar weather, so their daily temperature difference is stable unless
something changed at one of them. Based on the pairwise method of Menne and Williams (2009):

1. Compare each station with every station that is among its nearest reporting neighbours in any
   month, over all days they have in common. The station's own series is one additional comparison.
2. At the start of every month, fit a step change and an annual harmonic to each comparison. Sparse
   data, a distant neighbour or a record too short to estimate seasonality only increase the step's
   standard error, so no month or neighbour has to be excluded.
3. A change at a neighbour affects only one comparison. A step is therefore attributed to the
   station if it is significant in one comparison, a second supports it, and the comparisons other
   than the strongest estimate more than half of its size.
4. Report the strongest candidate month within the surrounding window as the break.

Earlier months are then adjusted to the level of the current instrument. Daily temperature is the
midpoint of the QC-passed minimum and maximum, in tenths of a degree.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import many_to_many_join
from skyledger.operators.sizing import compute_num_partitions
from skyledger.operators.station_days import (
    MAX_DAYS_PER_MONTH,
    collect_daily_max_array,
    station_days,
)
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.spatial.distances import nearest_stations
from skyledger.spatial.grid import select_station_points, with_spatial_partition
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

# Target number of station-months per region. Each region is processed by one task.
MONTHS_PER_REGION = 15_000

# Window and grouping keys include the region to reuse its partitioning and avoid extra shuffles.
_STATION = ("region", "station_id")
_PAIR = (*_STATION, "neighbour_id", "is_near")

# Sufficient statistics for the fit. d is the difference; c and s are the annual cosine and sine.
_PRODUCTS = ("dd", "cc", "ss", "cs", "cd", "sd")
_SUMS = {
    "n": "count(*)",
    **{term: f"sum({term})" for term in "dcs"},
    **{product: f"sum({product[0]} * {product[1]})" for product in _PRODUCTS},
    "jumps": "count(jump)",
    "jj": "coalesce(sum(jump * jump), 0)",
    "months": "1",
    "mm": "sum(d) * avg(d)",
}


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Parameters and thresholds for break detection."""

    neighbours: int = 8
    """Number of nearest neighbours selected per station and month."""
    max_km: float = 1200.0
    """More distant neighbours differ in climate, so they can support but not establish a break."""
    window_months: int = 36
    """Months tested on each side. Breaks must be further apart than this to be distinguished."""
    same_season_days: float = 4.0
    """Weight, in days, of the prior that two stations have the same seasonal cycle."""
    min_t: float = 4.5
    """Minimum t-statistic for a step to be significant."""
    min_supporting_t: float = 2.5
    """Minimum t-statistic for a comparison to support a step."""
    min_shift: float = 3.0
    """Minimum absolute step size. Smaller steps are ignored."""


def detect_breaks(
    daily: DataFrame,
    stations: DataFrame,
    test: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Return each break's ``shift`` and the first ``year`` and ``month`` at the new level."""
    breaks = _compute_break_statistics(
        _build_monthly_series(daily), stations, test
    ).filter("shift IS NOT NULL")
    return _with_year_and_month(breaks).select(
        "station_id", "year", "month", "shift", "num_neighbours", "num_agreeing"
    )


def homogenize(
    daily: DataFrame,
    stations: DataFrame,
    test: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Return every monthly mean with its ``adjustment`` and ``adjusted_temp``.

    ``shift`` is the size of a break in its first month, and null otherwise. ``num_neighbours``
    counts the comparisons available to test the month; if it is 0, a break cannot be detected.
    """
    months = _build_monthly_series(daily)
    later_months_window = (
        Window.partitionBy("station_id")
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_year_and_month(months)
        .join(
            _compute_break_statistics(months, stations, test),
            ["station_id", "time"],
            "left",
        )
        .withColumn(
            "adjustment",
            F.coalesce(F.sum("shift").over(later_months_window), F.lit(0.0)),
        )
        .selectExpr(
            "station_id",
            "year",
            "month",
            "mean_temp",
            "adjustment",
            "mean_temp + adjustment AS adjusted_temp",
            "shift",
            "coalesce(num_neighbours, 0) AS num_neighbours",
        )
    )


def _build_monthly_series(daily: DataFrame) -> DataFrame:
    """Return the ``temps`` array and ``mean_temp`` per station and month index (``time``)."""
    return checkpoint_dataframe(
        station_days(daily, TEMPERATURE_ELEMENTS)
        .selectExpr("station_id", "obs_date", "(tmax + tmin) / 2 AS temp")
        .dropna()
        # Repartition first: a month spans many tasks, each of which would shuffle a sparse array.
        .repartition("station_id")
        .groupBy(
            "station_id", F.expr("12 * year(obs_date) + month(obs_date) - 1 AS time")
        )
        .agg(
            collect_daily_max_array("temp").alias("temps"),
            F.avg("temp").alias("mean_temp"),
        )
    )


def _with_year_and_month(months: DataFrame) -> DataFrame:
    return months.selectExpr("*", "int(time div 12) AS year", "time % 12 + 1 AS month")


def _compute_break_statistics(
    months: DataFrame, stations: DataFrame, test: BreakDetectionConfig
) -> DataFrame:
    """Return test results for each testable station-month. ``shift`` is set only at breaks."""
    month_window = Window.partitionBy(*_STATION, "time")

    def weighted_step_sql(condition: str) -> str:
        weight = f"if({condition}, 1 / variance, NULL)"
        return f"sum({weight} * step) / sum({weight})"

    monthly_stats = (
        _steps(
            _aggregate_pair_statistics(
                months, stations, _find_neighbours(months, stations, test)
            ),
            test,
        )
        .withColumn("t", F.col("t") * F.signum(F.sum("t").over(month_window)))
        .withColumn("best_t", F.max("t").over(month_window))
        .groupBy(*_STATION, "time")
        .agg(
            F.expr("count_if(is_near) AS num_neighbours"),
            F.expr(f"count_if(t >= {test.min_supporting_t}) AS num_agreeing"),
            F.expr(f"bool_or(is_near AND t >= {test.min_t}) AS is_clear"),
            F.expr(f"{weighted_step_sql(f't >= {test.min_supporting_t}')} AS step"),
            F.expr(f"{weighted_step_sql('t < best_t')} AS others_step"),
            F.expr("sum(t / sqrt(variance)) / sqrt(sum(1 / variance)) AS strength"),
        )
    )
    is_confirmed = F.expr(
        f"is_clear AND num_agreeing >= 2 AND abs(step) >= {test.min_shift}"
        " AND try_divide(others_step, step) > 0.5"
    )
    time_window = Window.partitionBy(*_STATION).orderBy("time")
    # Months adjacent to a step pick up part of its signal, so only local maxima are candidates.
    is_peak = F.col("strength") == F.max("strength").over(
        time_window.rowsBetween(-3, 3)
    )
    search_window = time_window.rangeBetween(-test.window_months, test.window_months)
    is_strongest = F.col("claim") == F.max("claim").over(search_window)
    return (
        monthly_stats.withColumn(
            "claim", F.when(is_confirmed & is_peak, F.struct("strength", "time"))
        )
        .withColumn("shift", F.when(is_strongest, F.col("step")))
        .select("station_id", "time", "shift", "num_neighbours", "num_agreeing")
    )


def _find_neighbours(
    months: DataFrame, stations: DataFrame, test: BreakDetectionConfig
) -> DataFrame:
    """Pair each station with every ``neighbour_id`` that is among its nearest in any month."""
    positions = stations.select("station_id", "latitude", "longitude")
    reporting = months.select("station_id", "time").join(positions, "station_id")
    nearest = nearest_stations(reporting, test.neighbours, within=["time"])
    is_near = (F.col("distance") <= test.max_km).alias("is_near")
    return checkpoint_dataframe(
        nearest.select("station_id", "neighbour_id", is_near).distinct()
    )


def _join_neighbour_months(
    months: DataFrame, stations: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Join each station's monthly ``temps`` with those of each neighbour (``theirs``).

    An extra row with a null ``neighbour_id`` compares the station's own series with zeros.

    Nearby stations share most of their neighbours, so each series is shuffled once to each region
    that needs it and paired locally. The size of a series is bounded by its date range.
    """
    by_station = months.groupBy("station_id")
    time_ranges, metrics = measured_snapshot(
        by_station.agg(
            F.expr("min(time) since"), F.expr("max(time) until"), F.expr("count(*) n")
        ),
        months=F.sum("n"),
    )
    num_regions = compute_num_partitions(
        months.sparkSession, metrics["months"] or 0, MONTHS_PER_REGION
    )
    points = select_station_points(stations).dropDuplicates(["station_id"])
    series_requests = (
        neighbours.unionByName(
            time_ranges.select("station_id"), allowMissingColumns=True
        )
        .join(
            with_spatial_partition(
                time_ranges.join(points, "station_id", "left"), num_regions
            ),
            "station_id",
        )
        .groupBy("region", F.coalesce("neighbour_id", "station_id").alias("source"))
        .agg(
            F.expr("collect_list(struct(station_id, is_near, since, until)) AS askers")
        )
    )
    series = by_station.agg(F.collect_list(F.struct("time", "temps"))).toDF(
        "source", "series"
    )
    own_temps = F.first(
        F.when(F.isnull("neighbour_id"), F.col("temps")), ignorenulls=True
    )
    return (
        many_to_many_join(series, series_requests, ["source"])
        .repartitionById(num_regions, "region")
        .selectExpr("region", "source", "askers", "inline(series)")
        .selectExpr("* EXCEPT (askers)", "inline(askers)")
        .filter("time BETWEEN since AND until")
        .withColumn("neighbour_id", F.nullif("source", "station_id"))
        .select(
            *_PAIR,
            "time",
            F.col("temps").alias("sent"),
            own_temps.over(Window.partitionBy(*_STATION, "time")).alias("own"),
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            *_PAIR,
            "time",
            "own AS temps",
            f"if(neighbour_id IS NULL, array_repeat(0D, {MAX_DAYS_PER_MONTH}), sent) AS theirs",
        )
    )


def _aggregate_pair_statistics(
    months: DataFrame, stations: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Sum the fit statistics over common days per station, neighbour and month.

    Many stations may share the same neighbour.
    """
    angle = f"2 * pi() * (time % 12 + day / {MAX_DAYS_PER_MONTH}) / 12"
    return (
        _join_neighbour_months(months, stations, neighbours)
        .selectExpr("*", f"explode(sequence(0, {MAX_DAYS_PER_MONTH - 1})) AS day")
        .selectExpr(
            *_PAIR,
            "time",
            "temps[day] - theirs[day] AS d",
            "d - (get(temps, day - 1) - get(theirs, day - 1)) AS jump",
            f"cos({angle}) AS c",
            f"sin({angle}) AS s",
        )
        .filter("d IS NOT NULL")
        .groupBy(*_PAIR, "time")
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in _SUMS.items()])
    )


def _steps(comparisons: DataFrame, test: BreakDetectionConfig) -> DataFrame:
    """Estimate the ``step``, its ``variance`` and its ``t`` statistic per comparison and month."""
    keys = [*_PAIR, "time"]
    time_window = Window.partitionBy(*_PAIR).orderBy("time")
    side_windows = (
        time_window.rangeBetween(-test.window_months, -1),
        time_window.rangeBetween(0, test.window_months - 1),
    )
    sum_columns = [
        F.sum(name).over(side_windows[side]).alias(f"{name}{side}")
        for name in _SUMS
        for side in (0, 1)
    ]
    # The two levels and the harmonic use four degrees of freedom; the rest estimate the noise.
    window_sums = comparisons.select(*keys, *sum_columns).filter("n0 + n1 > 6")
    centred = window_sums.selectExpr(
        *keys,
        "n0 + n1 - 6 AS spare_days",
        "greatest(months0 + months1 - 4, 0) AS spare_months",
        "mm0 - d0 * d0 / n0 + mm1 - d1 * d1 / n1 AS mm",
        "1 / n0 + 1 / n1 AS scarcity",
        "try_divide(jj0 + jj1, jumps0 + jumps1) AS jj",
        *[f"{term}1 / n1 - {term}0 / n0 AS {term}" for term in "dcs"],
        *[
            f"{a}{b}0 - {a}0 * {b}0 / n0 + {a}{b}1 - {a}1 * {b}1 / n1 AS {a}{b}"
            for a, b in _PRODUCTS
        ],
    ).withColumns({name: F.col(name) + test.same_season_days for name in ("cc", "ss")})
    return centred.selectExpr(
        *keys,
        "cc * ss - cs * cs AS determinant",
        "(cd * ss - sd * cs) / determinant AS cos_term",
        "(sd * cc - cd * cs) / determinant AS sin_term",
        "d - cos_term * c - sin_term * s AS step",
        "cos_term * cd + sin_term * sd AS seasonal",
        # The lower bound keeps the statistic finite when the two series are identical.
        "greatest((dd - seasonal) / spare_days, 1) AS daily_noise",
        # Autocorrelation reduces the effective sample size. Estimate it from day-to-day differences
        # or, given at least six months or so, from the excess variance of the monthly means.
        "daily_noise * (try_divide(4 * daily_noise, jj) - 1) AS lasting_noise",
        "(mm - seasonal + 6 * daily_noise) / (spare_months + 6) AS monthly_noise",
        "(c * c * ss - 2 * c * s * cs + s * s * cc) / determinant AS season_doubt",
        "greatest(daily_noise, lasting_noise, monthly_noise) * (scarcity + season_doubt) variance",
        "step / sqrt(variance) AS t",
    )
