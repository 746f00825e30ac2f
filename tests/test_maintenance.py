"""Test that stored tables stay consistent after repeated, out-of-order and interrupted updates."""

from pathlib import Path

import pytest

from skyledger.maintenance import archive, intake, rainfall_figures, station_list
from skyledger.plans import loading, observations, temperature, updates
from skyledger.sources import stored_table
from skyledger.sources.stored_table import StoredTable
from tests.made_up import (
    create_df,
    collect_sorted_rows,
    format_station_line,
    update,
    write_tables,
)

DAILY_ROWS = [
    ("NZ1", "20150101", "PRCP", 1),
    ("NZ1", "20160101", "PRCP", 2),
    *[("NZ1", "20170101", "PRCP", 3)] * 2,
    ("NZ1", "UNKNOWN", "PRCP", 4),
    ("NZ1", None, "PRCP", 6),
]
UPDATE_ROWS = [
    update(5, 0, "upsert", "NZ1", "20170101", "PRCP", 50),
    update(4, 9, "upsert", "NZ1", "20170101", "PRCP", 40),
    update(3, 0, "delete", "NZ1", "20160101", "PRCP"),
    update(6, 0, "upsert", "NZ1", "UNKNOWN", "PRCP", 60),
    update(7, 0, "delete", "NZ1", None, "PRCP"),
    update(8, 0, "upsert", "NZ1", "20180101", "PRCP", None),
]
EXPECTED_MERGED_ROWS = [
    ("20150101", 1, None),
    ("20170101", 50, 5),
    ("20180101", None, 8),
    ("UNKNOWN", 60, 6),
    (None, 6, None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = archive.archive_table(spark, f"{tmp_path}/archive")
    archive.overwrite_archive(table, create_df(spark, "daily", DAILY_ROWS))
    return table


def merge(table, update_rows):
    archive.merge_updates(table, create_df(table.spark, "daily_updates", update_rows))


def content(table):
    return collect_sorted_rows(
        archive.read_current_observations(table).select(
            "date", "element_value", "update_id"
        )
    )


def test_merge_appends_changes_and_compaction_rewrites_only_affected_years(table):
    initial_paths = table.current_paths()
    unaffected_paths = table.current_paths([2015])
    for _ in range(2):
        merge(table, UPDATE_ROWS)
        assert content(table) == EXPECTED_MERGED_ROWS
        assert (table.current_paths(), table.additions().count()) == (initial_paths, 4)

    archive.compact_archive(table)
    assert content(table) == EXPECTED_MERGED_ROWS
    assert table.current_paths([2015]) == unaffected_paths

    compacted_paths = table.current_paths()
    merge(table, UPDATE_ROWS)
    assert (table.current_paths(), table.addition_paths()) == (compacted_paths, [])


def test_merge_ignores_late_arriving_stale_updates(table):
    merge(table, UPDATE_ROWS)
    stale_updates = [
        update(1, 99, "upsert", "NZ1", "20160101", "PRCP", 10),
        update(2, 99, "delete", "NZ1", "20170101", "PRCP"),
    ]
    merge(table, stale_updates)
    assert content(table) == EXPECTED_MERGED_ROWS

    merge(table, [update(9, 99, "upsert", "NZ1", "20160101", "PRCP", 90)])
    assert ("20160101", 90, 9) in content(table)


def test_interrupted_merge_preserves_data_and_can_be_retried(table, power_cut):
    initial_rows = content(table)
    with power_cut("before"):
        merge(table, UPDATE_ROWS)
    assert content(table) == initial_rows
    merge(table, UPDATE_ROWS)
    assert content(table) == EXPECTED_MERGED_ROWS


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    schema = "year int, x int"
    table = StoredTable(spark, str(tmp_path), schema, by_year=True)
    with pytest.raises(ValueError, match="year=2001"):
        table.replace(create_df(spark, schema, [(2000, 1), (2001, 2)]), years=[2000])
    assert not table.exists()
    assert table.read().count() == 0


def test_refresh_can_empty_a_partition_and_skips_unaffected_ones(spark, tmp_path):
    daily_df = create_df(spark, "daily", DAILY_ROWS)
    stations_df = create_df(spark, "stations", [("NZ1",)])
    stats_table = rainfall_figures.rainfall_stats_table(spark, str(tmp_path))
    rainfall_figures.rebuild_rainfall_stats(stats_table, daily_df, stations_df)
    unaffected_paths = stats_table.current_paths([2015])
    for _ in range(2):
        updates_df = create_df(spark, "daily_updates", UPDATE_ROWS)
        rainfall_figures.refresh_rainfall_stats(
            stats_table, daily_df, updates_df, stations_df
        )
        yearly_stats = collect_sorted_rows(
            stats_table.read().select("year", "num_values", "avg_rain")
        )
        assert yearly_stats == [
            (2015, 1, 1),
            (2017, 1, 50),
            (2018, 0, None),
            (None, 2, 33),
        ]
    assert stats_table.current_paths([2015]) == unaffected_paths


@pytest.mark.parametrize(
    "job", [updates.refresh_yearly_rainfall, loading.run_full_analysis]
)
def test_rerun_returns_same_rows_without_writing(spark, sample_dir, tmp_path, job):
    def get_file_mtimes():
        source_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob("sources-*")
        return {
            path: path.stat().st_mtime_ns
            for path in [*tmp_path.rglob("*"), *source_paths]
        }

    first_run_rows = collect_sorted_rows(job(spark, sample_dir, str(tmp_path)))
    mtimes = get_file_mtimes()
    assert collect_sorted_rows(job(spark, sample_dir, str(tmp_path))) == first_run_rows
    assert get_file_mtimes() == mtimes


def test_station_merge_is_idempotent_and_quarantines_conflicts(spark, tmp_path):
    conflicting_lines = [
        format_station_line(name, lat)
        for name in ("new-torn", "torn")
        for lat in (7.0, 8.0)
    ]
    lines = [
        format_station_line(name, 1.0) for name in ("same", "same", "moved", "new")
    ] + conflicting_lines
    tables = {
        "stations": [("same", 1.0), ("moved", 2.0), ("gone", 3.0), ("torn", 4.0)],
        "station_lines": [(line,) for line in lines],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = f"{tmp_path}/out"

    def merge_and_get_statuses():
        report_df = updates.merge_station_edition(spark, data_dir, output_dir)
        return dict(report_df.select("station_id", "status").collect())

    stable_statuses = {
        "same": "unchanged",
        "gone": "absent",
        "torn": "conflict",
        "new-torn": "conflict",
    }
    assert merge_and_get_statuses() == stable_statuses | {
        "moved": "changed",
        "new": "added",
    }
    assert merge_and_get_statuses() == stable_statuses | {
        "moved": "unchanged",
        "new": "unchanged",
    }
    stations_df = station_list.station_table(spark, f"{output_dir}/stations").read()
    latitudes = dict(stations_df.select("station_id", "latitude").collect())
    assert latitudes == {"same": 1, "moved": 1, "new": 1, "gone": 3, "torn": 4}
    conflicts_df = station_list.conflict_table(spark, f"{output_dir}/conflicts").read()
    assert [line for _, line in collect_sorted_rows(conflicts_df)] == conflicting_lines


def test_rerunning_validation_does_not_duplicate_rows(spark, tmp_path):
    # Synthetic lines, each of which fails a different validation check.
    rejection_reasons = {
        " ": "blank",
        "NZ1,20170101,PRCP,1,,,": "field_count",
        "NZ1,,PRCP,x,,,,": "missing_key",
        "ZZ9,20170229,PRCP,x,,,,": "bad_date",
        "ZZ9,20170228,PRCP,1.,,,,": "bad_value",
        "nz1,20170228,PRCP,1,,,,": "unknown_station",
    }
    lines = [
        ("2017.csv.gz", line)
        for line in ["NZ1,20161231,TMIN,-1.5,,X,A,0700", *rejection_reasons]
    ]
    data_dir = write_tables(
        tmp_path / "data", {"stations": [("NZ1",)], "daily_lines": lines}
    )
    for _ in range(2):
        loading.validate_and_store_archive(spark, data_dir, f"{tmp_path}/out")

    accepted = intake.accepted_table(spark, f"{tmp_path}/out/accepted")
    assert collect_sorted_rows(accepted.read()) == [
        ("NZ1", "20161231", "TMIN", -1.5, None, "X", "A", "0700", 2016)
    ]
    quarantine = intake.quarantine_table(spark, f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine.read()) == [
        ("2017.csv.gz", *row) for row in sorted(rejection_reasons.items())
    ]


def test_split_core_observations_writes_rows_unchanged(spark, tmp_path):
    rows = [
        ("a", "x", element, 1.0, "T", "X", "A", "0700")
        for element in ("TMIN", "tmin", None)
    ]
    data_dir = write_tables(tmp_path / "data", {"daily": rows * 2})
    observations.split_core_observations(spark, data_dir, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/core")) == [rows[0]] * 2
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/other"))
        == [rows[1]] * 2
    )


def test_station_day_table_is_partitioned_by_year(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"daily": DAILY_ROWS})
    temperature.station_day_table(spark, data_dir, f"{tmp_path}/out")
    partition_dirs = sorted(path.name for path in tmp_path.glob("out/year=*"))
    assert partition_dirs == ["year=2015", "year=2016", "year=2017"]


def test_writer_cleans_up_only_its_own_superseded_revisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "GRACE_COMMITS", 2)
    schema = "value int, year int"
    previous_writer, table = (
        StoredTable(spark, str(tmp_path), schema, by_year=True) for _ in range(2)
    )
    previous_writer.replace(create_df(spark, schema, [(1, 2016)]))
    table.replace(create_df(spark, schema, [(2, 2015), (2, 2016)]))
    snapshots = {}
    for value in range(3, 9):
        table.replace(create_df(spark, schema, [(value, 2016)]), [2016])
        snapshots[value] = table.read()

    remaining_revisions = sorted(
        path.name.split("_")[0] for path in tmp_path.glob("revision=*")
    )
    assert remaining_revisions == [
        f"revision={revision}" for revision in (1, 2, 6, 7, 8)
    ]
    assert collect_sorted_rows(snapshots[6]) == [(2, 2015), (6, 2016)]
    assert collect_sorted_rows(table.read()) == [(2, 2015), (8, 2016)]
