"""Tests for CSV export contents and overwrite protection."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyledger.analysis import run_analysis
from skyledger.plans.catalog import JOBS
from skyledger.sources import exports
from tests.made_up import create_df, collect_sorted_rows

EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "Tōkyō",
    "#1",
    "a\nb",
    "a\r\nb",
]

# RawLocalFileSystem (no checksums) supports native file concatenation, like HDFS.
CONCAT_FILE_SYSTEM_CONFIG = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_csv_rows(directory, single_file=False):
    files = sorted(Path(directory).glob("*.csv"))
    assert len(files) == 1 or not single_file
    assert Path(directory, "_SUCCESS").exists()
    rows = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


def read_file_contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("write", [exports.write_csv, exports.write_single_csv])
@pytest.mark.parametrize("header", [False, True])
def test_export_round_trips_edge_case_strings(spark, tmp_path, write, header):
    rows = [(name, index / 3) for index, name in enumerate(EDGE_CASE_NAMES)] + [
        (None, None)
    ]
    df = create_df(spark, "name string, value double", rows)
    path = f"{tmp_path}/export"
    write(df, path, header=header)
    assert collect_sorted_rows(
        exports.read_export(spark, path, df.schema, header)
    ) == collect_sorted_rows(df)
    assert exports.count_export_rows(spark, path, header).first().num_rows == len(rows)


@pytest.mark.parametrize(
    "file_system", [{}, CONCAT_FILE_SYSTEM_CONFIG], ids=["copy", "concat"]
)
def test_merges_part_files_into_single_sorted_file(
    spark, settings, many_tasks, tmp_path, file_system
):
    numbers = spark.range(5000, numPartitions=4)
    with settings(file_system):
        exports.write_single_csv(
            numbers, f"{tmp_path}/out", [F.desc("id")], header=True
        )
    expected = [["id"], *([str(number)] for number in reversed(range(5000)))]
    assert read_csv_rows(tmp_path / "out", single_file=True) == expected


def test_row_count_check_raises_on_incomplete_export(spark, tmp_path):
    exports.write_csv(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(exports.IncompleteExportError, match="3 rows instead of 4"):
        exports.check_row_count(spark, f"{tmp_path}/out", 4)


@pytest.mark.parametrize(
    "name, single_file",
    [
        ("build_enriched_stations", True),
        ("export_country_station_counts", False),
        ("export_state_station_counts", False),
        ("export_station_pair_distances", True),
        ("export_country_temperatures", False),
        ("export_total_country_rainfall", True),
        ("export_yearly_country_rainfall", True),
    ],
)
def test_job_exports_result_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, snapshot_plans, name, single_file
):
    output = f"{tmp_path}/out"
    result = JOBS[name](spark, sample_dir, output).drop("rain_rank")
    assert len(read_csv_rows(output, single_file)) == result.count() > 0
    assert collect_sorted_rows(
        exports.read_export(spark, output, result.schema)
    ) == collect_sorted_rows(result)

    original_contents = read_file_contents(output)
    snapshot_plans.clear()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        JOBS[name](spark, sample_dir, output)
    assert read_file_contents(output) == original_contents
    assert snapshot_plans == []


@pytest.mark.parametrize("one_file", [True, False])
def test_distances_are_exported_in_ascending_order(
    spark, sample_dir, tmp_path, many_tasks, snapshot_plans, one_file
):
    JOBS["export_station_pair_distances"](
        spark, sample_dir, f"{tmp_path}/out", one_file=one_file
    )
    distances = [float(row[-1]) for row in read_csv_rows(tmp_path / "out")]
    assert distances == sorted(distances)
    assert (len(list(tmp_path.glob("out/*.csv"))) == 1) == one_file
    assert snapshot_plans == []


def test_rainfall_is_exported_in_descending_order(spark, sample_dir, tmp_path):
    JOBS["export_trimmed_country_rainfall"](spark, sample_dir, str(tmp_path))
    header, *trimmed = read_csv_rows(tmp_path / "trimmed", single_file=True)
    assert header == ["country_code", "country_name", "mean_yearly_rain"]
    for rows in (trimmed, read_csv_rows(tmp_path / "yearly")):
        means = [float(row[-1] or "-inf") for row in rows]
        assert means == sorted(means, reverse=True)


def test_analysis_writes_eight_exports(spark, download, tmp_path):
    counts = dict(run_analysis(spark, str(download), f"{tmp_path}/out").collect())
    exported = {name: sorted(read_csv_rows(tmp_path / "out" / name)) for name in counts}

    assert exported["countries"] == [
        ["NZ", "New Zealand", "2"],
        ["US", "United States", "1"],
    ]
    assert exported["states"] == [["AK", "ALASKA", "1"], ["HI", "HAWAII", ""]]
    assert exported["stations"][0][-7:] == [
        "New Zealand",
        "",
        "2",
        "",
        "2",
        "2010",
        "2011",
    ]
    assert float(exported["station_pairs"][0][-1]) == pytest.approx(111.195, abs=0.001)
    assert [row[2:4] for row in exported["temperatures"]] == [
        ["TMIN", "-5.0"],
        ["TMAX", ""],
    ]
    assert [row[1:] for row in exported["total_rainfall"]] == [
        ["NZ", "40.0"],
        ["US", "500.0"],
    ]
    assert [row[-1] for row in exported["yearly_rainfall"]] == ["10.0", "500.0", "30.0"]
    header = exported["trimmed_rainfall"].pop()
    assert header == ["country_code", "country_name", "mean_yearly_rain"]
    assert exported["trimmed_rainfall"] == [["NZ", "New Zealand", "20.0"]]
    assert counts == {name: len(rows) for name, rows in exported.items()}


def test_restarted_analysis_reruns_only_incomplete_exports(spark, download, tmp_path):
    output = tmp_path / "out"
    initial_counts = collect_sorted_rows(
        run_analysis(spark, str(download), str(output))
    )
    (output / "states" / "_SUCCESS").unlink()
    (output / "states" / "part-99999.csv").write_text("half,written\n")
    completed_exports = {
        name: read_file_contents(output / name)
        for name, _ in initial_counts
        if name != "states"
    }
    (download / "daily" / "2010.csv.gz").write_bytes(b"would fail if it were read")

    assert (
        collect_sorted_rows(run_analysis(spark, str(download), str(output)))
        == initial_counts
    )
    assert {
        name: read_file_contents(output / name) for name in completed_exports
    } == completed_exports
    assert len(list(output.glob("_unfinished-states-*/part-99999.csv"))) == 1
