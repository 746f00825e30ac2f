"""Test reading raw source data: uncompressed fixed-width files and one gzip file per year."""

import pytest

from skyledger.plans.loading import profile_source_files
from skyledger.sources.fixed_width import read_countries, read_inventory, read_stations
from skyledger.sources.source_tree import import_sources, profile_files
from skyledger.sources.tables import read_table
from skyledger.sources.year_files import (
    read_daily,
    read_daily_year,
    read_daily_years,
    write_year_files,
)
from tests.comparison import assert_matches_sql
from tests.made_up import collect_sorted_rows


def test_station_fields_are_read_at_full_width(spark, download):
    _, full_row, truncated_row, _, blank_row = collect_sorted_rows(
        read_stations(spark, f"{download}/stations")
    )
    name = 'Ōtaki, "Beach" 678901234567890'
    assert full_row == (
        "NZ000000001",
        -41.0,
        175.0,
        1234.5,
        None,
        name,
        "GSN",
        None,
        "00123",
    )
    assert truncated_row == ("NZ000000002", -42.0, 175.0, *[None] * 6)
    assert blank_row == (None,) * 9


def test_unparseable_years_are_null(spark, download):
    years_df = read_inventory(spark, f"{download}/inventory").select(
        "element", "first_year"
    )
    assert collect_sorted_rows(years_df) == [("PRCP", 2010), ("TMIN", None)]


def test_strips_crlf_line_endings_from_names(spark, download):
    countries = collect_sorted_rows(read_countries(spark, f"{download}/countries"))
    assert countries == [("NZ", "New Zealand"), ("US", "United States")]


def test_malformed_lines_keep_parseable_fields(spark, download):
    assert collect_sorted_rows(read_daily_year(spark, f"{download}/daily", 2011)) == [
        ("NZ000000001", "20110101", "TMAX", None, None, None, "A", "0700"),
        ("NZ000000001", "20110102", "PRCP", 30.0, None, None, None, None),
        ("junk", *[None] * 7),
    ]


def test_reads_only_requested_year_files(spark, download):
    (download / "daily" / "2012.csv.gz").write_bytes(b"not gzip")
    assert read_daily_years(spark, f"{download}/daily", [2009, 2010]).count() == 3
    assert read_daily_years(spark, f"{download}/daily", [1999]).count() == 0
    assert read_daily_years(spark, f"{download}/daily", []).count() == 0


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_daily_year(spark, f"{tmp_path}/nothing", 2010)
    with pytest.raises(FileNotFoundError):
        profile_files(spark, f"{tmp_path}/nothing")


def test_large_year_is_split_into_multiple_part_files(spark, settings, tmp_path):
    lines_df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id < 10, '1950.csv.gz', '2017.csv.gz') AS file_name",
        "md5(string(id)) AS line",
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        write_year_files(lines_df, f"{tmp_path}/daily")
    assert len(list(tmp_path.glob("daily/*1950*/part-*.gz"))) == 1
    assert len(list(tmp_path.glob("daily/*2017*/part-*.gz"))) > 1
    assert read_daily(spark, f"{tmp_path}/daily").count() == 40_000


def test_profile_reports_file_sizes_on_disk(spark, download):
    profiles_by_file = {
        row.file_name: row for row in profile_files(spark, str(download)).collect()
    }
    assert len(profiles_by_file) == 6
    for file_name, row in profiles_by_file.items():
        assert row.stored_bytes == (download / file_name).stat().st_size
    assert profiles_by_file["daily/2011.csv.gz"][1:4] == (4, 3, 8)


def test_profile_matches_raw_line_tables(spark, data_dir):
    expected_sql = """
        SELECT file_name, count(*) AS num_lines,
               count(*) FILTER (trim(line, ' ') <> '') AS num_records, num_columns,
               CAST(sum(strlen(line) + 1) AS BIGINT) AS text_bytes, true AS is_stored
        FROM (SELECT 'daily/' || file_name AS file_name, 8 AS num_columns, line FROM daily_lines
              UNION ALL SELECT 'stations', 9, line FROM station_lines
              UNION ALL SELECT 'inventory', 6, line FROM inventory_lines
              UNION ALL SELECT 'countries', 2, line FROM country_lines
              UNION ALL SELECT 'states', 2, line FROM state_lines)
        GROUP BY ALL"""
    profile_df = profile_source_files(spark, data_dir)
    actual_df = profile_df.selectExpr(
        "* EXCEPT (stored_bytes)", "stored_bytes > 0 AS is_stored"
    )
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_import_creates_tables_with_unique_keys(spark, download, tmp_path):
    data_dir = f"{tmp_path}/tables"
    import_sources(spark, str(download), data_dir)
    stations_df = read_table(spark, data_dir, "stations").select(
        "station_id", "latitude"
    )
    assert collect_sorted_rows(stations_df) == [
        ("NZ000000001", -41),
        ("NZ000000002", -42),
        ("US000000003", 60),
    ]
    assert read_table(spark, data_dir, "daily").count() == 6
    line_counts_df = (
        read_table(spark, data_dir, "daily_lines").groupBy("file_name").count()
    )
    assert collect_sorted_rows(line_counts_df) == [
        ("2010.csv.gz", 3),
        ("2011.csv.gz", 4),
    ]
