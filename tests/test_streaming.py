"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pytest

from skyledger.plans import streams
from skyledger.plans.catalog import discover_jobs, get_reference_sql
from skyledger.sources import stored_table
from skyledger.sources.tables import stream_table
from skyledger.sources.year_files import read_daily, stream_daily
from skyledger.streaming import feed, ingest
from tests.comparison import assert_matches_sql
from tests.made_up import (
    backdate_file,
    append_table_file,
    create_df,
    hostile_tables,
    collect_sorted_rows,
    update,
    write_tables,
)

STREAMED_TABLES = {
    "stream_archive_ingest": "daily_lines",
    "stream_yearly_country_rainfall": "daily",
    "stream_station_records": "daily",
    "stream_apply_updates": "daily_updates",
    "stream_overdue_tmax": "daily_updates",
    "stream_daily_feed_counts": "daily_updates",
}


@pytest.mark.parametrize("name", discover_jobs(streams))
def test_late_files_and_restarts_do_not_change_result(
    spark, tmp_path, power_cut, monkeypatch, name
):
    monkeypatch.setattr(stored_table, "MAX_ADDITIONS", 2)
    tables = hostile_tables()
    source_table = STREAMED_TABLES[name]
    first_batch, second_batch, third_batch = (
        tables[source_table][offset::3] for offset in range(3)
    )
    data_dir = write_tables(tmp_path / "data", tables | {source_table: first_batch})

    def run_job():
        return discover_jobs(streams)[name](spark, data_dir, f"{tmp_path}/out")

    run_job()
    for rows, failure_point in ((second_batch, "before"), (third_batch, "after")):
        append_table_file(data_dir, source_table, rows, days_old=365)
        if name != "stream_archive_ingest":
            with power_cut(failure_point):
                run_job()
        result_df = run_job()
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name, row",
    [
        ("stream_station_records", ("NZ1", "20170704", "TMIN", -5)),
        (
            "stream_apply_updates",
            update(999, 0, "upsert", "NZ1", "20170704", "TMIN", -5),
        ),
        (
            "stream_overdue_tmax",
            update(999, 0, "upsert", "NZ1", "20170704", "TMIN", -5),
        ),
    ],
)
def test_single_key_batch_writes_one_row_without_reading_archive(
    spark, tmp_path, name, row
):
    data_dir = write_tables(tmp_path / "data", hostile_tables())
    output_dir = tmp_path / "out"
    count_before = discover_jobs(streams)[name](
        spark, data_dir, str(output_dir)
    ).count()
    files_before = set(output_dir.rglob("*.parquet"))
    (tmp_path / "data/daily.parquet/1.parquet").write_bytes(
        b"would fail if it were read"
    )

    append_table_file(data_dir, STREAMED_TABLES[name], [row])
    assert (
        discover_jobs(streams)[name](spark, data_dir, str(output_dir)).count()
        == count_before + 1
    )
    new_files = set(output_dir.rglob("*.parquet")) - files_before
    assert spark.read.parquet(*map(str, new_files)).count() == 1


def test_ingests_year_file_with_old_modification_time(spark, download, tmp_path):
    landing_dir = f"{download}/daily"
    table_path = f"{tmp_path}/table"
    ingest.start_ingest(stream_daily(spark, landing_dir), table_path).awaitTermination()
    (download / "daily" / "1950.csv").write_text("NZ000000001,19500101,PRCP,7,,,A,\n")
    backdate_file(download / "daily" / "1950.csv", days=365)
    ingest.start_ingest(stream_daily(spark, landing_dir), table_path).awaitTermination()
    assert ingest.read_ingested(spark, table_path).filter("year = 1950").count() == 1


def test_ingest_resumes_after_failed_batch(spark, download, tmp_path):
    landing_dir = f"{download}/daily"
    table_path = f"{tmp_path}/table"

    def run_ingest():
        observations_df = stream_daily(spark, landing_dir, files_per_batch=1)
        ingest.start_ingest(observations_df, table_path).awaitTermination()

    latest_file = download / "daily" / "2011.csv.gz"
    original_bytes = latest_file.read_bytes()
    latest_file.write_bytes(b"x" * len(original_bytes))
    with pytest.raises(Exception, match="2011.csv.gz"):
        run_ingest()
    latest_file.write_bytes(original_bytes)
    run_ingest()
    run_ingest()
    ingested_df = ingest.read_ingested(spark, table_path).drop("year")
    assert collect_sorted_rows(ingested_df) == collect_sorted_rows(
        read_daily(spark, landing_dir)
    )


def test_running_query_updates_overdue_days(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {})
    arrivals_table = feed.get_arrivals_table(spark, f"{tmp_path}/arrivals")
    updates_df = stream_table(spark, data_dir, "daily_updates")
    daily_df = create_df(spark, "daily", [])
    query = feed.start_arrival_tracking(
        updates_df, daily_df, arrivals_table, interval="0 seconds"
    )

    def count_overdue_after_update(update_id, hours, element):
        update_row = update(update_id, hours, "upsert", "NZ1", "20180101", element)
        append_table_file(data_dir, "daily_updates", [update_row])
        query.processAllAvailable()
        return feed.find_overdue_days(arrivals_table).count()

    try:
        assert count_overdue_after_update(1, 10, "TMIN") == 1
        assert count_overdue_after_update(2, 58, "TMAX") == 0
        assert count_overdue_after_update(3, 9.999, "TMIN") == 1
    finally:
        query.stop()
