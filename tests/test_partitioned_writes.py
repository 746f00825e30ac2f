"""Test that writes partitioned by year avoid a sort, which would spill on large tables."""

from skyledger.sources.stored_table import StoredTable
from skyledger.sources.tables import MAX_CONCURRENT_WRITERS, MAX_CONCURRENT_WRITERS_KEY
from tests.made_up import collect_sorted_rows


def get_write_plan(spark, path, num_years):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"int(id % {num_years}) AS year"
    )
    table = StoredTable(spark, str(path), "id bigint, year int", by_year=True)
    table.replace(df)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    return plan


def test_partitioned_write_does_not_sort(spark, tmp_path):
    assert "Sort" not in get_write_plan(spark, tmp_path, 3)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    get_write_plan(spark, tmp_path, MAX_CONCURRENT_WRITERS + 5)
    assert len(list(tmp_path.glob("revision=*/year=*"))) == MAX_CONCURRENT_WRITERS + 5


def test_respects_session_max_concurrent_writers_config(spark, settings, tmp_path):
    with settings({MAX_CONCURRENT_WRITERS_KEY: "0"}):
        assert "Sort" in get_write_plan(spark, tmp_path, 3)
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
