"""Ingestion jobs that write valid records to a clean table and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.columns import with_year
from skyledger.operators.screening import PASSED, screen_observations
from skyledger.operators.validation import ACCEPTED, with_validation_outcome
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.stored_table import StoredTable
from skyledger.sources.tables import rebalance_by, write_partitioned
from skyledger.sources.year_files import parse_observations
from skyledger.workspace import new_scratch_path


def accepted_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of parsed, valid observations, partitioned by observation year."""
    return StoredTable(spark, path, f"{OBSERVATION_SCHEMA}, year int", by_year=True)


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of rejected raw lines, with their source file and failed check."""
    return StoredTable(spark, path, "file_name string, line string, outcome string")


def validate_and_store(
    lines: DataFrame,
    stations: DataFrame,
    accepted: StoredTable,
    quarantine: StoredTable,
) -> DataFrame:
    """Validate raw lines, overwrite both tables, and return line counts per file and outcome.

    ``lines`` must have ``file_name`` and ``line`` columns.
    """
    staged = _stage_by_outcome(with_validation_outcome(lines, stations))
    is_accepted = F.col("outcome") == ACCEPTED
    accepted.replace(
        rebalance_by(with_year(parse_observations(staged.filter(is_accepted))), "year")
    )
    quarantine.replace(staged.filter(~is_accepted).hint("rebalance"))
    return staged.groupBy("file_name", "outcome").agg(F.count("*").alias("num_lines"))


def screened_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of daily values and their screening outcomes, partitioned by year."""
    schema = "station_id string, obs_date date, element string, element_value double"
    return StoredTable(spark, path, f"{schema}, outcome string, year int", by_year=True)


def screen_and_store(
    daily: DataFrame, passed: StoredTable, quarantine: StoredTable
) -> None:
    """Overwrite ``passed`` with the plausible daily values and ``quarantine`` with the rest."""
    staged = _stage_by_outcome(screen_observations(daily)).withColumn(
        "year", F.year("obs_date")
    )
    has_passed = F.col("outcome") == PASSED
    passed.replace(rebalance_by(staged.filter(has_passed), "year"))
    quarantine.replace(rebalance_by(staged.filter(~has_passed), "year"))


def _stage_by_outcome(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by outcome, so downstream reads can prune partitions."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "checked")
    write_partitioned(df, "outcome", path)
    return spark.read.schema(df.schema).parquet(path)
