"""Append yearly files to a Parquet table as they arrive.

Spark's file sink logs the files of each batch, so each step processes every line exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.columns import with_year
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.streaming.batches import create_stream_writer


def start_landing(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Write a stream of raw CSV lines, from the ``line`` column, to a landing directory."""
    return (
        create_stream_writer(lines.select("line"), path, interval)
        .format("text")
        .start(path)
    )


def start_ingest(
    observations: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of observations to the table at ``path``, partitioned by year.

    A batch usually covers only a few years, so rows are written without a shuffle.
    """
    writer = create_stream_writer(with_year(observations), path, interval)
    return writer.partitionBy("year").format("parquet").start(path)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of all committed batches, including the ``year`` partition column."""
    return spark.read.schema(f"{OBSERVATION_SCHEMA}, year int").parquet(path)


def compute_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Compute row counts and value sums per year and element, to reconcile with the source."""
    return (
        read_ingested(spark, path)
        .groupBy("year", "element")
        .agg(F.count("*").alias("num_rows"), F.sum("element_value").alias("value_sum"))
    )
