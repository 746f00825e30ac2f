"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import TABLE_SCHEMAS

# Limits how much a stream reprocesses after a failure while catching up on a backlog.
MAX_FILES_PER_TRIGGER = 10_000

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open writer uses a few MB of heap. Beyond this limit, a task sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of modification time.

    By default Spark silently skips files a week older than the newest, which can drop moved files.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="365000d")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read one table as a stream, starting with its existing files."""
    reader = create_file_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch)
    # The file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write one table; fails if it exists."""
    df.write.parquet(f"{folder}/{name}.parquet")


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write Parquet partitioned by ``partition_col``; fails if ``path`` exists.

    By default each task sorts its rows by the partition column, which spills to disk. Concurrent
    writers avoid that sort. An existing session value for ``MAX_CONCURRENT_WRITERS_KEY`` is kept.
    """
    conf = df.sparkSession.conf
    is_unset = conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    if is_unset:
        conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
    try:
        df.write.partitionBy(partition_col).parquet(path)
    finally:
        if is_unset:
            conf.unset(MAX_CONCURRENT_WRITERS_KEY)


def rebalance_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows so that a write partitioned by ``partition_col`` produces well-sized files.

    A small partition goes to a single task, and a large one is split across several.
    """
    return df.hint("rebalance", partition_col)
