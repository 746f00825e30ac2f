"""Read and write the observation archive: one headerless, unquoted ``<year>.csv.gz`` per year.

Gzip is not splittable, so a large year is better stored as a directory of gzip part files.
The readers accept both layouts; :func:`write_year_files` produces the directory layout.

Lines are read as text, split and cast to the declared schema, because Spark's CSV source fails
the whole read on a malformed line with too many commas.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import is_blank, parse_as
from skyledger.schemas import OBSERVATION_TYPES
from skyledger.sources.files import Folder
from skyledger.sources.tables import (
    MAX_FILES_PER_TRIGGER,
    create_file_stream_reader,
    rebalance_by,
)


def write_year_files(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as gzip part files, partitioned by ``file_name``."""
    rebalanced = rebalance_by(lines.select("file_name", "line"), "file_name")
    rebalanced.write.partitionBy("file_name").text(path, compression="gzip")


def read_year_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the raw lines of all year files under ``paths`` into a ``line`` column."""
    return spark.read.schema("line string").text(paths, recursiveFileLookup=True)


def year_file_name() -> Column:
    """Return the source year file of a :func:`read_year_lines` row, e.g. ``2017.csv.gz``."""
    parent_dir_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return F.expr(
        f"if(startswith(_metadata.file_name, 'part-'), substring_index({parent_dir_sql}, '=', -1),"
        " _metadata.file_name)"
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into a ``fields`` array. Any extra fields stay in one trailing element."""
    return lines.withColumn("fields", F.split("line", ",", len(OBSERVATION_TYPES) + 1))


def observation_columns() -> list[Column]:
    """Return the eight typed columns of the observation schema, parsed from ``fields``."""
    return [
        parse_as(F.expr(f"nullif(get(fields, {position}), '')"), data_type).alias(name)
        for position, (name, data_type) in enumerate(OBSERVATION_TYPES.items())
    ]


def parse_observations(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into an observation.

    Empty, missing and unparseable fields become null without affecting the rest of the row.
    Extra fields are ignored.
    """
    return with_fields(lines.filter(~is_blank("line"))).select(*observation_columns())


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read the observations for all years."""
    return parse_observations(read_year_lines(spark, path))


def read_daily_years(spark: SparkSession, path: str, years: Iterable[int]) -> DataFrame:
    """Read the observations in the given years' files, without opening any other file.

    Years without a file are skipped, but a missing folder raises ``FileNotFoundError``.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)
    prefixes = ",".join(f"{year},file_name={year}" for year in years)
    names = folder.names(f"{{{prefixes}}}*") if prefixes else []
    return parse_observations(
        read_year_lines(spark, [f"{folder.path}/{name}" for name in names])
    )


def read_daily_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read the observations in a single year's file."""
    return read_daily_years(spark, path, [year])


def stream_daily(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream observations from files as they arrive in a landing folder."""
    reader = create_file_stream_reader(spark, "line string", files_per_batch)
    return parse_observations(reader.text(path, recursiveFileLookup=True))
