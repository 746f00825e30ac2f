"""Import, unpack and profile a full download: four metadata files and the ``daily`` year files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import is_blank
from skyledger.schemas import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    OBSERVATION_COLUMNS,
    STATE_LAYOUT,
    STATION_LAYOUT,
)
from skyledger.sources.files import Folder
from skyledger.sources.fixed_width import (
    deduplicate_lines_by_key,
    parse_fixed_width,
    read_lines,
)
from skyledger.sources.tables import read_table, write_table
from skyledger.sources.year_files import (
    parse_observations,
    read_year_lines,
    write_year_files,
    year_file_name,
)
from skyledger.workspace import new_scratch_path

DAILY = "daily"
METADATA_LAYOUTS = {
    "stations": STATION_LAYOUT,
    "inventory": INVENTORY_LAYOUT,
    "countries": COUNTRY_LAYOUT,
    "states": STATE_LAYOUT,
}

# Maps each source to the table in the data directory that stores its raw lines.
LINE_TABLES = {
    "stations": "station_lines",
    "inventory": "inventory_lines",
    "countries": "country_lines",
    "states": "state_lines",
    DAILY: "daily_lines",
}


def read_source_lines(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source's raw lines into a ``line`` column, plus ``file_name`` for year files."""
    path = f"{source_dir}/{name}"
    if name == DAILY:
        return read_year_lines(spark, path).select(
            year_file_name().alias("file_name"), "line"
        )
    return read_lines(spark, path)


def parse_source(lines: DataFrame, name: str) -> DataFrame:
    """Parse a source's raw lines into a table that is safe to join.

    Metadata lines without an ID or code are dropped. Stations, countries and states are
    deduplicated by key, keeping the lexicographically smallest line.
    """
    if name == DAILY:
        return parse_observations(lines)
    layout = METADATA_LAYOUTS[name]
    if name == "inventory":
        return parse_fixed_width(lines, layout).filter("station_id IS NOT NULL")
    return parse_fixed_width(deduplicate_lines_by_key(lines, layout), layout)


def import_sources(spark: SparkSession, source_dir: str, data_dir: str) -> None:
    """Import a download into a new data directory, with a raw and a parsed table per source."""
    for name, line_table in LINE_TABLES.items():
        write_table(read_source_lines(spark, source_dir, name), data_dir, line_table)
        # Parse from the stored table: unlike gzip, it is splittable and can be read in parallel.
        write_table(
            parse_source(read_table(spark, data_dir, line_table), name), data_dir, name
        )


def unpack_sources(
    spark: SparkSession, data_dir: str, *names: str, into: str | None = None
) -> str:
    """Write raw line tables back out as source files, for the named sources or all by default.

    Returns the source directory, which defaults to a new scratch path in the shared workspace.
    Sources that are already unpacked there are skipped.
    """
    folder = Folder(spark, into or new_scratch_path(spark, "sources"))
    for name in names or LINE_TABLES:
        lines = read_table(spark, data_dir, LINE_TABLES[name])
        write = partial(write_year_files, lines) if name == DAILY else lines.write.text
        folder.complete_once(name, write)
    return folder.path


def profile_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line, record and column counts and uncompressed and stored size per non-empty file."""
    names = [name for name in Folder(spark, source_dir).names() if name in LINE_TABLES]
    if not names:
        raise FileNotFoundError(f"No source files in {source_dir}")
    return (
        reduce(
            DataFrame.union,
            [_profile_part_files(spark, source_dir, name) for name in names],
        )
        .groupBy("file_name")
        .agg(
            F.sum("num_lines").alias("num_lines"),
            F.sum("num_records").alias("num_records"),
            F.max("num_columns").alias("num_columns"),
            F.sum("text_bytes").alias("text_bytes"),
            F.sum("file_size").alias("stored_bytes"),
        )
    )


def _profile_part_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Profile a source with one row per part file, so that each file's size is counted once."""
    if name == DAILY:
        lines = read_year_lines(spark, f"{source_dir}/{name}")
        file_name = F.concat(F.lit(f"{name}/"), year_file_name())
        columns = OBSERVATION_COLUMNS
    else:
        lines = read_lines(spark, f"{source_dir}/{name}")
        file_name = F.lit(name)
        columns = METADATA_LAYOUTS[name]
    lines_with_metadata = lines.select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_size",
        "line",
    )
    return lines_with_metadata.groupBy("file_name", "file_path", "file_size").agg(
        F.count("*").alias("num_lines"),
        F.count_if(~is_blank("line")).alias("num_records"),
        F.lit(len(columns)).alias("num_columns"),
        F.sum(F.octet_length("line") + 1).alias("text_bytes"),
    )
