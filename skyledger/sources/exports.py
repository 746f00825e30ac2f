"""CSV exports that round-trip losslessly and are compatible with spreadsheets, R and pandas.

Writers never overwrite: if the output path exists, they fail without modifying it.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.files import SUCCESS_MARKER, Folder
from skyledger.workspace import new_scratch_path

# RFC 4180 quoting, with whitespace preserved. Null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader parses "" as null unless nullValue is set to something else. These two
# Unicode noncharacters never occur in text.
_READ_NULL_SENTINEL = "\ufffe\uffff"


class IncompleteExportError(RuntimeError):
    """Raised when an export's row count does not match the number of rows written."""


def resolve_export_path(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` or a new scratch path. Fail fast if ``output_dir`` already exists."""
    if output_dir and Folder(spark, output_dir).exists():
        raise AnalysisException(
            f"[PATH_ALREADY_EXISTS] Path {output_dir} already exists."
        )
    return output_dir or new_scratch_path(spark, label)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a directory of CSV part files in parallel."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="errorifexists", header=header)


def write_ordered_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    one_file: bool = True,
) -> None:
    """Write a single CSV file, or part files that are globally sorted in part-number order.

    Use ``one_file=False`` for large results on file systems without HDFS-style native concat,
    where producing a single file would stream all the data through the driver.
    """
    if one_file:
        write_single_csv(df, path, order_by)
    else:
        write_csv(df.orderBy(*order_by) if order_by else df, path)


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    header: bool = False,
) -> None:
    """Write a directory containing exactly one CSV file.

    Sorting and formatting are distributed across executors, with one part file per range
    partition. The parts are then concatenated. A small result already fits in a single part.
    """
    output_df = df.orderBy(*order_by) if order_by else df.hint("rebalance")
    writer = output_df.write.options(**_CSV_OPTIONS)
    # Defer the success marker until the part files have been concatenated.
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.csv(path, mode="errorifexists")

    # The write above created this directory, so it holds no part files from other writes.
    folder = Folder(df.sparkSession, path)
    parts = sorted(folder.names("part-*"), key=lambda name: int(name.split("-")[1]))
    if header:
        folder.write_text("header.csv", _format_header_line(df.columns))
        parts.insert(0, "header.csv")
    if header or len(parts) != 1:
        folder.concatenate(parts, "part-00000.csv")
    folder.write_text(SUCCESS_MARKER, "")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV export, applying ``schema`` by column position.

    Pass ``line_breaks=False`` if no value contains a line break (see :func:`has_line_break`), so
    that Spark can split a large file across tasks.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        header=header,
        multiLine=line_breaks,
        nullValue=_READ_NULL_SENTINEL,
        mode="FAILFAST",
    )


def has_line_break(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a line break in any string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return F.concat_ws("", *string_columns).rlike("[\r\n]")


def count_export_rows(
    spark: SparkSession, path: str, header: bool = False
) -> DataFrame:
    """Count an export's data rows, regardless of schema, returning one row with ``num_rows``."""
    schema = None if header else "first_field string"
    rows = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, header=header, multiLine=True
    )
    return rows.agg(F.count("*").alias("num_rows"))


def check_row_count(spark: SparkSession, path: str, expected: int) -> None:
    """Raise :class:`IncompleteExportError` unless a headerless export has ``expected`` rows."""
    actual = count_export_rows(spark, path).first().num_rows
    if actual != expected:
        raise IncompleteExportError(
            f"{path} holds {actual} rows instead of {expected}."
        )


def _format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
