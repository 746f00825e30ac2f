"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the key's string form maps to ``fold``; false for a null key."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add temporary columns, avoiding name collisions."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_row` and add the result columns, replacing any with the same name."""
    row = F.col("row")
    retained = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *[row[name].alias(name) for name in retained], *_alias_columns(results)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
