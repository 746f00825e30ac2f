"""Shared transformations for filtering elements, deriving columns and unioning DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date, extract_year
from skyledger.functions.text import extract_country_code
from skyledger.schemas import CORE_ELEMENTS


def filter_elements(
    df: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Keep observation or inventory rows whose ``element`` exactly matches one of ``elements``."""
    return df.filter(F.col("element").isin(*elements))


def exclude_elements(
    df: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Drop rows whose ``element`` is in ``elements`` or is null."""
    return df.filter(~F.col("element").isin(*elements))


def with_country_code(df: DataFrame) -> DataFrame:
    """Add ``country_code``, extracted from the ``station_id`` prefix."""
    return df.withColumn("country_code", extract_country_code())


def with_year(df: DataFrame) -> DataFrame:
    """Add ``year``, extracted from the start of the ``date`` string."""
    return df.withColumn("year", extract_year())


def with_calendar_date(df: DataFrame) -> DataFrame:
    """Add ``obs_date``, parsed from the ``date`` string; null if the date is invalid."""
    return df.withColumn("obs_date", parse_date())


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by position, prepending ``label_column`` with each one's key in ``dfs``."""
    labelled = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.union, labelled)
