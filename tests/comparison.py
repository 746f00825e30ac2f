"""Helpers for comparing the schema and rows of Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = _normalised(connection.sql(sql).to_arrow_table())
    actual = _normalised(result.toArrow())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _normalised(table: pa.Table) -> pa.Table:
    """Normalise list and timestamp columns and sort the rows for comparison.

    Non-float columns are sorted first, so that floating-point error cannot change the order.
    """
    columns, exact_keys, float_keys = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pc.binary_join(column.cast(pa.list_(pa.string())), "|")
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[name] = column
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 6)
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys)
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)
