"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_request_bodies(data_dir: str, table: str) -> dict[int, str | None]:
    """Return the request bodies from a sample table, keyed by arrival_no."""
    requests = run_sql(f"SELECT arrival_no, body FROM {table}", data_dir).to_pydict()
    return dict(zip(*requests.values(), strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query, registering the Parquet tables it references in `data_dir` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*[column.to_pylist() for column in columns], strict=True), key=_sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect the values of column `name`, sorted by the `order_by` column."""
    return [value for _, value in rows(df, order_by, name)]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
