"""Helpers for comparing Spark results with DuckDB results and with each other."""

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.tables import TABLE_SCHEMAS, table_path


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


def get_sample_dir(name: str) -> str:
    """Return the path to a sample dataset, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table, context: str = "") -> None:
    """Assert equal columns, types and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order can affect them.
    """
    assert actual.column_names == expected.column_names, (
        context,
        actual.column_names,
        expected.column_names,
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        context,
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (
        context,
        actual.num_rows,
        expected.num_rows,
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), (context, actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in indices_floats_last],
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
