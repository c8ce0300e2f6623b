"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewood.schema import STORED_POLICY_SCHEMA
from ratewood.sources import files
from ratewood.workspace import create_local_df

DEFAULT_VALUES = {
    "claimnb": 0,
    "exposure": 1.0,
    "area": "A",
    "vehpower": 5,
    "vehage": 2,
    "drivage": 40,
    "bonusmalus": 50,
    "vehbrand": "B1",
    "vehgas": "Diesel",
    "density": 100.0,
    "region": "R11",
}


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from partial rows, filling omitted columns with defaults or null."""
    full_rows = [
        [(DEFAULT_VALUES | row).get(name) for name in schema.names] for row in rows
    ]
    return create_local_df(spark, full_rows, schema)


def make_policies_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    rows_with_ids = ({"row_no": i, "idpol": i} | row for i, row in enumerate(rows))
    return make_df(spark, STORED_POLICY_SCHEMA, rows_with_ids)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data_dir).execute(sql)


def load_usable_policies(data_dir: str) -> pd.DataFrame:
    """Return the usable policies in load order, with a ``label`` column added."""
    sql = """SELECT *, claimnb / exposure AS label FROM policies
             WHERE claimnb >= 0 AND exposure > 0 AND isfinite(exposure) ORDER BY row_no"""
    return run_sql(sql, data_dir).df()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding error in a sum cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (math.isnan(x), 0 if math.isnan(x) else round(x, 6)) for x in float_values
    ]


def _approx(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=2e-9, nan_ok=True)
    return value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and their counts match in any order, comparing doubles to about 9 digits."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        is_close = actual_row == expected_row or actual_row == tuple(
            map(_approx, expected_row)
        )
        assert is_close, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Simulates a crash of the entire application."""


@contextmanager
def stop_before_publishing(location: str, *, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after a job publishes the data written under ``location``."""
    original_write_text = files.write_text

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if after or not path.startswith(location):
            original_write_text(spark, path, text)
        if path.startswith(location):
            raise Stopped

    with mock.patch.object(files, "write_text", write_or_crash):
        yield
