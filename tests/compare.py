"""Helpers for comparing job output with reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.catalog import Job
from tillhouse.schemas import TABLES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
    "boolean[]": "array<boolean>",
}


def sql_for(job: Job) -> str | None:
    """Return the job's reference SQL from its companion `_sql` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats with a tolerance and all other values exactly."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_exact_part)
        expected = sorted(expected, key=_exact_part)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the query result, including order if it ends in a top-level ORDER BY."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = (str(data_type).lower() for data_type in expected.types)
        assert df.dtypes == list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(t, t) for t in types),
                strict=True,
            )
        )
        ordered = "\nORDER BY" in sql.rsplit(")", 1)[-1]
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


def _exact_part(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(like: DataFrame, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected inside the `with` block."""
    plans, original_collect = [], type(like).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(like),
            "collect",
            lambda df: plans.append(physical_plan(df)) or original_collect(df),
        )
        yield plans
