"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def read_input_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of an input Parquet table without using Spark."""
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 2e-9,
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: Sequence) -> list:
    """Return a null-safe sort key, rounding floats so that numerical noise does not affect order."""
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]
