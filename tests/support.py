"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.queries import Query
from starloom.schemas import INPUT_TABLES

day = date.fromisoformat
at = datetime.fromisoformat


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def files_under(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings whose missing columns become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    return _measure_metric_delta(spark, action, "totalShuffleWrite")


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    return _measure_metric_delta(spark, action, "totalTasks")


def _measure_metric_delta(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    context = spark.sparkContext._jsc.sc()

    def read_metric() -> int:
        context.listenerBus().waitUntilEmpty()
        return getattr(context.statusStore().executorSummary("driver"), metric)()

    baseline = read_metric()
    action()
    return read_metric() - baseline


def _comparable(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, treating NaN values as equal."""
    return Counter(
        tuple(map(_comparable, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
        )
    return connection


def expected_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if there is no such module."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper())
        if find_spec(module_name)
        else None
    )


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` run in DuckDB.

    Row order is ignored, and floating-point values are compared with a small tolerance.
    """
    connection = connect_duckdb(input_dir)
    duckdb_to_spark_types = {
        "INTEGER": "int",
        "VARCHAR": "string",
        "TIMESTAMP": "timestamp_ntz",
        "BIGINT[]": "array<bigint>",
    }
    sql_schema = connection.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    assert result_df.dtypes == [
        (name, duckdb_to_spark_types.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]

    float_mask = [dtype == "double" for _, dtype in result_df.dtypes]

    def split_and_sort(rows: Iterable[tuple]) -> list[tuple[tuple, tuple]]:
        def select_values(row: tuple, select_floats: bool) -> tuple:
            return tuple(
                _comparable(value)
                for value, is_float in zip(row, float_mask)
                if is_float == select_floats
            )

        return sorted(
            ((select_values(row, False), select_values(row, True)) for row in rows),
            key=repr,
        )

    actual = split_and_sort(result_df.collect())
    expected = split_and_sort(connection.execute(sql).fetchall())
    actual_counts, expected_counts = (
        Counter(exact_values for exact_values, _ in rows) for rows in (actual, expected)
    )
    if actual_counts != expected_counts:
        raise AssertionError(
            f"unexpected: {list(actual_counts - expected_counts)[:5]}, missing: {list(expected_counts - actual_counts)[:5]}"
        )
    for (row, actual_floats), (_, expected_floats) in zip(actual, expected):
        for left, right in zip(actual_floats, expected_floats):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), (row, left, right)
