"""Run SQL queries against named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Run a SQL query that references ``tables`` by name.

    The names are CTEs scoped to this statement, so no session views are replaced or left behind.
    """
    if not tables:
        return spark.sql(statement)
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    body = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", **tables)
