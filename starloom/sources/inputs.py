"""Read input tables with their declared schemas, from one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.schemas import INPUT_TABLES


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table]).parquet(
        f"{input_dir}/{table}.parquet"
    )


def read_inputs(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, input_dir, table) for table in tables]


def stream_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the table as a file stream. The path is a glob so that it can match either a single file or a folder."""
    return spark.readStream.schema(INPUT_TABLES[table]).parquet(
        f"{input_dir}/{{{table}}}.parquet"
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")
