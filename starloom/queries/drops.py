"""Entry points that read, profile and validate the daily file drops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendar import batch_dates
from starloom.operators.csv_lines import header_drift, infer_column_types
from starloom.operators.rows import union_with_labels, union_all
from starloom.plans.landing import land_csv_lines
from starloom.plans.validation import (
    CSV_SCHEMAS,
    TYPED_DROPS,
    ValidatedDrop,
    profile_csv_drops,
    validate_lines,
    validate_typed_drop,
)
from starloom.queries.staging import create_lake
from starloom.session import run_in_parallel
from starloom.sources.csv_files import read_csv_typed
from starloom.sources.inputs import read_input


def _validate(
    spark: SparkSession, data_dir: str, file_name: str
) -> tuple[DataFrame, ValidatedDrop]:
    lake = create_lake(spark, data_dir)
    lines = read_input(spark, data_dir, "csv_drop")
    validated_lines = validate_lines(lake, file_name, batch_dates(lines), lines)
    results = validated_lines.select(
        "file_id", "line_no", "batch_date", *CSV_SCHEMAS[file_name].names, "accepted"
    )
    return results, ValidatedDrop.of(lake, file_name)


def validate_payment_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payment files, write a cleaned copy and return each parsed data line with an ``accepted`` flag."""
    results, _ = _validate(spark, data_dir, "payment.csv")
    return results


def validate_rental_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rental files and write a cleaned copy. A rental without a return date is accepted."""
    results, _ = _validate(spark, data_dir, "rental.csv")
    return results


def csv_cleaned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rental files and read back the cleaned CSV output."""
    _, validated_drop = _validate(spark, data_dir, "rental.csv")
    return validated_drop.cleaned.read()


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both typed drops and count accepted rows, rejected rows and missing values per table and batch."""
    lake = create_lake(spark, data_dir, *TYPED_DROPS)
    run_in_parallel(
        spark,
        *[
            partial(validate_typed_drop, lake, source, lake.batches(source))
            for source in TYPED_DROPS
        ],
    )

    def read_outputs(drop: ValidatedDrop) -> DataFrame:
        output_dfs = [
            drop.cleaned.read().selectExpr("batch_date", "1 AS accepted"),
            drop.rejected.read().selectExpr("batch_date", "1 AS rejected"),
            drop.profile.read().select("batch_date", "missing_count"),
        ]
        return union_all(output_dfs, fill_missing=True)

    outputs = union_with_labels(
        {
            source: read_outputs(ValidatedDrop.of(lake, source))
            for source in TYPED_DROPS
        },
        "table_name",
    )
    return outputs.groupBy("table_name", "batch_date").agg(
        F.count("accepted").alias("accepted_rows"),
        F.count("rejected").alias("rejected_rows"),
        F.sum("missing_count").alias("missing_cells"),
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment files from a lake, applying the declared schema by position; unparseable values are null."""
    lake = create_lake(spark, data_dir)
    land_csv_lines(lake, read_input(spark, data_dir, "csv_drop"), ["payment.csv"])
    schema = CSV_SCHEMAS["payment.csv"]
    return read_csv_typed(spark, f"{lake.root}/payment.csv", schema).select(
        *schema.names
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file without using a declared schema."""
    return infer_column_types(read_input(spark, data_dir, "csv_drop"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each file's layout and its declared schema. Positional reads assume they match."""
    expected_columns = {
        file_name: schema.names for file_name, schema in CSV_SCHEMAS.items()
    }
    return header_drift(read_input(spark, data_dir, "csv_drop"), expected_columns)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per column in each day's CSV drops."""
    return profile_csv_drops(read_input(spark, data_dir, "csv_drop"))
