"""Read CSV files with headers using an explicit schema, schema inference, or as raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from starloom.functions.cells import MAX_SAFE_DIGITS, parse_cell
from starloom.operators.joins import lookup_join
from starloom.schemas import ID, TEXT, columns
from starloom.session import materialize

# CSV dialect for files written by this library. Spark's defaults would trim whitespace and drop microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The same dialect with gzip compression (``.csv.gz``), for bulk data.
GZIP_CSV_OPTIONS = CSV_OPTIONS | {"compression": "gzip", "zlib.compress.level": "THREE"}

# Exported ids may use the full 64-bit range.
EXPORTED_DIGITS = MAX_SAFE_DIGITS + 1

# Schema for lines of multiple CSV files packed into one Parquet file. Each CSV file has exactly one line 1.
PACKED_LINE = columns(file=ID, line_no=IntegerType(), line_text=TEXT)

_SPLIT_KEYS = ["file_id", "split_start"]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header using schema inference, for exploring unfamiliar data. Scans the file twice."""
    return spark.read.options(header="true", escape='"', inferSchema="true").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers, applying ``schema`` by position. Missing and unparseable values become null.

    Records are single-line, so large files are split across tasks. 64-bit ids are read without precision loss.
    Partition columns in the path, such as ``batch_date=...``, come last.
    """
    return _typed(
        spark.read.options(**CSV_OPTIONS, mode="PERMISSIVE")
        .schema(_to_string_schema(schema))
        .csv(path),
        schema,
    )


def read_csv_multiline(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_csv_typed``, but quoted fields may contain line breaks, so each file is read by a single task.

    The read fails if a header does not match the schema's columns in order. ``malformed`` holds the raw text of
    records with the wrong number of fields, and is null otherwise.
    """
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": "malformed",
    }
    raw_df = (
        spark.read.options(**CSV_OPTIONS, **options)
        .schema(columns(_to_string_schema(schema), malformed=TEXT))
        .csv(path)
    )
    # The parser only validates the requested columns, so materialize all of them here to prevent column pruning.
    return materialize(_typed(raw_df, schema))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's column names, or an empty list if there are no files or lines."""
    header = spark.read.text(path).first()
    return (
        [name.strip('" ').lower() for name in header.value.split(",")] if header else []
    )


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively scan the files under ``paths``, returning one ``line_text`` row per line.

    ``file_id`` is a hash of ``file_path``, and ``batch_date`` is parsed from its ``batch_date=...`` folder. Large
    files are read in splits; ``split_start`` and ``position`` let ``with_line_numbers`` number the lines later.
    Parquet files hold packed CSV files, each named ``file=<id>`` and with its header in a separate split.
    """
    text_df = spark.read.text(list(paths), recursiveFileLookup=True).where(
        "_metadata.file_name NOT LIKE '%.parquet'"
    )
    parquet_df = spark.read.schema(PACKED_LINE).parquet(
        *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    text_lines = text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
    )
    packed_lines = parquet_df.selectExpr(
        "coalesce(line_text, '') AS line_text",
        "replace(_metadata.file_path, _metadata.file_name, concat_ws('', 'file=', file)) AS file_path",
        "if(line_no = 1, 0L, 1L) AS split_start",
        "CAST(line_no AS BIGINT) AS position",
    )
    lines = text_lines.unionByName(packed_lines)
    partition_date = F.left(
        F.substring_index("file_path", "/batch_date=", -1), F.lit(len("yyyy-mm-dd"))
    )
    return lines.withColumns(
        {
            "file_id": F.xxhash64("file_path"),
            "batch_date": partition_date.try_cast("date"),
        }
    )


def with_line_numbers(df: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``df``, a subset of ``all_lines``. ``all_lines`` must be the complete, materialized scan."""
    splits = all_lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - F.col("lines")
    offsets = splits.select(
        *_SPLIT_KEYS, (lines_before - F.col("first_position") + 1).alias("offset")
    )
    with_offsets = lookup_join(df, offsets, _SPLIT_KEYS, "inner")
    return with_offsets.withColumn(
        "line_no", F.expr("CAST(position + offset AS INT)")
    ).drop("offset")


def read_csv_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Run ``scan_lines`` and add ``line_no`` to every line. This materializes a full copy of the text."""
    lines = materialize(scan_lines(spark, paths))
    return with_line_numbers(lines, lines).drop("split_start", "position")


def _to_string_schema(schema: StructType) -> StructType:
    return columns(**dict.fromkeys(schema.names, TEXT))


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    dtypes = {field.name: field.dataType for field in schema if field.dataType != TEXT}
    return df.withColumns(
        {
            name: parse_cell(F.trim(name), dtype, EXPORTED_DIGITS)
            for name, dtype in dtypes.items()
        }
    )
