"""Operators for raw CSV files loaded as one row per line: ``file_id``, ``line_no`` (1 is the header) and ``line_text``.

Lines are processed independently and then aggregated, so a single large file parallelizes as well as many small
ones, and the row-wise operators also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.cells import (
    MAX_SAFE_DIGITS,
    candidate_types,
    parse_cell,
    split_cells,
    unwrap_cell,
)
from starloom.functions.missing import is_missing_cell
from starloom.functions.text import concat_matching_names
from starloom.operators.rows import with_columns_computed_once

IS_DATA_LINE = "line_no != 1 AND line_text != ''"


def _line_cells() -> Column:
    return split_cells(F.col("line_text"))


def header_names() -> Column:
    """Return the column names in a header line, unwrapped and lowercased for comparison."""
    return F.transform(_line_cells(), lambda cell: F.lower(unwrap_cell(cell)))


def bind_cells(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each line into string ``columns`` by position; absent cells are null."""
    split_df = lines_df.withColumn("_cells", _line_cells())
    cells = {
        name: unwrap_cell(F.get("_cells", index)) for index, name in enumerate(columns)
    }
    return split_df.withColumns(cells).drop("_cells")


def missing_cells(columns: Sequence[str]) -> dict[str, Column]:
    return {name: is_missing_cell(F.col(name)) for name in columns}


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    nullable: Collection[str] = (),
    id_digits: int = MAX_SAFE_DIGITS,
) -> DataFrame:
    """Parse each line into the typed columns of ``schema``; unparseable cells become null.

    ``unreadable`` lists the required columns that are null, and ``accepted`` is true if there are none. The
    ``missing`` struct has a flag per column that distinguishes missing cells from malformed ones.
    """
    missing = F.struct(
        *[flag.alias(name) for name, flag in missing_cells(schema.names).items()]
    )
    typed_cols = {
        field.name: parse_cell(F.col(field.name), field.dataType, id_digits)
        for field in schema
    }
    unreadable = concat_matching_names(
        {name: F.isnull(name) for name in schema.names if name not in nullable}
    )
    parsed_df = with_columns_computed_once(
        bind_cells(lines_df, schema.names).withColumn("missing", missing), typed_cols
    )
    return parsed_df.withColumn("unreadable", unreadable).withColumn(
        "accepted", F.expr("unreadable = ''")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, per file and header column."""

    def explode_cells(df: DataFrame, name: str) -> DataFrame:
        exploded_df = df.select("file_id", F.posexplode(_line_cells()))
        return exploded_df.select(
            "file_id",
            F.expr("pos + 1 AS column_no"),
            unwrap_cell(F.col("col")).alias(name),
        )

    matching_types = [
        F.when(F.bool_and(matches), dtype)
        for dtype, matches in candidate_types(F.col("cell")).items()
    ]
    types_df = (
        explode_cells(lines_df.where(IS_DATA_LINE), "cell")
        .where("cell != ''")
        .groupBy("file_id", "column_no")
        .agg(
            F.coalesce(*matching_types).alias("inferred_type"),
            F.count("*").alias("filled_cells"),
        )
    )
    headers_df = explode_cells(
        lines_df.where("line_no = 1 AND line_text != ''"), "column_name"
    )
    joined_df = headers_df.join(types_df, ["file_id", "column_no"], "left")
    return joined_df.fillna({"inferred_type": "string", "filled_cells": 0})


def header_drift(
    lines_df: DataFrame, schemas: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Detect schema drift by comparing each file's header with the columns in ``schemas`` for its ``file_name``.

    ``status`` is ``match``, ``reordered`` or ``different``; ``ragged_lines`` counts the data lines that have more
    or fewer cells than the header.
    """
    expected = F.coalesce(
        *[
            F.when(F.col("file_name") == name, F.lit(list(cols)))
            for name, cols in schemas.items()
        ]
    )
    headers_df = (
        lines_df.where((F.col("line_no") == 1) & F.col("file_name").isin(*schemas))
        .withColumns({"expected": expected, "found": header_names()})
        .selectExpr(
            "file_id",
            "file_name",
            "batch_date",
            """CASE WHEN found = expected THEN 'match'
                    WHEN sort_array(found) = sort_array(expected) THEN 'reordered'
                    ELSE 'different' END AS status""",
            "array_join(array_except(expected, found), ',') AS missing_columns",
            "size(found) AS header_cells",
        )
    )
    widths_df = (
        lines_df.where(IS_DATA_LINE)
        .groupBy("file_id", F.size(_line_cells()).alias("width"))
        .count()
    )
    return (
        headers_df.join(widths_df, "file_id", "left")
        .groupBy(*headers_df.columns)
        .agg(F.expr("sum(if(width != header_cells, count, 0)) AS ragged_lines"))
    )
