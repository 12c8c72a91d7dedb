"""Row-level projections and filters."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.domains import cast_to_declared_type
from starloom.functions.missing import is_absent
from starloom.functions.text import concat_matching_names, rtrim_to_null
from starloom.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as a leading ``label_col``. Missing columns are null."""
    return union_all(
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
        fill_missing=True,
    )


def with_columns_computed_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but avoid re-evaluating expensive expressions.

    When the optimizer pushes a filter below a projection, it inlines the projected expressions once per reference.
    It cannot do that with a generator, so the expressions are wrapped in one that yields exactly one row.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    generated = df.select(
        *[name for name in df.columns if name not in exprs],
        F.inline(F.array(struct_col)),
    )
    return generated.select(*dict.fromkeys([*df.columns, *exprs]))


def in_deterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by the unique ``key``, so seeded algorithms are reproducible regardless of input order."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)


def project_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_map``, in that order."""
    return df.select(*column_map).toDF(*column_map.values())


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where all ``cols`` are non-null, using a predicate that can be pushed down to the scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))


def absent_value_flags(
    df: DataFrame, optional: Collection[str] = ()
) -> dict[str, Column]:
    """Return a null-or-NaN flag for each column not in ``optional``."""
    required = [field for field in df.schema if field.name not in optional]
    return {
        field.name: is_absent(F.col(field.name), field.dataType) for field in required
    }


def drop_incomplete(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Drop rows with a null or NaN in any column not in ``optional``."""
    return df.where(~reduce(or_, absent_value_flags(df, optional).values()))


def add_insert_date(df: DataFrame, batch_date: date | None = None) -> DataFrame:
    """Replace the ``batch_date`` column with ``insert_date``: the given date, or else each row's ``batch_date``."""
    insert_date = F.col("batch_date") if batch_date is None else F.lit(batch_date)
    return df.withColumn("insert_date", insert_date).drop("batch_date")


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from all string columns and convert empty strings to null."""
    return df.withColumns(
        {name: rtrim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def cast_to_schema(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared SQL types, as a database would on insert, but without failing.

    Strings are normalized first. Values that fail to cast become null, and ``failed_columns`` lists their columns.
    """
    converted, failed = {}, {}
    for name, sql_type in declared_types.items():
        dtype = df.schema[name].dataType
        value = rtrim_to_null(name) if dtype.typeName() == "string" else F.col(name)
        converted[name] = cast_to_declared_type(value, dtype, sql_type)
        failed[name] = value.isNotNull() & converted[name].isNull()
    return df.withColumns(
        {**converted, "failed_columns": concat_matching_names(failed)}
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, numbered by ``row_no``. No task holds more rows."""
    other_cols = [name for name in df.columns if name not in order_by]
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_by, *other_cols))).alias("rows")
        )
    )
    numbered = top_rows.select(F.posexplode("rows")).selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
    return numbered.select("row_no", *df.columns)
