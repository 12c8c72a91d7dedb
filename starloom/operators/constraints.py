"""Data quality checks that return every violation of the constraints a relational warehouse would enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.domains import max_text_length, cast_to_declared_type
from starloom.operators.calendar import fill_missing_days
from starloom.operators.joins import lookup_join, salted_join, broadcast_if_small
from starloom.operators.rows import filter_not_null, union_with_labels, union_all
from starloom.session import materialize, shuffle_partitions


def primary_key_violations(
    df: DataFrame, keys: Sequence[str], batch_col: str = "batch_date"
) -> DataFrame:
    """Return the keys that contain a null or occur more than once, with the first and last batch of each.

    ``violation`` is ``null_key``, else ``conflict`` if the key's rows differ outside ``batch_col``, else ``duplicate``.
    """
    variants_df = df.groupBy(*[name for name in df.columns if name != batch_col]).agg(
        F.count("*").alias("_copies"),
        F.min(batch_col).alias("_first"),
        F.max(batch_col).alias("_last"),
    )
    null_key = reduce(or_, [F.isnull(key) for key in keys])
    violation = (
        F.when(null_key, "null_key")
        .when(F.count("*") > 1, "conflict")
        .when(F.sum("_copies") > 1, "duplicate")
    )
    key_stats_df = variants_df.groupBy(*keys).agg(
        violation.alias("violation"),
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("variants"),
        F.min("_first").alias("first_batch"),
        F.max("_last").alias("last_batch"),
    )
    return filter_not_null(key_stats_df, "violation")


def unique_violations(
    df: DataFrame, key: str, current_by: str | None = None
) -> DataFrame:
    """Return the non-null values of ``key`` shared by multiple distinct rows, as ``key_value`` and ``row_count``.

    If ``current_by`` is set, only the rows with each key's maximum value of that column are checked.
    """
    variants_df = (
        filter_not_null(df, key).distinct().withColumnRenamed(key, "key_value")
    )
    if current_by is None:
        counts_df = variants_df.groupBy("key_value").agg(
            F.count("*").alias("row_count")
        )
    else:
        batch_counts_df = variants_df.groupBy("key_value", current_by).count()
        counts_df = batch_counts_df.groupBy("key_value").agg(
            F.max_by("count", current_by).alias("row_count")
        )
    return counts_df.where("row_count > 1")


def foreign_key_violations(
    df: DataFrame, row_key: Sequence[str], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one violation per row and foreign key whose value is missing from its single-column table in ``targets``.

    Nulls are valid. Date targets are matched on the calendar day and reported in ``orphan_date``; all others are
    reported in ``orphan_id``. All columns are checked in one pass, and small targets are broadcast. For large targets,
    an extra pass finds the distinct orphan values. These are usually few enough to broadcast too; a column's
    references are shuffled row by row only when they are not.
    """
    kinds = {
        name: "orphan_date" if target.dtypes[0][1] == "date" else "orphan_id"
        for name, target in targets.items()
    }
    fk_values = {
        name: F.to_date(name) if kind == "orphan_date" else F.col(name)
        for name, kind in kinds.items()
    }
    types = {kind: targets[name].schema[0].dataType for name, kind in kinds.items()}
    orphan_cols = [kind for kind in ("orphan_id", "orphan_date") if kind in types]

    def build_reference(name: str, value: Column) -> Column:
        fields = [
            (value if kind == kinds[name] else F.lit(None))
            .cast(types[kind])
            .alias(kind)
            for kind in orphan_cols
        ]
        return F.struct(F.lit(name).alias("column_name"), *fields)

    def unpivot_references(
        source_df: DataFrame, keys: Sequence[str], filters: Mapping[str, Column]
    ) -> DataFrame:
        refs = [
            F.when(condition, build_reference(name, fk_values[name]))
            for name, condition in filters.items()
        ]
        return filter_not_null(
            source_df.select(*keys, F.explode(F.array(*refs)).alias("_finding")),
            "_finding",
        )

    def join_on_foreign_key(
        source_df: DataFrame, name: str, lookup_df: DataFrame
    ) -> DataFrame:
        return source_df.join(
            lookup_df.toDF(f"_match_{name}"),
            fk_values[name] == F.col(f"_match_{name}"),
            "left",
        )

    joined_df = df
    filters = {name: value.isNotNull() for name, value in fk_values.items()}
    large_targets = {}
    for target, names in _group_by_target(targets):
        target_keys_df, is_large = broadcast_if_small(
            df, target.toDF("_key").distinct()
        )
        for name in names:
            if is_large:
                large_targets[name] = target_keys_df.select(
                    build_reference(name, F.col("_key")).alias("_finding")
                )
            else:
                joined_df = join_on_foreign_key(joined_df, name, target_keys_df)
                filters[name] &= F.isnull(f"_match_{name}")
    if large_targets:
        refs_df = (
            unpivot_references(df, [], {name: filters[name] for name in large_targets})
            .groupBy("_finding")
            .count()
        )
        valid_refs_df = union_all(large_targets.values()).withColumn(
            "_known", F.lit(True)
        )
        refs_df = materialize(refs_df.join(valid_refs_df, "_finding", "left"))
        for name in list(large_targets):
            unmatched_df = refs_df.where(
                F.isnull("_known") & (F.col("_finding.column_name") == name)
            )
            orphans_df, too_many_orphans = broadcast_if_small(
                df, unmatched_df.select(f"_finding.{kinds[name]}")
            )
            if not too_many_orphans:
                joined_df, filters[name] = join_on_foreign_key(
                    joined_df, name, orphans_df
                ), F.isnotnull(f"_match_{name}")
                del large_targets[name]
    violations_df = unpivot_references(joined_df, row_key, filters)
    if large_targets:
        hot_hashes = _hot_reference_hashes(
            refs_df.where(F.col("_finding.column_name").isin(*large_targets))
        )
        violations_df = salted_join(
            violations_df,
            union_all(large_targets.values()),
            ["_finding"],
            "left_anti",
            hot_hashes,
        )
    return violations_df.select(*row_key, "_finding.*")


def _hot_reference_hashes(refs_df: DataFrame) -> list[int]:
    """Return the hashes of skewed references, whose ``count`` exceeds half an average shuffle partition."""
    skew_threshold = refs_df.agg(F.sum("count")).scalar() / (
        2 * shuffle_partitions(refs_df.sparkSession)
    )
    return [
        row[0]
        for row in refs_df.where(F.col("count") > skew_threshold)
        .select(F.xxhash64("_finding"))
        .collect()
    ]


def _group_by_target(
    targets: Mapping[str, DataFrame],
) -> list[tuple[DataFrame, list[str]]]:
    """Group the foreign key columns by the target DataFrame they reference."""
    unique_targets = {id(target): target for target in targets.values()}.values()
    return [
        (target, [name for name in targets if targets[name] is target])
        for target in unique_targets
    ]


def flag_orphans(df: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``is_orphan``, true if any non-null foreign key is missing from its single-column table in ``targets``."""
    flagged_df = df.withColumn("is_orphan", F.lit(False))
    for name, target in targets.items():
        keys_df = target.toDF(name).distinct().withColumn("_known", F.lit(True))
        is_orphan = F.expr(f"is_orphan OR (`{name}` IS NOT NULL AND _known IS NULL)")
        flagged_df = (
            lookup_join(flagged_df, keys_df, [name], like=df)
            .withColumn("is_orphan", is_orphan)
            .drop("_known")
        )
    return flagged_df


def domain_violations(
    df: DataFrame, declared_types: Mapping[str, str], key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the values that do not fit their declared SQL type, per column and group. Nulls are valid.

    Returns ``bad_rows``, ``bad_ids`` (their distinct count of ``key``) and, for text, the ``longest`` length.
    """
    checks, conditions = [], []
    for name, sql_type in declared_types.items():
        is_text = max_text_length(sql_type) is not None
        value = F.rtrim(name) if is_text else F.col(name)
        is_invalid = (
            value.isNotNull()
            & cast_to_declared_type(value, df.schema[name].dataType, sql_type).isNull()
        )
        length = F.length(value) if is_text else F.lit(None).cast("int")
        conditions.append(is_invalid)
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                is_invalid.alias("_bad"),
                length.alias("_length"),
            )
        )
    return (
        df.where(reduce(or_, conditions))
        .select(key, *by, F.inline(F.array(*checks)))
        .where("_bad")
        .groupBy("column_name", *by)
        .agg(
            F.count("*").alias("bad_rows"),
            F.count_distinct(key).alias("bad_ids"),
            F.max("_length").alias("longest"),
        )
    )


def daily_row_counts(
    tables: Mapping[str, DataFrame], date_col: str = "batch_date"
) -> DataFrame:
    """Return each table's daily ``row_count`` over the combined date range; ``passed`` is true if it is nonzero."""
    dates_df = union_with_labels(
        {name: df.select(date_col) for name, df in tables.items()}, "table_name"
    )
    counts_df = dates_df.groupBy(date_col).agg(
        *[F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    )
    unpivoted_df = fill_missing_days(counts_df, date_col).unpivot(
        date_col, list(tables), "table_name", "row_count"
    )
    return unpivoted_df.withColumn("passed", F.col("row_count") > 0)
