"""Skew-aware joins for large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import (
    broadcast_threshold,
    estimated_bytes,
    input_bytes,
    materialize,
    shuffle_partitions,
)

# Inputs up to this multiple of the broadcast threshold fit in a single task, regardless of skew.
_SINGLE_TASK_FACTOR = 8

# Hot keys are detected from a sample and must appear in it a minimum number of times.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5

_MAX_SALTS = 4096


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join against a ``lookup`` that has few rows per key.

    The lookup is broadcast only if its estimated or, failing that, its measured size is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the hot keys of ``df`` are salted. Adaptive query execution
    is not enough here: it does not split a skewed join whose other side was just aggregated on the same key.

    Detecting hot keys scans ``df``. If that is expensive, pass a table with a similar key distribution as ``like``.
    """
    lookup, needs_salt = broadcast_if_small(df, lookup)
    hot_hashes = (
        hot_key_hashes(df if like is None else like, keys) if needs_salt else []
    )
    return salted_join(df, lookup, keys, how, hot_hashes)


def broadcast_if_small(df: DataFrame, lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, with a broadcast hint if its measured size allows, and whether ``df`` may need salting."""
    threshold = broadcast_threshold(df.sparkSession)
    if (
        input_bytes(df) <= _SINGLE_TASK_FACTOR * threshold
        or estimated_bytes(lookup) <= threshold
    ):
        return lookup, False
    if threshold > 0:
        lookup = materialize(lookup)
        if _fits_size_limit(lookup, threshold):
            return F.broadcast(lookup), False
    return lookup, True


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Run an inner equi-join of distinct rows where both sides may be skewed on the keys in ``hot_hashes``.

    Each hot key is salted over a square grid with a few cells per shuffle partition. A left row is replicated along
    one grid row and a right row along one grid column, so each pair matches exactly once and the replication factor
    is only the grid's side length.
    """
    if not hot_hashes:
        return left.join(right, list(keys))
    grid_size = math.isqrt(min(4 * shuffle_partitions(left.sparkSession), _MAX_SALTS))
    num_salts = F.when(hash_in(keys, hot_hashes), grid_size).otherwise(1)

    def add_grid_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = df.withColumn(hashed_col, F.pmod(F.hash(*df.columns), num_salts))
        return salted.withColumn(
            exploded_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    salt_cols = ["_line", "_column"]
    return (
        add_grid_salts(left, *salt_cols)
        .join(add_grid_salts(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys, including null, that would fill half a shuffle partition (max two per partition)."""
    key_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    half_partition = key_counts.agg(F.sum("count")).scalar() / (
        2 * shuffle_partitions(df.sparkSession)
    )
    hot_keys = key_counts.where(
        F.col("count") >= F.greatest(half_partition, F.lit(_MIN_SAMPLE_COUNT))
    )
    return [row.key for row in hot_keys.collect()]


def hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that is true when the ``xxhash64`` of ``keys`` is in ``hashes``."""
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({quoted_keys}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Run a shuffle join that salts hot keys across all partitions and replicates only their lookup rows.

    The result matches a plain join for any ``hot_hashes``. The salt is a hash of the first two non-key columns and
    the input partition ID, so exact duplicates are spread too. A retried task computes the same salts.
    """
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    is_hot = hash_in(keys, hot_hashes)
    num_salts = min(4 * shuffle_partitions(df.sparkSession), _MAX_SALTS)
    row_hash = F.hash(
        F.spark_partition_id(), *[name for name in df.columns if name not in keys][:2]
    )
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how
    )
    return salted.drop("_salt")


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Check that ``df`` fits in ``max_bytes``, at eight bytes per value plus the JSON size of variable-width values."""
    fixed_bytes = df.count() * 8 * (len(df.columns) + 1)
    variable_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    if fixed_bytes > max_bytes or not variable_cols:
        return fixed_bytes <= max_bytes
    return (
        fixed_bytes
        + (
            df.agg(F.sum(F.octet_length(F.to_json(F.struct(*variable_cols))))).first()[
                0
            ]
            or 0
        )
        <= max_bytes
    )
