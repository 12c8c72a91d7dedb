"""Running aggregates per key, with hot keys split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import hash_in
from starloom.operators.rows import with_columns_computed_once
from starloom.session import materialize, shuffle_partitions

# Slices vary in size and are hash-partitioned; with this many, the largest partition is about 1.5x the average.
_BOUNDARIES_PER_PARTITION = 64
_MAX_BOUNDARIES = 262_144

# A key that fills less than a quarter of a partition is not worth slicing.
_HOT_KEY_MIN_BOUNDARIES = _BOUNDARIES_PER_PARTITION // 4


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined with ``merge``; null means no rows."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def with_rank_in_array(
    df: DataFrame, rank_col: str, is_at_most: Callable[[str], str], max_length: int
) -> DataFrame:
    """Add ``rank_col``: the number of elements <= the row's value in a sorted array of up to ``max_length`` elements.

    ``is_at_most`` maps a SQL index expression to the SQL for that comparison, which must be null past the end of the
    array. The binary search is unrolled because higher-order array functions do not support code generation.
    """
    df = df.withColumn(rank_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            rank_col,
            F.expr(
                f"{rank_col} + if({is_at_most(f'{rank_col} + {step - 1}')}, {step}, 0)"
            ),
        )
    return with_columns_computed_once(df, {rank_col: F.col(rank_col)})


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each key, with hot keys split into contiguous slices.

    A window runs within each slice and is merged with the aggregate of the preceding slices, taken from a summary
    with one row per slice. The result matches a plain window regardless of the slice boundaries.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Split ``df`` into slices. Keys must be non-null and ``order_by`` must have no ties within a key.

        Without keys, all rows form one sequence. ``df`` is read several times; materialize it if it is expensive.
        """
        # Boundaries are sampled, as in range partitioning; they only affect how the work is distributed.
        num_boundaries = min(
            _BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession),
            _MAX_BOUNDARIES,
        )
        sample = materialize(
            df.select(*keys, *order_by).sample(
                min(1.0, num_boundaries / max(df.count(), 1)), seed=0
            )
        )
        is_sliced = _hot_key_condition(sample, keys) if keys else F.lit(True)
        if is_sliced is None:
            return cls(
                df.withColumn("_slice", F.lit(0)), tuple(keys), tuple(order_by), None
            )
        sort_key = F.struct(*keys, *order_by)
        boundaries = (
            sample.where(is_sliced).agg(F.sort_array(F.collect_list(sort_key))).scalar()
        )
        with_boundaries = df.withColumns({"_cuts": boundaries, "_position": sort_key})
        sliced = with_rank_in_array(
            with_boundaries,
            "_slice",
            lambda index: f"get(_cuts, {index}) <= _position",
            num_boundaries,
        )
        return cls(
            sliced.drop("_cuts", "_position"), tuple(keys), tuple(order_by), is_sliced
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_preceding(self, **aggs: MergeableAggregate) -> OrderedRows:
        """Add one column per aggregate, computed over all preceding rows of the key; null on the key's first row."""
        slice_key = [*self.keys, "_slice"]
        preceding_rows = (
            Window.partitionBy(*slice_key)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        windowed = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in aggs.items()
            }
        )
        if self.is_sliced is None:
            return replace(self, sliced=windowed)

        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()
        ]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            agg.aggregate(name).over(preceding_slices).alias(f"_{name}")
            for name, agg in aggs.items()
        ]
        summary = (
            self.sliced.where(self.is_sliced)
            .groupBy(*slice_key)
            .agg(*slice_aggs)
            .select(*slice_key, *prefix_aggs)
        )
        # Safe to broadcast: the summary has at most two rows per boundary, regardless of data size.
        merged = windowed.join(F.broadcast(summary), slice_key, "left").withColumns(
            {
                name: agg.merge(F.col(f"_{name}"), F.col(name))
                for name, agg in aggs.items()
            }
        )
        return replace(self, sliced=merged.select(*windowed.columns))


def _hot_key_condition(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with enough sampled boundaries to be sliced, or None if there are none."""
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_hashes = [
        row.key
        for row in key_counts.where(F.col("count") >= _HOT_KEY_MIN_BOUNDARIES).collect()
    ]
    return hash_in(keys, hot_hashes) if hot_hashes else None
