"""Running totals in a deterministic pseudo-random order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions

_SLICES_PER_PARTITION = 4


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    id_cols: Sequence[str],
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows with the same ``keys``. Keys must not be null.

    Rows are ordered by a hash of the output column name and ``id_cols``, with ``ties`` as tiebreakers. The leading bits
    of the hash split each group into even buckets, so no single task has to process a whole group. The result does not
    depend on the number of buckets. ``df`` is read twice.
    """
    bucket_bits = (
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(output_col), *id_cols), 1)
    bucketed = df.withColumns(
        {"_weight": weight, "_slice": F.shiftright(sort_hash, 63 - bucket_bits)}
    )

    def sum_preceding(partition: Sequence[str], *order: Column | str) -> Column:
        frame = (
            Window.partitionBy(*partition)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_weight").over(frame) - F.col("_weight")

    bucket_keys = [*keys, "_slice"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding(keys, "_slice").alias("_carried")
    )
    preceding_sum = F.col("_carried") + sum_preceding(
        bucket_keys, sort_hash, *id_cols, *ties
    )
    return bucketed.join(bucket_offsets, bucket_keys).select(
        *df.columns, preceding_sum.alias(output_col)
    )
