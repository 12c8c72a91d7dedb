"""Sketches for large tables: distinct counts, heavy hitters and set membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import filter_not_null

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_HLL_PRECISION = 14

# Six bits per key and an average of four keys per 64-bit word: about 0.4 percent false positives.
_BITS_PER_KEY = 6
_KEYS_PER_WORD = 4


def build_hll_sketches(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of ``value_col`` per group."""
    return df.groupBy(*group_by).agg(
        F.hll_sketch_agg(value_col, _HLL_PRECISION).alias("sketch")
    )


def estimate_distinct_count() -> Column:
    """Return an aggregate that merges a group's ``sketch`` column and estimates its distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for values in at least a ``min_support`` fraction of the non-null rows.

    A Misra-Gries pass finds at most ``2 / min_support`` candidates with no false negatives; a second pass counts
    them exactly. Neither shuffles more than that many rows per task.
    """
    values = filter_not_null(df, column).select(F.col(column).alias("value"))
    candidates = values.freqItems(["value"], min_support / 2).select(
        F.explode("value_freqItems").alias("key_value")
    )
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("key_value"), "left"
        )
        .groupBy("key_value")
        .agg(F.count("*").alias("row_count"))
    )
    is_frequent = F.col("row_count") >= counts.agg(F.sum("row_count")).scalar() * F.lit(
        min_support
    ).cast("decimal(9,9)")
    return counts.where(F.col("key_value").isNotNull() & is_frequent)


def bloom_word_count(key_count: int) -> int:
    """Return the number of 64-bit words a Bloom filter needs for ``key_count`` keys."""
    return key_count // _KEYS_PER_WORD + 1


def _bloom_position(key: str, num_words: int) -> dict[str, Column]:
    """Return the key's word index and bit mask. A shift uses only the low six bits of the shift amount."""
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * index}) & 63))"
        for index in range(_BITS_PER_KEY)
    ]
    return {
        "word_no": F.expr(f"pmod(xxhash64(`{key}`), {num_words}L)"),
        "_mask": F.expr(" | ".join(bits)),
    }


def build_bloom_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter as a table of ``word_no`` and ``bits``, so it need not fit on a single machine."""
    positions = filter_not_null(df, key).withColumns(_bloom_position(key, num_words))
    return positions.groupBy("word_no").agg(F.bit_or("_mask").alias("bits"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` to rows with distinct keys; it is false only if the key is definitely not in the filter."""
    probed = df.withColumns(_bloom_position(key, num_words)).join(
        bloom_filter, "word_no", "left"
    )
    return probed.select(
        *df.columns, F.expr("(bits & _mask) <=> _mask").alias(output_col)
    )
