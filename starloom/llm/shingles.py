"""Build the shingle sets of a corpus, each sorted in the same global order, rarest shingle first.

A corpus has about as many distinct shingles as words, so counting them dominates the cost of a similarity join. To
avoid shuffling one row per shingle, the distinct texts are hash-partitioned into groups of a few megabytes. Each group
counts its shingles locally and sends one packed array of 32-bit keys to each hash bucket; the bucket sums the counts
and returns one byte per key. Even a shingle found in a third of the corpus is therefore sent only once per group.

A key collision only overestimates the frequency of the colliding shingles, and does so consistently across texts. The
sets themselves store 56-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from starloom.llm.runtime import doc_id, fingerprint, ship_library, sanitized_text
from starloom.llm.words import SLICE_BYTES, hash_windows, split_ascii_lower, text_slices
from starloom.operators.joins import hash_in, hot_key_hashes

_SHINGLE_SET_SCHEMA = "fingerprint binary, first_id long, copies long, n_shingles long, shared binary, prefix array<long>"
_HASH_BITS = 56

# Tokenizing uses many times the text's size in memory, and idle Python workers do not release it.
_SLICE_BYTES = 1 << 19


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    batches = [
        _shingle_slice(texts[batch_slice], width)
        for batch_slice in text_slices(texts, _SLICE_BYTES)
    ]
    values, lengths = zip(*((batch.values, batch.lengths) for batch in batches))
    return RaggedArray(
        np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
    )


def _shingle_slice(texts: pa.Array, width: int) -> RaggedArray:
    words = split_ascii_lower(texts).hashed()
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    # Zero-pad each text so that short texts still fill one window.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    shingles = RaggedArray(
        hash_windows(padded, width)[ranges(starts, counts)] >> (64 - _HASH_BITS),
        lengths_to_offsets(counts),
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.holding(shingles.values.view(np.int64)).where(is_first[:-1])


def prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each set's prefix. Similar sets always have overlapping prefixes."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_shared - min_overlap + 1, 0, n_shared)


def ordered_sets(
    documents: DataFrame, doc_metadata: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text, with its ``fingerprint``, lowest ``first_id``, ``copies`` and ``n_shingles``.

    Shingles unique to one text sort first and cannot appear in any intersection, so they are only counted. ``shared``
    packs the rest as ascending 64-bit integers with the frequency in the top byte, and ``prefix`` lists those used as
    join keys. Both are empty if a text has too many unique shingles to be similar to any other.

    ``doc_metadata`` must have the ``fingerprint`` and ``n_bytes`` of every document.
    """
    spark = documents.sparkSession
    ship_library(spark)
    total_bytes = doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0
    n_groups = max(
        -(-total_bytes // SLICE_BYTES), spark.sparkContext.defaultParallelism
    )

    def build_keys(sets: RaggedArray) -> np.ndarray:
        """Pack each shingle's bucket into the upper 32 bits and its key within that bucket into the lower 32."""
        return (sets.values >> 32) % n_groups << 32 | sets.values & 0xFFFFFFFF

    def count_shingles(texts: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            build_keys(shingle_sets(texts["text"].combine_chunks(), width)),
            return_counts=True,
        )
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        by_bucket = RaggedArray(keys.astype(np.uint32), np.append(starts, len(keys)))
        packed = {
            "keys": by_bucket.to_blobs(),
            "counts": by_bucket.holding(counts.astype(np.uint32)).to_blobs(),
        }
        return pa.table(
            {
                "sender": pa.repeat(texts["group"][0], len(starts)),
                "bucket": keys[starts] >> 32,
            }
            | packed
        )

    def sort_shingles(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = shingle_sets(texts["text"].combine_chunks(), width)
        levels = RaggedArray.from_blobs(
            frequencies.sort_by("bucket")["levels"], np.uint8
        ).values
        levels = levels[np.unique(build_keys(sets), return_inverse=True)[1]]
        lengths = prefix_lengths(
            sets.lengths, sets.holding(levels > 0).sums(), threshold
        )
        keep_mask = (levels > 0) & np.repeat(lengths > 0, sets.lengths)
        shared = sets.holding(
            levels.astype(np.int64) << _HASH_BITS | sets.values
        ).where(keep_mask)
        for row in np.flatnonzero(lengths):
            shared[row].sort()
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            shared.values[ranges(shared.offsets[:-1], lengths)],
        )
        passthrough = {
            name: texts[name] for name in ("fingerprint", "first_id", "copies")
        }
        return pa.table(
            passthrough
            | {
                "n_shingles": sets.lengths,
                "shared": shared.to_blobs(),
                "prefix": prefixes,
            }
        )

    texts = _distinct_texts(
        documents, hot_key_hashes(doc_metadata, ["fingerprint"]), n_groups
    ).groupBy("group")
    partial_counts = texts.applyInArrow(
        count_shingles, "sender long, bucket long, keys binary, counts binary"
    )
    bucket_levels = partial_counts.groupBy("bucket").applyInArrow(
        _bucket_frequencies, "sender long, bucket long, levels binary"
    )
    return texts.cogroup(bucket_levels.groupBy("sender")).applyInArrow(
        sort_shingles, _SHINGLE_SET_SCHEMA
    )


def _distinct_texts(
    documents: DataFrame, hot_hashes: list[int], n_groups: int
) -> DataFrame:
    """Deduplicate texts and partition them by ``group`` in one shuffle, pre-aggregating hot texts to limit skew."""
    df = documents.select(
        sanitized_text().alias("text"),
        doc_id().alias("first_id"),
        F.lit(1).alias("copies"),
    )
    aggs = (F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
    if hot_hashes:
        hashed = df.withColumn("fingerprint", fingerprint())
        is_hot = hash_in(["fingerprint"], hot_hashes)
        df = (
            hashed.where(~is_hot)
            .drop("fingerprint")
            .unionByName(hashed.where(is_hot).groupBy("text").agg(*aggs))
        )
    partitioned = df.withColumn(
        "group", F.pmod(F.xxhash64("text"), F.lit(n_groups))
    ).repartition("group")
    return (
        partitioned.groupBy("group", "text")
        .agg(*aggs)
        .withColumn("fingerprint", fingerprint())
    )


def _bucket_frequencies(sent: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of each key sent by each group. Level 0 means a single text."""
    keys = RaggedArray.from_blobs(sent["keys"], np.uint32)
    counts = RaggedArray.from_blobs(sent["counts"], np.uint32)
    inverse = np.unique(keys.values, return_inverse=True)[1]
    levels = np.minimum(
        np.rint(4 * np.log2(np.bincount(inverse, counts.values))), 127
    ).astype(np.uint8)
    return sent.select(["sender", "bucket"]).append_column(
        "levels", keys.holding(levels[inverse]).to_blobs()
    )
