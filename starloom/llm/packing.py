"""Pack tokenised documents into fixed-length training sequences with little padding and few splits.

A document is split only if it exceeds the sequence length. Piece lengths are aggregated into a small histogram, from
which ``cutting_stock`` computes packing patterns. Each piece is then ranked within its size bucket, and its rank
determines its sequence. The token ids are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.cutting_stock import plan_cuts
from starloom.llm.numbering import with_preceding_sum
from starloom.llm.ragged import RaggedArray, ranges
from starloom.llm.runtime import doc_id, ship_library, stored, sanitized_text
from starloom.llm.tokenizer import ID_TYPE, broadcast_file, worker_encoder
from starloom.llm.words import text_slices

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    sizes: int = 256,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each piece has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens`` (document length including the
    end token) and ``ids`` as 32-bit integers. ``sequence_id`` and the ``offset`` in the sequence are zero-based and
    contiguous. For planning, lengths are rounded up into ``sizes`` buckets; more buckets reduce padding but take longer
    to plan.

    A null or empty text produces one piece containing only the end token. Rows with null or duplicate ids are packed
    normally. Pieces in a bucket are ranked by hash, so the result does not depend on the partitioning. Other columns
    are ignored, and empty input produces empty output.
    """
    split_docs = _split_documents(documents, tokenizer_file, end_id, capacity)
    pieces = stored(
        split_docs.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    assignments = _assign_pieces(
        pieces.select("piece", "doc_id", "start", "length"),
        capacity,
        min(sizes, capacity),
    )
    return pieces.join(assignments.hint("shuffle_hash"), "piece").drop("piece")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Build one row per ``pack_documents`` sequence: ``ids`` padded to ``capacity``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            padded.alias("ids"),
        )
    )


def _split_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    ship_library(documents.sparkSession)
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            ids = encoder.encode(rows["text"]).ended_by(end_id)
            piece_counts = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
            starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            pieces = RaggedArray(
                ids.values, np.append(ids.offsets[doc_idx] + starts, len(ids.values))
            )
            columns = [
                rows["doc_id"].take(doc_idx),
                starts,
                pieces.lengths,
                ids.lengths[doc_idx],
                pieces.to_blobs(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return documents.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def _assign_pieces(pieces: DataFrame, capacity: int, n_buckets: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece``.

    A piece's ``size`` is its length in units of ``capacity / n_buckets``, rounded up.
    """
    bucketed = pieces.withColumn(
        "size", F.expr(f"(length * {n_buckets} + {capacity - 1}) div {capacity}")
    )
    histogram = sorted(bucketed.groupBy("size").count().collect())
    slots = _plan_slots(
        pieces.sparkSession, *np.array(histogram, np.int64).reshape(-1, 2).T, n_buckets
    )

    ranked = with_preceding_sum(
        bucketed,
        "rank",
        F.lit(1),
        ["doc_id", "start"],
        ["size"],
        ties=["length", "piece"],
    )
    # Safe to broadcast: there is one slot per pattern and size, so the bucket count bounds the table for any input.
    slotted = ranked.join(F.broadcast(slots), "size").where(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = slotted.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    return assigned.select(
        "piece", "sequence_id", _offset_in_sequence().alias("offset")
    )


def _plan_slots(
    spark: SparkSession, sizes: np.ndarray, demands: np.ndarray, n_buckets: int
) -> DataFrame:
    """Return one row per pattern and size, with the range of ranks assigned to that pattern's sequences."""
    slots, next_rank, next_sequence = [], np.zeros_like(demands), 0
    for pattern, n_sequences in plan_cuts(sizes, demands, n_buckets):
        end_rank = next_rank + pattern * n_sequences
        slots += [
            (sizes[i], next_rank[i], end_rank[i], pattern[i], next_sequence)
            for i in np.flatnonzero(pattern)
        ]
        next_rank, next_sequence = end_rank, next_sequence + n_sequences
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            list(_SLOT_COLUMNS),
        )
    )


def _offset_in_sequence() -> Column:
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return F.sum("length").over(sequence_window) - F.col("length")
