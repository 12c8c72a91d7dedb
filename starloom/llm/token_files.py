"""Storage format for a tokenised corpus: one stream of Simple-8b encoded token ids, with a document index.

``<path>/segments`` is a Parquet dataset with one row per stream segment. Documents never span segments. Columns:

- ``shard`` and ``shard_offset``: the shard (file) number and the segment's token offset within that shard;
- ``n_ids``, ``doc_ids`` and ``doc_lengths``;
- ``words``, ``block_offsets`` and ``escapes``: the fields of ``simple8b.EncodedBlocks``, as little-endian bytes.

``<path>/shards`` stores each shard's global token offset. It is written last, so it also serves as a commit marker.
All output goes through Spark's writers, so any Hadoop file system works and task retries do not create duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm import simple8b
from starloom.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_size
from starloom.llm.runtime import doc_id, ship_library, sanitized_text
from starloom.llm.tokenizer import ID_TYPE, broadcast_file, worker_encoder
from starloom.llm.words import text_slices

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "shard_offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        **dict.fromkeys(simple8b.EncodedBlocks._fields, pa.binary()),
    }
)


class TokenFiles:
    """Reads and writes the token files in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        ship_library(spark)

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        segment_ids: int = 1 << 17,
    ) -> None:
        """Tokenise each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

        Null or empty texts produce only ``end_id``, and long texts extend their segment. Null ``doc_id`` values sort
        first. Rows with a duplicate ``doc_id`` are all written, in deterministic order. Other columns are ignored,
        empty input produces an empty stream, and existing files are never overwritten.
        """
        tokenizer_broadcast = broadcast_file(self._spark, tokenizer_file)

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = worker_encoder(tokenizer_broadcast.value)
            shard = TaskContext.get().partitionId()
            shard_offset = 0
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_slices(batch["text"])
            ):
                ids = encoder.encode(rows["text"]).ended_by(end_id)
                for doc_slice in slice_by_size(ids.lengths, segment_ids):
                    values = ids.values[
                        ids.offsets[doc_slice.start] : ids.offsets[doc_slice.stop]
                    ]
                    location = {
                        "shard": shard,
                        "shard_offset": shard_offset,
                        "n_ids": len(values),
                    }
                    doc_index = {
                        "doc_ids": rows["doc_id"][doc_slice].to_pylist(),
                        "doc_lengths": ids.lengths[doc_slice],
                    }
                    yield pa.RecordBatch.from_pylist(
                        [location | doc_index | simple8b.encode(values).to_bytes()],
                        _SEGMENT_SCHEMA,
                    )
                    shard_offset += len(values)

        texts = documents.select(doc_id(), sanitized_text().alias("text")).withColumn(
            "tie", F.xxhash64("text")
        )
        sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        segments = sorted_texts.mapInArrow(
            encode_segments, from_arrow_schema(_SEGMENT_SCHEMA)
        )
        segments.write.option("parquet.enable.dictionary", False).parquet(
            f"{self._path}/segments", compression="none"
        )

        shard_sizes = (
            self._segments().groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        )
        shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{self._path}/shards"
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (32-bit integers)."""

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, encoded in _iter_encoded_segments(batches):
                ids = RaggedArray(
                    simple8b.decode(encoded).astype(ID_TYPE),
                    lengths_to_offsets(segment["doc_lengths"]),
                )
                doc_ids = pa.array(segment["doc_ids"], pa.int64())
                starts = segment["start"] + ids.offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": ids.lengths,
                        "ids": ids.to_blobs(),
                    }
                )

        return self._placed_segments().mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as contiguous chunks, each with its own ``start`` and ``ids``.

        Only blocks that overlap the range are decoded.
        """

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment, encoded in _iter_encoded_segments(batches):
                chunk_start = max(start, segment["start"])
                ids = simple8b.decode(
                    encoded, chunk_start - segment["start"], stop - segment["start"]
                )
                yield pa.record_batch(
                    {"start": [chunk_start], "ids": [ids.astype(ID_TYPE).tobytes()]}
                )

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_ids"), F.lit(stop)
        )
        return (
            self._placed_segments()
            .where(overlaps)
            .mapInArrow(decode_range, "start long, ids binary")
        )

    def _segments(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            f"{self._path}/segments"
        )

    def _placed_segments(self) -> DataFrame:
        # Safe to broadcast: 12 bytes per shard, and at most one shard per shuffle partition.
        shards = F.broadcast(
            self._spark.read.schema("shard int, shard_start long").parquet(
                f"{self._path}/shards"
            )
        )
        return (
            self._segments()
            .join(shards, "shard")
            .withColumn("start", F.col("shard_start") + F.col("shard_offset"))
        )


def _iter_encoded_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, simple8b.EncodedBlocks]]:
    for batch in batches:
        for row_index in range(len(batch)):
            [segment] = batch.slice(row_index, 1).to_pylist()
            yield segment, simple8b.EncodedBlocks.from_bytes(
                *(segment[name] for name in simple8b.EncodedBlocks._fields)
            )
