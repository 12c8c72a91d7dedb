"""Structured Streaming versions of the load jobs.

Each job returns configured ``DataStreamWriter`` objects. Start them with your own trigger to keep them running,
or pass them to ``run_until_caught_up`` to process the available data and stop. Progress is checkpointed, and
every sink handles replayed micro-batches idempotently, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def foreach_batch_writer(
    stream_df: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``process_batch``, which must be idempotent."""
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _: process_batch(df)
    )


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run the writers concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
