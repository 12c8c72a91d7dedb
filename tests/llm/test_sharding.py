"""Tests that sharding co-locates linked documents while keeping shards balanced."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.numbering import with_preceding_sum
from starloom.llm.sharding import admit_move_groups, shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir, make_df


def assert_balanced_and_contiguous(
    rows: list, num_shards: int, tolerance: float
) -> None:
    loads, slots = Counter(), defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean_load = loads.total() / num_shards
    assert set(loads) <= set(range(num_shards))
    assert all(
        abs(loads[shard] - mean_load)
        <= max(tolerance * mean_load, *(row.size for row in rows))
        for shard in range(num_shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_full_shards_swap_documents_without_exceeding_capacity():
    move_groups = pa.table(
        {"shard": [2, 2, 0, 1], "target": [0, 0, 1, 0], "size": [50, 3, 30, 30]}
    )
    admitted, loads = admit_move_groups(move_groups, np.array([100, 100, 100]), 95, 105)
    assert admitted["size"].to_pylist() == [3, 30, 30] and loads.tolist() == [
        103,
        100,
        97,
    ]


def test_label_propagation_removes_most_cross_shard_edges(spark):
    rng = random.Random(0)
    edges = [
        (doc_id, doc_id // 6 * 6 + rng.randrange(6))
        for doc_id in range(1200)
        for _ in range(4)
    ]
    docs_df = documents(
        spark, [(doc_id, "x" * rng.randrange(100)) for doc_id in range(1200)]
    )
    edges_df = make_df(spark, "one long, other long", [*edges, (0, None), (1, 99_999)])
    cut_sizes = []
    for passes in (0, 8):
        sharded_rows = shard_documents(docs_df, 4, edges_df, passes=passes).collect()
        assert_balanced_and_contiguous(sharded_rows, 4, 0.02)
        shard_by_doc = {row.doc_id: row.shard for row in sharded_rows}
        cut_sizes.append(
            sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        )
    assert len(shard_by_doc) == 1200 and cut_sizes[1] < cut_sizes[0] / 10


def test_shards_stay_balanced_with_skewed_duplicate_group(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = documents(
        spark,
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"text {doc_id}")
            for doc_id in range(6000)
        ],
    )
    sharded_rows = shard_documents(docs_df, 8).collect()
    assert_balanced_and_contiguous(sharded_rows, 8, 0)
    assert to_multiset(sharded_rows) == to_multiset(
        shard_documents(docs_df.repartition(3), 8)
    )


def test_shards_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = shard_documents(docs_df, 3)
    assert sharded_df.columns == docs_df.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(written_rows, 3, 0.02)
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.size, row.key) for row in written_rows
    ) == to_multiset(expected)
    assert shard_documents(documents(spark, []), 3).isEmpty()


def test_sample_corpus_duplicates_are_colocated(spark):
    texts = dict(sample_rows(scale="sf0.01"))
    sharded_rows = queries.balanced_shards(spark, data_dir("sf0.01")).collect()
    assert_balanced_and_contiguous(sharded_rows, 24, 0)
    expected = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()]
    assert to_multiset(
        (row.doc_id, row.text_crc32) for row in sharded_rows
    ) == to_multiset(expected)
    num_duplicates = len(texts) - len(set(texts.values()))
    assert (
        len({(texts[row.doc_id], row.shard) for row in sharded_rows})
        - len(set(texts.values()))
        < 0.05 * num_duplicates
    )


def test_hot_key_running_totals_span_partitions_without_gaps(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).selectExpr("id", "least(id % 3, 1) AS key")
    totals_df = with_preceding_sum(
        skewed_df, "before", F.lit(2), ["id"], ["key"]
    ).withColumn("task", F.spark_partition_id())
    hot_key_rows = totals_df.where("key = 1").collect()
    assert sorted(row.before for row in hot_key_rows) == list(range(0, 12_000, 2))
    assert max(Counter(row.task for row in hot_key_rows).values()) < 1500
