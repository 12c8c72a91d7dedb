"""Persisted sketches that answer queries without rescanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starloom.functions.dates import month_start
from starloom.operators.rows import filter_not_null
from starloom.operators.sketches import (
    probe_bloom_filter,
    bloom_word_count,
    build_bloom_filter,
    estimate_distinct_count,
    build_hll_sketches,
)
from starloom.schemas import DATE, ID, columns
from starloom.sources.table import StoredTable


class CustomerReach:
    """HyperLogLog sketches of customer ids, one per store and month. Adding sales is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, columns(store_id=ID, month_start=DATE, sketch=BinaryType())
        )

    def add(self, sales: DataFrame) -> None:
        group_keys = ["store_id", "month_start"]
        monthly = sales.withColumn("month_start", month_start("payment_date"))
        valid_sales = filter_not_null(monthly, "customer_id", "store_id")
        sketches = self.table.read().unionByName(
            build_hll_sketches(valid_sales, group_keys, "customer_id")
        )
        self.table.overwrite(
            sketches.groupBy(*group_keys).agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct ``customers`` per store and month. A null key marks the total across that dimension."""
        return (
            self.table.read()
            .cube("store_id", "month_start")
            .agg(estimate_distinct_count().alias("customers"))
        )


class PaymentBloomFilter:
    """A Bloom filter of stored payment ids, using two bytes per id. Only possible matches need a fact table lookup."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, columns(word_no=ID, bits=ID), sort_by=["word_no"]
        )

    def rebuild(self, sales: DataFrame, growth_factor: float = 1.25) -> None:
        """Rebuild the filter from ``sales``, with capacity for ``growth_factor`` times the current row count."""
        row_count = sales.count()
        capacity = int(row_count * growth_factor)
        size = bloom_word_count(capacity)
        self.table.overwrite(
            build_bloom_filter(sales, "payment_id", size),
            {"size": size, "room": capacity - row_count},
        )

    def add(self, sales: DataFrame) -> bool:
        """Add a batch and return whether it fits the capacity. If not, false positives rise until ``rebuild``."""
        metadata = self.table.notes()
        remaining = metadata["room"] - sales.count()
        words = self.table.read().unionByName(
            build_bloom_filter(sales, "payment_id", metadata["size"])
        )
        self.table.overwrite(
            words.groupBy("word_no").agg(F.bit_or("bits").alias("bits")),
            {"room": remaining},
        )
        return remaining >= 0

    def screen(self, payments: DataFrame) -> DataFrame:
        """Return each incoming id with its ``deliveries`` count and ``maybe_stored`` (false means definitely new)."""
        ids = (
            filter_not_null(payments, "payment_id")
            .groupBy("payment_id")
            .agg(F.count("*").alias("deliveries"))
        )
        return probe_bloom_filter(
            ids,
            "payment_id",
            self.table.read(),
            self.table.notes()["size"],
            "maybe_stored",
        )
