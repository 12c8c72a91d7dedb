"""Test scalability on large, skewed data: partition balance, broadcast size limits and scan pruning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.models.recommendations import candidate_ranks
from starloom.operators.changes import prune_by_key_range
from starloom.operators.constraints import foreign_key_violations
from starloom.operators.history import mark_new_versions
from starloom.operators.itemsets import pairs_within_baskets
from starloom.operators.joins import hot_key_hashes, lookup_join
from starloom.operators.ordered import OrderedRows, sum_of
from starloom.queries.staging import create_warehouse
from starloom.queries.storage import RAW_SALES_JOIN
from starloom.reports.sales import sales_by_dimensions
from starloom.session import estimated_bytes, materialize
from starloom.sources.inputs import read_input
from starloom.sources.views import run_sql
from starloom.sources.warehouse import Mart
from starloom.streaming.matching import new_matches
from tests.support import at, to_multiset, data_dir, executed_plan

ROWS = 60_000
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def largest_partition(df: DataFrame) -> int:
    """Return the row count of the largest partition.

    The checksum references every column so the optimizer cannot eliminate the join or window under test.
    """
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.bit_xor(F.hash(*df.columns))
    )
    return max(row.size for row in partition_sizes.collect())


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return (
        spark.range(ROWS)
        .groupBy(F.expr("id DIV 2 AS key"))
        .agg(F.max("id").alias("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, setting, how):
    setting(BROADCAST_THRESHOLD_SETTING, -1)
    joined_df = lookup_join(skewed, lookup, ["key"], how)
    summary_exprs = ["count(*)", "bit_xor(xxhash64(*))"]
    assert "_salt" in executed_plan(joined_df)
    assert to_multiset(joined_df.selectExpr(*summary_exprs)) == to_multiset(
        skewed.join(lookup, "key", how).selectExpr(*summary_exprs)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(skewed, lookup, setting):
    setting(BROADCAST_THRESHOLD_SETTING, -1)
    setting("spark.sql.adaptive.enabled", False)
    assert largest_partition(skewed.join(lookup, "key", "left")) > ROWS / 3
    assert largest_partition(lookup_join(skewed, lookup, ["key"])) < ROWS / 4


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert hot_key_hashes(spark.range(ROWS), ["id"]) == []


def test_lookup_is_broadcast_only_below_size_threshold(skewed, lookup, setting):
    setting(BROADCAST_THRESHOLD_SETTING, 10_000)
    small_lookup = lookup.where("value % 1000 = 1")
    assert "Broadcast" in executed_plan(lookup_join(skewed, small_lookup, ["key"]))
    assert "Broadcast" not in executed_plan(
        lookup_join(
            skewed,
            small_lookup.withColumn("text", F.expr("repeat('x', 1000)")),
            ["key"],
        )
    )
    assert "Broadcast" not in executed_plan(lookup_join(skewed, lookup, ["key"]))


def test_size_estimates_stay_bounded_over_repeated_joins(spark):
    df = spark.range(100)
    for _ in range(12):
        df = materialize(df.join(df, "id"))
    assert estimated_bytes(df) < 2**63 and to_multiset(df) == to_multiset(
        spark.range(100)
    )


def test_global_running_total_is_distributed_across_partitions(skewed, setting):
    setting("spark.sql.adaptive.enabled", False)
    running_df = (
        OrderedRows.of(skewed, [], ["id"]).with_preceding(total=sum_of("id")).rows
    )
    assert largest_partition(running_df) < ROWS / 4


def test_all_foreign_keys_are_checked_in_three_fact_table_scans(spark, setting):
    setting(BROADCAST_THRESHOLD_SETTING, 10_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    date_exprs = [
        f"date_add(DATE '2007-01-01', CAST(id % {span} AS INT)) AS day{span}"
        for span in (30, 31, 32)
    ]
    source_df = spark.range(ROWS).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS customer", "id % 9000 AS film", *date_exprs
    )
    fact_df = source_df.mapInArrow(count_rows, source_df.schema)
    referenced_tables = {
        "customer": spark.range(ROWS - 3),
        "film": spark.range(1, 9000),
    }
    referenced_tables |= dict.fromkeys(
        ["day30", "day31", "day32"], fact_df.select("day30")
    )
    violation_counts = dict(
        foreign_key_violations(fact_df, ["id"], referenced_tables)
        .groupBy("column_name")
        .count()
        .collect()
    )
    assert violation_counts == {
        "customer": 2,
        "film": 7,
        "day31": ROWS // 31,
        "day32": ROWS // 16,
    }
    assert rows_read.value == 3 * ROWS


def test_stream_matches_for_hot_rental_key_are_distributed_across_partitions(
    spark, setting
):
    setting(BROADCAST_THRESHOLD_SETTING, -1)
    setting("spark.sql.adaptive.enabled", False)
    events = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 6 + 1) AS rental_id",
        "DATE '2007-12-20' AS batch_date",
        "if(id % 2 = 0, id, NULL) AS payment_id",
        "id AS inventory_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS return_date",
        "true AS is_new",
    )
    matches = new_matches(events, max_days=3)
    assert (
        matches.count() == 1500**2 + 1500 * 4
        and largest_partition(matches) < 1500**2 / 3
    )


def test_oversized_basket_pairs_are_distributed_across_partitions(spark, setting):
    setting(BROADCAST_THRESHOLD_SETTING, -1)
    setting("spark.sql.adaptive.enabled", False)
    basket_exprs = [
        "if(id % 3 = 0, 0, id) AS number",
        "if(id % 3 = 0, 1000, 1) AS size",
    ]
    basket_items = spark.range(3000).selectExpr(
        "array(0) AS prefix", "id AS item", *basket_exprs
    )
    pairs = pairs_within_baskets(basket_items)
    assert pairs.count() == 499_500 and largest_partition(pairs) < 499_500 / 3


def test_candidate_ranks_for_hot_customer_key_are_distributed_across_partitions(spark):
    customers = spark.range(4000).selectExpr(
        "id AS customer_id", f"if(id = 0, {ROWS // 3}, 0) AS films_seen"
    )
    ranks_df = candidate_ranks(customers, 10)
    assert (
        ranks_df.distinct().count() == ROWS and largest_partition(ranks_df) < ROWS / 5
    )


def test_aqe_splits_skewed_rental_join_in_user_sql(spark, setting):
    setting(BROADCAST_THRESHOLD_SETTING, -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    batch_df = spark.range(ROWS).selectExpr("id", "DATE '2007-12-20' AS batch_date")
    skewed_key_expr = "if(id % 3 = 0, 0, id)"
    tables = {
        "payment_drop": batch_df.selectExpr(
            "*", "id AS payment_id", "id AS staff_id", f"{skewed_key_expr} AS rental_id"
        ),
        "rental_drop": batch_df.selectExpr(
            "*", "id AS rental_id", "id AS inventory_id", "NULL AS return_date"
        ),
        "inventory": spark.range(ROWS).selectExpr(
            "id AS inventory_id", "id % 7 AS film_id"
        ),
        "staff": spark.range(ROWS).selectExpr("id AS staff_id", "1 AS store_id"),
    }
    result_df = run_sql(spark, tables, RAW_SALES_JOIN)
    assert result_df.collect()[0][1:] == (1, ROWS, ROWS, 7, ROWS)
    assert re.search(r"skew=true\) \[[^]]*rental_id", executed_plan(result_df))


def test_historical_versions_are_reduced_to_digests_before_shuffle(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    stored_df = read_input(spark, data_dir("sf0.001"), "stored_customer")
    marked_df = mark_new_versions(
        stored_df.limit(1), stored_df, "customer_id", at("2007-12-20").date()
    )
    assert re.search(
        r"partial_max\(struct\(insert_date, insert_date#\d+, _digest",
        executed_plan(marked_df),
    )


def test_month_filter_prunes_to_one_half_year_partition(spark, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    mart = Mart(create_warehouse(spark, data_dir("sf0.001"), "fact_sale", "dim_store"))
    mart.release()
    tables = mart.tables()
    unfiltered_df, april_df = (
        sales_by_dimensions(
            tables["fact_sale"],
            {"store": tables["dim_store"]},
            ["year", "month", "store_country"],
            filters,
        )
        for filters in (None, {"year": [2007], "month": [4]})
    )
    assert to_multiset(april_df) and to_multiset(april_df) == to_multiset(
        unfiltered_df.where("year = 2007 AND month = 4")
    )
    for pruned_df in (
        april_df,
        mart.tables(at("2007-04-01"), at("2007-07-01"))["fact_sale"],
    ):
        (partition_filter,) = {
            predicate
            for predicate in re.findall(
                r"PartitionFilters: \[([^]]*)", executed_plan(pruned_df)
            )
            if "half" in predicate
        }
        assert "2007h1" in partition_filter and "2007h2" not in partition_filter
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(payment_date,2007-04-01.*LessThan",
            executed_plan(pruned_df),
        )


def test_key_range_filter_is_pushed_down_to_fact_table_scan(spark, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    sales = read_input(spark, data_dir("sf0.001"), "stored_sale")
    pruned_df = prune_by_key_range(
        sales, sales.where("insert_date = '2007-12-01'"), "payment_id"
    )
    assert 0 < len(pruned_df.collect()) < sales.count()
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(payment_id",
        executed_plan(pruned_df),
    )
