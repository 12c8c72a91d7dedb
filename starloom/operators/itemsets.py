"""Level-wise frequent itemset mining with joins.

Each row records that a basket contains an itemset: a ``prefix`` of items plus one greater ``item``. Two rows with the
same basket and prefix form a row of the next level. Baskets are never stored as arrays, and no item list is collected
to the driver.

Generating pairs is quadratic in basket size, which is costly for very large baskets such as those of shared accounts.
However, if an itemset occurs in ``n`` baskets, the smallest of them is not among the ``n - 1`` largest baskets of any
of its subsets. Each itemset therefore excludes its largest baskets from candidate generation, and they are only
checked against the candidate pairs from other baskets. The same step prunes itemsets below the minimum support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.operators.joins import grid_join, lookup_join
from starloom.operators.rows import union_all
from starloom.session import materialize, shuffle_partitions

_PAIR_COLUMNS = ["prefix", "item", "partner"]


def frequent_sets(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_baskets: int
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_baskets`` baskets.

    Returns the sorted ``items``, their number of ``baskets``, and ``support``, the fraction of all baskets.
    """
    items_df = materialize(
        df.select(
            F.struct(*basket_cols).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
    )
    # Identify each basket by a numeric surrogate key from here on.
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    baskets_df = materialize(
        sizes_df.withColumn("number", F.monotonically_increasing_id())
    )
    itemsets_df = lookup_join(
        items_df, baskets_df.where("size > 1"), ["basket"], "inner"
    ).select(
        F.array().cast(ArrayType(df.schema[item_col].dataType)).alias("prefix"),
        "item",
        "number",
        "size",
    )

    levels = []
    while not levels or not itemsets_df.isEmpty():
        itemsets_df = materialize(_next_level(itemsets_df, min_baskets))
        levels.append(
            itemsets_df.select(F.array_append("prefix", F.col("item")).alias("items"))
        )
    frequent_df = (
        union_all(levels)
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    return frequent_df.withColumn(
        "support", F.col("baskets") / baskets_df.agg(F.count("*")).scalar()
    )


def pairs_within_baskets(itemsets_df: DataFrame) -> DataFrame:
    """Pair each ``item`` with every greater ``partner`` that has the same ``prefix`` and basket (``number``, ``size``).

    Skewed baskets, whose pairs would fill half a shuffle partition, are spread out with a grid join. There are at most
    two per partition, which bounds the number of hashes collected.
    """
    join_keys = ["prefix", "number", "size"]
    counts_df = itemsets_df.groupBy(F.xxhash64(*join_keys).alias("key")).agg(
        F.pow(F.count("*"), 2).alias("pairs")
    )
    skew_threshold = counts_df.agg(F.sum("pairs")).scalar() / (
        2 * shuffle_partitions(itemsets_df.sparkSession)
    )
    hot_hashes = [
        row.key for row in counts_df.where(F.col("pairs") >= skew_threshold).collect()
    ]
    return grid_join(
        itemsets_df, _as_partners(itemsets_df), join_keys, hot_hashes
    ).where("item < partner")


def _next_level(itemsets_df: DataFrame, min_baskets: int) -> DataFrame:
    """Extend the itemsets by one item, returning all baskets of each frequent one. A few infrequent ones may remain."""
    size_window = Window.partitionBy("prefix", "item").orderBy(F.desc("size"), "number")
    ranked_df = itemsets_df.withColumn("place", F.row_number().over(size_window))
    largest_df = materialize(
        ranked_df.where(F.col("place") < min_baskets).drop("place")
    )
    remaining_df = materialize(
        itemsets_df.join(largest_df, ["prefix", "item", "number"], "left_anti")
    )
    candidates_df = materialize(pairs_within_baskets(remaining_df))

    def match_candidates(
        baskets_df: DataFrame, join_col: str, items_df: DataFrame, probe_col: str
    ) -> DataFrame:
        probe_df = lookup_join(
            candidates_df.select(*_PAIR_COLUMNS).distinct(),
            baskets_df,
            ["prefix", join_col],
            "inner",
        )
        return lookup_join(
            probe_df, items_df, ["prefix", probe_col, "number"], "left_semi"
        )

    matches = [
        match_candidates(largest_df, "item", _as_partners(itemsets_df), "partner"),
        match_candidates(_as_partners(largest_df), "partner", remaining_df, "item"),
    ]
    return union_all([candidates_df, *matches]).selectExpr(
        "array_append(prefix, item) AS prefix", "partner AS item", "number", "size"
    )


def _as_partners(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.withColumnRenamed("item", "partner")
