"""Flatten reply trees into linear conversations using only DataFrame operations.

Trees are traversed by pointer jumping. Each message points to an ancestor, initially its parent. A self-join replaces
that pointer with the ancestor's pointer, doubling the distance in each pass, so a tree of depth ``d`` takes ``log2(d)``
passes. The pointers from each pass are kept as a jump table. Applying these tables from the longest jump to the
shortest expands only the selected paths, so no row stores its full path and the texts are joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import hot_key_hashes, salted_join
from starloom.session import materialize


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to messages, each replying to the previous row.

    Every row becomes a message. Null turns sort last, and ties within a turn are broken by role and text.
    """
    turn_window = Window.partitionBy("tree_id").orderBy(
        *[F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    )
    position = F.row_number().over(turn_window).cast("long")
    # Alias tree_id before the window so that a later groupBy on it can reuse the window's shuffle.
    return turns.selectExpr("conv_id AS tree_id", "turn", "role", "text").select(
        "tree_id",
        position.alias("message_id"),
        F.when(position > 1, position - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def best_paths(messages: DataFrame, top_k: int | None = 1) -> DataFrame:
    """Return the messages on each tree's ``top_k`` best root-to-leaf paths, or on all paths if ``top_k`` is None.

    ``messages`` must have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. The result has ``tree_id``, ``leaf_id``, a 1-based ``path_rank``, ``path_score``, and each message's
    0-based ``position``, ``message_id``, ``role`` and ``text``.

    A path's score is the mean of its message scores, ignoring null and NaN; unscored paths rank last. Ties go to the
    longer path, then to the lower leaf id. A message whose parent is null, missing or itself is a root. A null tree id
    is treated as a regular key. Rows with the same message id in a tree are deduplicated, keeping the minimum by
    parent, score, role and text. Messages with a null id, and those in or descended from a cycle, are dropped.
    """
    content = F.struct(
        "parent_id",
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        "role",
        "text",
    )
    grouped = messages.where(F.col("message_id").isNotNull()).groupBy(
        "tree_id", "message_id"
    )
    deduplicated = grouped.agg(F.min(content).alias("content"))
    # Wrap the tree id in a struct to make joins on it null-safe.
    nodes = materialize(
        deduplicated.select(
            F.struct("tree_id").alias("tree"), "message_id", "content.*"
        )
    )

    path_totals, jump_tables = _accumulate_to_roots(_init_pointers(nodes))
    ranked = _rank_leaves(path_totals, nodes)
    path_nodes = _expand_paths(
        ranked if top_k is None else ranked.where(F.col("path_rank") <= top_k),
        jump_tables,
    )
    turns = path_nodes.join(nodes, ["tree", "message_id"])
    return turns.select(
        "tree.tree_id",
        "leaf_id",
        "path_rank",
        "path_score",
        "position",
        "message_id",
        "role",
        "text",
    )


def _init_pointers(messages: DataFrame) -> DataFrame:
    """Initialize each message's ``ancestor`` (null past a root) and its path totals up to but excluding it."""
    return messages.select(
        "tree",
        "message_id",
        F.nullif("parent_id", "message_id").alias("ancestor"),
        F.lit(1).cast("long").alias("n_messages"),
        F.col("score").isNotNull().cast("long").alias("n_scores"),
        F.coalesce("score", F.lit(0.0)).alias("total_score"),
    )


def _accumulate_to_roots(pointers: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the path totals for each message that reaches a root, and the jump table from each pass."""
    sum_cols = ("n_messages", "n_scores", "total_score")
    keys = ["tree", "ancestor"]
    jump_tables, prev_n_pending = [], None
    # Each pass resolves at least one message if any can still reach a root, so no progress means only cycles remain.
    while (n_pending := pointers.where("ancestor IS NOT NULL").count()) not in (
        0,
        prev_n_pending,
    ):
        jump_tables.append(
            pointers.where("ancestor IS NOT NULL").select(
                "tree", "message_id", "ancestor"
            )
        )
        ancestors = pointers.select(
            "tree",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", *sum_cols).alias("up"),
        )
        joined = salted_join(
            pointers.where("ancestor IS NOT NULL"),
            ancestors,
            keys,
            "left",
            hot_key_hashes(jump_tables[-1], keys),
        )
        totals = [
            (F.col(name) + F.coalesce(f"up.{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ]
        advanced = joined.select("tree", "message_id", "up.ancestor", *totals)
        pointers = materialize(
            advanced.unionByName(pointers.where("ancestor IS NULL")).hint("rebalance")
        )
        prev_n_pending = n_pending
    return pointers.where("ancestor IS NULL"), jump_tables


def _rank_leaves(path_totals: DataFrame, messages: DataFrame) -> DataFrame:
    parents = messages.where("parent_id != message_id").select(
        "tree", F.col("parent_id").alias("message_id")
    )
    leaves = path_totals.join(parents.distinct(), ["tree", "message_id"], "left_anti")
    scored = leaves.withColumn("path_score", F.try_divide("total_score", "n_scores"))
    window = Window.partitionBy("tree").orderBy(
        F.desc_nulls_last("path_score"), F.desc("n_messages"), "message_id"
    )
    return scored.select(
        "tree",
        F.col("message_id").alias("leaf_id"),
        F.row_number().over(window).alias("path_rank"),
        "path_score",
        (F.col("n_messages") - 1).alias("position"),
        "message_id",
    )


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths by adding each known message's ancestor, if any, at every jump distance.

    Both sides of each join are reshuffled, so adaptive execution can split skew from messages shared by many paths.
    """
    path_nodes = leaves
    current = F.struct("position", "message_id")
    for level, pointers in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            (F.col("position") - (1 << level)).alias("position"),
            F.col("ancestor").alias("message_id"),
        )
        expanded = F.when(
            F.col("position") >= 1 << level, F.array(current, ancestor)
        ).otherwise(F.array(current))
        joined = path_nodes.join(pointers, ["tree", "message_id"], "left")
        path_nodes = joined.select(
            "tree", "leaf_id", "path_rank", "path_score", F.inline(expanded)
        )
    return path_nodes
