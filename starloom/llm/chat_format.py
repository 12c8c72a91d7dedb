"""Formatting and parsing of training conversations, using only built-in SQL functions.

A turn is serialised as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Roles and texts are
escaped to prevent marker injection: ``<|`` becomes ``&lt;|``, and an ``&`` that would be parsed as the start of an
escape sequence becomes ``&amp;``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.reply_trees import best_paths
from starloom.llm.runtime import let, sanitized_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Format one conversation per path selected by ``reply_trees.best_paths``, which handles malformed trees and ties.

    The result has ``tree_id``, ``leaf_id``, ``path_rank``, ``path_score``, the formatted ``text``, and ``loss_spans``.
    Each span locates the text of a message from one of the ``trained_roles``: zero-based ``start`` and ``length`` in
    code points, and ``byte_start`` and ``n_bytes`` in UTF-8 bytes. A null role or text is treated as empty, nothing is
    truncated, and empty input produces an empty result.
    """
    return format_paths(best_paths(messages, paths_per_tree), trained_roles)


def format_paths(
    paths: DataFrame, trained_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """Format preselected ``paths`` that have the output schema of ``best_paths``. See ``format_reply_trees``."""
    path_columns = ["tree_id", "leaf_id", "path_rank", "path_score"]
    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape(sanitized_text("role")), F.lit("\n"), F.lit("&#10;")),
    )
    turns = paths.withColumn("body", escape(sanitized_text())).select(
        *path_columns,
        "position",
        F.concat(header, F.lit("\n"), "body", F.lit(TURN_END)).alias("turn"),
        F.when(
            F.col("role").isin(list(trained_roles)), F.length("body").cast("long")
        ).alias("length"),
        F.octet_length("body").cast("long").alias("n_bytes"),
    )

    def body_offset(turn_size: Column, body_size_column: str) -> Column:
        turn_end = F.sum(turn_size).over(
            Window.partitionBy("tree_id", "leaf_id").orderBy("position")
        )
        return turn_end - len(TURN_END) - F.col(body_size_column)

    turns_with_offsets = turns.withColumns(
        {
            "start": body_offset(F.length("turn"), "length"),
            "byte_start": body_offset(F.octet_length("turn"), "n_bytes"),
        }
    )
    span = F.when(
        F.col("length").isNotNull(),
        F.struct("start", "length", "byte_start", "n_bytes"),
    )
    return turns_with_offsets.groupBy(*path_columns).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract each span's unescaped text by byte offset, since a code point offset requires a scan from the start."""

    def extract(encoded: Column, span: Column) -> Column:
        return unescape(
            F.substring(encoded, span["byte_start"] + 1, span["n_bytes"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: F.transform(loss_spans, lambda span: extract(encoded, span)),
    )


def escape(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"),
        F.lit("<|"),
        F.lit("&lt;|"),
    )


def unescape(text: Column) -> Column:
    for escaped, plain in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text
