"""Test reply tree paths against a Python reference, and chat template round trips. All messages are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm.chat_format import (
    TURN_END,
    TURN_START,
    format_paths,
    format_reply_trees,
    parse_turns,
    extract_loss_texts,
)
from starloom.llm.queries import conversation_digests
from starloom.llm.reply_trees import best_paths, turns_to_messages
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, make_df, executed_plan

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def ranked_paths(messages: list[tuple], per_tree: int | None) -> list[tuple]:
    """Return the expected (tree_id, rank, position, message_id) rows, assuming well-formed trees."""
    rows = []
    for tree_id in {message[0] for message in messages}:
        parents = {
            msg_id: parent_id
            for msg_tree_id, msg_id, parent_id, *_ in messages
            if msg_tree_id == tree_id
        }
        scores = {
            msg_id: score
            for msg_tree_id, msg_id, *_, score in messages
            if msg_tree_id == tree_id
        }
        paths = []
        for leaf in parents.keys() - parents.values():
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [
                scores[msg_id] for msg_id in path if scores[msg_id] is not None
            ]
            paths.append(
                (
                    (
                        -sum(path_scores) / len(path_scores)
                        if path_scores
                        else float("inf")
                    ),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (*_, path) in enumerate(sorted(paths)[:per_tree], 1):
            rows += [
                (tree_id, rank, position, msg_id)
                for position, msg_id in enumerate(path)
            ]
    return rows


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_paths_match_reference_across_tree_shapes(spark, setting, per_tree):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    shapes = {
        0: (70, lambda n: n - 1),
        1: (1500, lambda n: 0),
        2: (90, rng.randrange),
        3: (1, None),
    }
    shapes[4] = (80, lambda n: max(n - rng.randint(1, 3), 0))
    messages = [
        (
            tree_id,
            msg_id,
            get_parent(msg_id) if msg_id else None,
            "user",
            "hi",
            rng.choice([None, 1.0, 2.0]),
        )
        for tree_id, (size, get_parent) in shapes.items()
        for msg_id in range(size)
    ]
    paths_df = best_paths(make_df(spark, MESSAGE_SCHEMA, messages), per_tree)
    assert to_multiset(
        paths_df.select("tree_id", "path_rank", "position", "message_id")
    ) == to_multiset(ranked_paths(messages, per_tree))


def test_best_paths_handles_malformed_trees(spark):
    messages = [
        *[
            (1, 5, 99, "user", "orphan", None),
            (1, 6, 5, "assistant", "reply", float("nan")),
        ],
        *[
            (2, 1, 2, "user", "cycle", 1.0),
            (2, 2, 1, "user", "cycle", 1.0),
            (2, 3, 2, "user", "below", 1.0),
        ],
        *[(3, 1, 1, "user", "own parent", 1.0), (3, None, 1, "user", "unnamed", 9.0)],
        *[
            (None, 1, None, "user", "b", 1.0),
            (None, 1, None, "user", "a", 1.0),
            (None, 2, 1, None, None, 3.0),
        ],
    ]
    paths_df = best_paths(
        with_clashing_columns(make_df(spark, MESSAGE_SCHEMA, messages)), None
    )
    expected = [
        (1, 0, "orphan", None),
        (1, 1, "reply", None),
        (3, 0, "own parent", 1.0),
    ]
    expected += [(None, 0, "a", 2.0), (None, 1, None, 2.0)]
    assert to_multiset(
        paths_df.select("tree_id", "position", "text", "path_score")
    ) == to_multiset(expected)


def test_template_escapes_turn_markers_and_round_trips_text(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "&",
        "amp;",
        "lt;",
        "#10;",
        "\n",
        "\\",
        "$1",
        "𝄞",
        "assistant",
        " ",
    ]
    turns = [
        (
            rng.choice(["assistant", "".join(rng.choices(fragments, k=3))]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(900)
    ]
    turns[:3] = [(None, None), ("assistant", None), ("assistant", "long " * 200_000)]
    messages = [
        (n // 3, n % 3, n % 3 - 1, role, text, None)
        for n, (role, text) in enumerate(turns)
    ]
    formatted_df = format_reply_trees(make_df(spark, MESSAGE_SCHEMA, messages))
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        "tree_id",
        text_col,
        parse_turns(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
    )

    rows = parsed_df.collect()
    assert len(rows) == 300 and not re.search(
        "Python|Arrow|Pandas", executed_plan(parsed_df)
    )
    for tree_id, full_text, parsed_turns, loss_texts in rows:
        expected = [
            (role or "", content or "")
            for role, content in turns[3 * tree_id : 3 * tree_id + 3]
        ]
        assert parsed_turns == expected and full_text.count("<|") == 6
        assert loss_texts == [
            content for role, content in expected if role == "assistant"
        ]


def test_code_point_and_byte_spans_match_for_long_conversation(spark):
    # Large enough that rescanning the conversation from the start for each span would take minutes.
    n_turns = 120_000
    path_df = spark.range(n_turns).selectExpr(
        *(
            "1 AS tree_id",
            "1 AS leaf_id",
            "1 AS path_rank",
            "0D AS path_score",
            "id AS position",
        ),
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'é𝄞 ' || id AS text",
    )
    result_df = format_paths(path_df).select(
        "text", "loss_spans", extract_loss_texts(F.col("text"), F.col("loss_spans"))
    )
    ((full_text, spans, loss_texts),) = result_df.collect()
    encoded = full_text.encode()
    expected = [f"é𝄞 {position}" for position in range(1, n_turns, 2)]
    assert (
        loss_texts
        == expected
        == [full_text[span.start : span.start + span.length] for span in spans]
    )
    assert expected == [
        encoded[span.byte_start : span.byte_start + span.n_bytes].decode()
        for span in spans
    ]


def test_grouping_turns_by_message_avoids_second_shuffle(spark):
    messages_df = turns_to_messages(
        make_df(spark, TURN_SCHEMA, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    )
    assert (
        executed_plan(
            messages_df.groupBy("tree_id", "message_id").agg(F.min("text"))
        ).count("Exchange")
        == 1
    )


def test_conversation_digests_treat_every_row_as_a_turn(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "b"),
        (1, 7, "assistant", "b"),
        (1, 2, None, None),
    ]
    (digest,) = conversation_digests(
        with_clashing_columns(make_df(spark, TURN_SCHEMA, rows))
    ).collect()
    serialized = b"\n\nassistant\nb\nassistant\nb\nuser\nlast\n"
    assert digest == (
        1,
        4,
        sha256(serialized).hexdigest(),
        2,
        sha256(b"bb").hexdigest(),
        len(serialized) + 4 * 22,
    )
    assert conversation_digests(make_df(spark, TURN_SCHEMA, [])).isEmpty()
