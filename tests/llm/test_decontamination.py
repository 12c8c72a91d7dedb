"""Test greedy string tiling against a brute-force reference, and detection of injected benchmark items."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    with_contamination,
)
from starloom.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir, make_df, executed_plan

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(
    item: list, document: list, min_length: int
) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    document = [*document, "end of document"]
    tiles = []
    while True:
        candidates = []
        for i, j in np.ndindex(len(item), len(document)):
            length = 0
            while item[i + length] == document[j + length]:
                length += 1
            candidates.append((-length, i, j))
        neg_length, i, j = min(candidates)
        if (length := -neg_length) < min_length:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], document[j : j + length] = ["in item"] * length, [
            "in document"
        ] * length


def test_greedy_tiles_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(150):
        alphabet = rng.integers(1, 2**64, rng.integers(1, 4), np.uint64)
        item, document = (
            rng.choice(alphabet, rng.integers(0, size_limit)) for size_limit in (20, 30)
        )
        min_length = int(rng.integers(1, 5))
        assert greedy_tiles(item, document, min_length) == brute_force_tiles(
            item.tolist(), document.tolist(), min_length
        )


def test_seed_join_finds_all_matches_across_blocks(spark):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abcd", k=rng.randrange(2, 25)) for _ in range(count)]
        for count in (12, 40)
    )
    expected = []
    for doc_id, item_id in np.ndindex(len(texts), len(items)):
        tiles = sorted(brute_force_tiles(items[item_id], texts[doc_id], 3))
        coverage = sum(length for *_, length in tiles) / len(items[item_id])
        expected += [(doc_id, item_id, coverage, tiles)] if coverage >= 0.5 else []

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_rows = enumerate(map(" ".join, items))
    result_df = with_contamination(
        docs_df,
        make_df(spark, ITEM_SCHEMA, benchmark_rows),
        MatchConfig(seed_words=3, block_bytes=150),
    )
    assert len(expected) > 20 and to_multiset(
        result_df.selectExpr("doc_id", "inline(matches)")
    ) == to_multiset(expected)


def test_detects_copied_reordered_and_edited_items(spark):
    words = generate_text(50, 40).split()
    item = " ".join(words)
    filler = generate_text(51, 20_000)
    contaminated_texts = [
        f"{filler} {item} {filler}",
        " and so ".join(
            " ".join(words[start : start + 5]) for start in range(35, -1, -5)
        ),
        ",\n".join(words).upper(),
        apply_random_edits(item, 0, 3),
        " ".join(words[:20]),
        f"{item} " * 3000,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(words[:19])),
        (21, f"{' '.join(words[:10])} " * 9),
        (22, " ".join(words[::-1])),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(contaminated_texts, 100), *clean_rows])
    )
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (7, item),
            (7, item),
            (None, generate_text(52, 9)),
            (8, None),
            (9, ""),
            (10, "one"),
        ],
    )

    contaminated_df = (
        with_contamination(docs_df, benchmark_df)
        .where("contaminated")
        .select("doc_id", "matches.item_id")
    )
    assert to_multiset(contaminated_df) == to_multiset(
        (doc_id, [7]) for doc_id in range(100, 106)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        "Exchange" not in executed_plan(clean_df)
        and executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert to_multiset(clean_df) == to_multiset(
        with_clashing_columns(documents(spark, clean_rows))
    )


def test_empty_inputs_report_no_contamination(spark):
    assert to_multiset(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, ITEM_SCHEMA, [])
        )
    ) == to_multiset(EDGE_CASE_ROWS)
    assert to_multiset(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, ITEM_SCHEMA, [(1, None)])
        )
    ) == to_multiset(EDGE_CASE_ROWS)
    assert with_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, generate_text(0, 9))])
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_flags_exactly_the_sample_documents_quoting_benchmark_items(spark, scale):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    item_halves = []
    for _, text in sample_rows("benchmark", scale, ("item_id", "text")):
        words = normalize_text(text).split()
        item_halves += [
            " ".join(words[: (len(words) + 1) // 2]),
            " ".join(words[len(words) // 2 :]),
        ]
    texts = {doc_id: normalize_text(text) for doc_id, text in sample_rows(scale=scale)}
    expected = {
        doc_id: any(half in text for half in item_halves)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, data_dir(scale))
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "contaminated").collect()) == expected
    )
