"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.pair_filters import BlockJoin
from starloom.llm.ragged import RaggedArray, lengths_to_offsets
from starloom.session import run_in_parallel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    tokenize_lowercase,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    rows: list, width: int = 5, percent: int = 80
) -> dict[tuple[int, int], float]:
    sets = [shingles(text, width) for _, text in rows]
    overlaps = {
        (i, j): len(sets[i] & sets[j]) for i, j in combinations(range(len(rows)), 2)
    }
    similarities = {
        (i, j): Fraction(n, len(sets[i]) + len(sets[j]) - n)
        for (i, j), n in overlaps.items()
        if n
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if 100 * similarity >= percent
    }


def expected_classes(rows: list, width: int = 5, percent: int = 80) -> list[tuple]:
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for pair in brute_force_similar_pairs(rows, width, percent):
        merged = components[pair[0]] | components[pair[1]]
        for index in merged:
            components[index], degrees[index] = merged, degrees[index] + (index in pair)
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingles(text, width)), component_ids[i], degrees[i])
        for i, (doc_id, text) in enumerate(rows)
    ]


def make_near_duplicate_corpus() -> list:
    """Build a corpus with large clusters of near and exact duplicates.

    Also includes a long chain of overlapping texts, a shared passage, and pairs at and just below the threshold.
    """
    rng = random.Random(0)
    base = generate_text(10, 120)
    passage = generate_text(11, 60)
    chain_words = generate_text(12, 400).split()
    texts = [
        apply_random_edits(base, seed, rng.randint(1, 4)) for seed in range(70)
    ] + [base] * 3
    texts += [apply_random_edits(generate_text(13, 200), seed, 1) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(20 + seed, seed)}" for seed in range(30)]
    texts += [
        generate_text(14, 104),
        generate_text(14, 84),
        generate_text(15, 104),
        generate_text(15, 83),
        generate_text(16, 3),
        generate_text(16, 3).upper(),
    ]
    texts += [generate_text(17, 6)] * 600
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_block_join_returns_exactly_the_similar_pairs(percent):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(300), rng.randint(1, 60)) for _ in range(4)]
    sets = [
        {n for n in rng.choice(base_sets) if rng.random() < 0.93} | {rng.randrange(2)}
        for _ in range(80)
    ]
    sizes = np.array([len(members) + rng.choice([0, 0, 3]) for members in sets])
    shared_shingles = RaggedArray(
        np.concatenate([sorted(members) for members in sets]),
        lengths_to_offsets(list(map(len, sets))),
    )
    overlaps = {(i, j): len(sets[i] & sets[j]) for i, j in combinations(range(80), 2)}
    expected = {
        (i, j, n)
        for (i, j), n in overlaps.items()
        if 100 * n >= percent * (sizes[i] + sizes[j] - n)
    }

    join = BlockJoin(sizes, shared_shingles, Fraction(percent, 100))
    within_block, cross_block = (
        [
            (i, *match)
            for i, *matches in join.links(left_size)
            for match in zip(*matches)
        ]
        for left_size in (None, 30)
    )
    assert expected and sorted(within_block) == sorted(expected)
    assert sorted(cross_block) == sorted(
        pair for pair in expected if pair[0] < 30 <= pair[1]
    )


def test_each_filter_prunes_a_candidate_before_verification():
    probe = range(100)
    candidates = {
        "similar": range(5, 100),
        "other prefix": range(30, 130),
        "too long": range(130),
        "meets too late": range(15, 115),
        "other suffix": [*range(50), *range(200, 250)],
    }
    sets = [probe, *candidates.values()]
    shared_shingles = RaggedArray(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    assert BlockJoin(
        shared_shingles.lengths, shared_shingles, Fraction(4, 5)
    ).candidates(0, 1)[0].tolist() == [1]


@pytest.mark.parametrize("block_texts", [5, 512])
def test_classes_pairs_and_representatives_match_brute_force(
    spark, setting, block_texts
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1 if block_texts == 5 else 10**7)
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(documents(spark, rows).repartition(3), block_texts=block_texts)
    expected = expected_classes(rows)
    classes_df, representatives_df, pairs_df = run_in_parallel(
        spark, join.classes, join.representatives, join.pairs
    )
    assert to_multiset(classes_df) == to_multiset(expected)
    assert to_multiset(representatives_df) == to_multiset(
        row for row, class_row in zip(rows, expected) if class_row[2] == row[0]
    )

    distinct_rows = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(rows)}.values()
    )
    expected_pairs = [
        (distinct_rows[i][0], distinct_rows[j][0], similarity)
        for (i, j), similarity in brute_force_similar_pairs(distinct_rows).items()
    ]
    assert 0.8 in {similarity for *_, similarity in expected_pairs} and to_multiset(
        pairs_df
    ) == to_multiset(expected_pairs)


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    # Comparing these 450 million pairs would take minutes.
    cluster_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{generate_text(0, 40)} ' || id AS text"
    )
    counts_df = (
        JaccardJoin(cluster_df).classes().groupBy("component_id", "n_links").count()
    )
    assert to_multiset(counts_df) == to_multiset([(0, 29_999, 30_000)])


def test_deduplicates_clusters_and_chains_with_low_broadcast_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "256k")
    setting("spark.sql.shuffle.partitions", 4)
    rows = make_near_duplicate_corpus()
    representatives_df = JaccardJoin(
        documents(spark, rows), block_texts=5
    ).representatives()
    assert to_multiset(representatives_df) == to_multiset(
        row
        for row, class_row in zip(rows, expected_classes(rows))
        if class_row[2] == row[0]
    )


def test_custom_shingle_width_and_threshold_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(12))))
        for doc_id in range(120)
    ]
    assert to_multiset(
        JaccardJoin(documents(spark, rows), 2, 0.55).classes()
    ) == to_multiset(expected_classes(rows, 2, 55))


def test_classes_and_representatives_handle_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (12, apply_random_edits(generate_text(4, 30_000), 0, 50)),
        (None, generate_text(2, 40)),
        (13, generate_text(1, 31)),
    ]
    join = JaccardJoin(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(join.classes()) == to_multiset(expected_classes(rows))
    duplicates = {
        (5, "ONE"),
        (7, generate_text(2, 40)),
        (None, generate_text(2, 40)),
        (None, generate_text(1, 30)),
        (2**63 - 1, generate_text(4, 30_000)),
    }
    assert to_multiset(join.representatives()) == to_multiset(
        with_clashing_columns(documents(spark, set(rows) - duplicates))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_has_no_similar_pairs(spark, rows):
    join = JaccardJoin(documents(spark, rows))
    assert to_multiset(join.classes()) == to_multiset(
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    )
    assert to_multiset(join.representatives()) == to_multiset(rows)


def test_sample_corpus_classes_match_brute_force(spark):
    assert to_multiset(
        queries.jaccard_classes(spark, data_dir("sf0.001"))
    ) == to_multiset(expected_classes(sample_rows()))
