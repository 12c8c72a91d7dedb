"""Test exchange clustering against brute force, and scoring against a count-based reference and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.class_model import ClassModel, fit_class_model
from starloom.llm.exchange import best_classes, class_bigrams, exchange_classes
from starloom.llm.words import hash_strings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_lowercase,
    sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, count_tasks

END_TOKEN = "\n"
GRAMMAR = [
    ["the", "a", "my"],
    ["cat", "dog", "bird", "fox"],
    ["sees", "bites", "likes"],
    ["us", "them"],
]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count) for words in GRAMMAR)


def tokens(text: str | None) -> list[str]:
    return [*tokenize_lowercase(text), END_TOKEN]


def get_word_classes(model: ClassModel, words: list[str]) -> dict[str, int]:
    vocabulary = pa.array(words)
    hashes = hash_strings(vocabulary).view(np.int64)
    fallback_classes = model.tables.unit_classes[
        model.tables.units.of(vocabulary, hashes)
    ]
    known_classes = dict(model.vocabulary.select("token", "word_class").collect())
    return dict(
        zip(words, map(known_classes.get, hashes.tolist(), fallback_classes.tolist()))
    )


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    counts = class_bigrams(bigrams, classes, 5)
    pair_counts = counts[counts > 0]
    class_counts = counts.sum(axis=1)[counts.sum(axis=1) > 0]
    return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(class_counts)


def test_exchange_classes_converges_to_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.3, 3000) % 25
    bigrams = np.zeros((25, 25), np.int64)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    classes = exchange_classes(bigrams, 5, sweeps=50)
    assert np.flatnonzero(classes == 0).tolist() == [0]
    for word, target in np.ndindex(24, 4):
        reassigned = np.where(np.arange(25) == word + 1, target + 1, classes)
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, classes) + 1e-6
        )


def test_vectorized_class_selection_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(10):
        sequence, classes = rng.zipf(1.3, 300) % 25, rng.integers(1, 5, 25)
        bigrams = np.zeros((25, 25), np.int64)
        np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
        off_diagonal = bigrams - np.diag(bigrams.diagonal())
        membership = np.eye(5)[classes]
        neighbours = np.stack(
            [off_diagonal @ membership, off_diagonal.T @ membership], axis=1
        )
        selected = best_classes(
            class_bigrams(bigrams, classes, 5), classes, neighbours, bigrams.diagonal()
        )
        for word in range(25):
            scores = [
                log_likelihood(
                    bigrams, np.where(np.arange(25) == word, target, classes)
                )
                for target in range(1, 5)
            ]
            assert scores[selected[word] - 1] == pytest.approx(max(scores), abs=1e-8)


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    # Synthetic texts: the generated nouns and verbs share a suffix, and none is among the frequent words.
    texts = [
        text
        for n in range(20)
        for text in (f"the n{n}xx sleeps", f"we v{n}xx them", "we them")
    ] * 3
    model = fit_class_model(
        documents(spark, enumerate(texts)), n_classes=8, frequent_words=4
    )
    test_df = documents(spark, enumerate(["the n0xx sleeps", "the v0xx sleeps"]))
    grammatical, ungrammatical = model.score(test_df).sort("doc_id").collect()
    assert grammatical.unigram_score == pytest.approx(ungrammatical.unigram_score)
    assert grammatical.score > ungrammatical.score + 2


def test_fitted_model_is_locally_optimal_for_all_words(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 30) % 40) for _ in range(20)]
    train_df = documents(spark, enumerate(texts)).repartition(3)
    model = fit_class_model(
        train_df, n_classes=5, frequent_words=3, n_endings=2, sweeps=50
    )
    words, sequence = np.unique(
        [token for text in texts for token in tokens(text)], return_inverse=True
    )
    bigrams = np.zeros((len(words), len(words)), np.int64)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    classes = np.array(list(get_word_classes(model, words.tolist()).values()))
    assert words[classes == 0].tolist() == [END_TOKEN]
    for word, target in np.ndindex(len(words) - 1, 4):
        reassigned = np.where(np.arange(len(words)) == word + 1, target + 1, classes)
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, classes) + 1e-6
        )


def test_more_blocks_keep_task_count_bounded_and_model_unchanged(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 99) % 500) for _ in range(20)]
    train_df = documents(spark, enumerate(texts))
    models = []

    def fit() -> None:
        models.append(
            fit_class_model(
                train_df, n_classes=5, frequent_words=30, n_endings=2, sweeps=1
            )
        )

    baseline_tasks = count_tasks(spark, fit)
    monkeypatch.setattr(
        "starloom.llm.word_graph._BLOCK_TOKENS",
        140 // spark.sparkContext.defaultParallelism + 1,
    )
    assert count_tasks(spark, fit) < 1.5 * baseline_tasks
    assert sorted(models[0].vocabulary.collect()) == sorted(
        models[1].vocabulary.collect()
    )
    assert np.array_equal(models[0].tables.log_steps, models[1].tables.log_steps)


def test_model_learns_grammar_and_penalizes_reversed_word_order(spark):
    model = fit_class_model(
        documents(spark, [(seed, generate_sentences(seed, 6)) for seed in range(60)]),
        n_classes=7,
    )
    class_sets = [set(get_word_classes(model, words).values()) for words in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))

    fluent_text = generate_sentences(99, 20)
    scored = (
        model.score(
            documents(
                spark, [(0, fluent_text), (1, " ".join(fluent_text.split()[::-1]))]
            )
        )
        .sort("doc_id")
        .collect()
    )
    assert scored[0].unigram_score == pytest.approx(scored[1].unigram_score)
    assert scored[0].perplexity < 4 < 100 < scored[1].perplexity


@pytest.mark.parametrize("common_words", [3, 10_000])
def test_scores_match_reference_regardless_of_common_word_limit(spark, common_words):
    unseen_rows = [(20, "never seen the " * 400), (21, generate_sentences(0, 3))]
    train_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    model = fit_class_model(
        train_df, n_classes=6, frequent_words=20, n_endings=8, common_words=common_words
    )
    word_classes = get_word_classes(
        model,
        sorted(
            {
                token
                for _, text in [*EDGE_CASE_ROWS, *unseen_rows]
                for token in tokens(text)
            }
        ),
    )
    train_tokens = [token for _, text in EDGE_CASE_ROWS for token in tokens(text)]
    token_counts = Counter(train_tokens)
    class_counts = Counter(map(word_classes.get, train_tokens))
    transition_counts = Counter(
        pairwise(map(word_classes.get, [END_TOKEN, *train_tokens]))
    )

    def bigram_probability(previous: str, token: str) -> float:
        source = word_classes[previous]
        target = word_classes[token]
        n_successors = max(
            sum(transition_counts[source, successor] > 0 for successor in range(6)), 1
        )
        backoff_prob = (class_counts[target] + 1) / (len(train_tokens) + 6)
        transition_prob = (
            transition_counts[source, target] + n_successors * backoff_prob
        ) / (class_counts[source] + n_successors)
        return (
            transition_prob
            * (max(token_counts[token] - 0.75, 0) + 0.375)
            / max(class_counts[target], 1)
        )

    rows = list(enumerate(text for _, text in [*EDGE_CASE_ROWS, *unseen_rows]))
    scored = (
        model.score(with_clashing_columns(documents(spark, rows)))
        .sort("doc_id")
        .collect()
    )
    for (_, text), row in zip(rows, scored, strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens(text)),
            sum(token in token_counts for token in tokens(text)),
        )
        expected = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *tokens(text)])
        )
        assert row.score == pytest.approx(expected)
    assert model.score(train_df).count() == len(EDGE_CASE_ROWS)


def test_model_fit_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = fit_class_model(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    tokens_by_doc = {
        doc_id: tokens(text) for doc_id, text in sample_rows(scale="sf0.01")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in doc_tokens
    )
    n_tokens = counts.total()
    scored = queries.class_model_scores(spark, data_dir("sf0.01")).collect()
    assert (
        len(scored) == len(tokens_by_doc)
        and {row.doc_id for row in scored if row.held_out} == held_out_ids
    )
    for row in scored:
        probs = [
            (counts[token] + 0.1) / (n_tokens + 0.1 * (len(counts) + 1))
            for token in tokens_by_doc[row.doc_id]
        ]
        assert row.train_tokens == n_tokens and row.base_score == pytest.approx(
            sum(map(math.log10, probs)), rel=1e-9
        )

    gains = [
        (row.score - row.base_score) / row.n_tokens for row in scored if row.held_out
    ]
    assert np.median(gains) > math.log10(2)
