"""Tests for the corpus pipeline on the sample corpus and on injected synthetic documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starloom.llm.runtime import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir


def test_each_stage_drops_only_expected_rows(spark, library_ids):
    texts = dict(sample_rows(scale="sf0.01"))
    labels = sample_rows("labels", "sf0.01", ("doc_id", "toxic"))
    toxic_text = " ".join(texts[doc_id] for doc_id, toxic in labels if toxic)
    _, benchmark_text = sample_rows("benchmark", "sf0.01", ("item_id", "text"))[0]
    clean_text = generate_text(30, 200)
    dropped_by_stage = {
        "toxicity": [(100, toxic_text)],
        "quality_rules": [
            (101, generate_text(31, 50).replace(" ", " | ")),
            (102, "again " * 50),
            *EDGE_CASE_ROWS[:5],
        ],
        "near_duplicates": [
            (104, clean_text),
            (105, apply_random_edits(clean_text, 0, 2)),
            (103, clean_text),
        ],
        "decontamination": [
            (106, f"{generate_text(32, 100)} {benchmark_text} {generate_text(33, 100)}")
        ],
    }
    retained_rows = [
        (103, clean_text),
        (107, apply_random_edits(clean_text, 1, 20)),
        (None, generate_text(34, 40)),
        (108, generate_text(35, 20_000)),
    ]
    expected = to_multiset(retained_rows) + to_multiset(
        row for rows in dropped_by_stage.values() for row in rows
    )
    docs_df = with_clashing_columns(documents(spark, expected.elements()))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, data_dir("sf0.01")), name)
        expected -= to_multiset(dropped_by_stage[name])
        assert (
            docs_df.dtypes == input_df.dtypes
            and to_multiset(docs_df.select("doc_id", "text")) == expected
        ), name
    token_counts_df = (
        corpus_pipeline.pack(spark, docs_df, data_dir("sf0.01"))
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in retained_rows
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), data_dir("sf0.001")
    ).isEmpty()


def test_packs_most_of_sample_corpus_without_duplicates(spark):
    texts = dict(sample_rows())
    first_pieces = (
        corpus_pipeline.run(spark, data_dir("sf0.001"))
        .where("start = 0")
        .select("doc_id")
        .collect()
    )
    assert (
        0.5 * len(texts)
        < len(first_pieces)
        == len({texts[doc_id] for (doc_id,) in first_pieces})
        < 0.9 * len(texts)
    )
