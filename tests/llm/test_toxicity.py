"""Tests for ordinal regression parameter recovery and for toxicity classification on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from starloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir, make_df

LABEL_SCHEMA = "doc_id long, grade int"

# Synthetic insults, keyed by the toxicity grade of the texts that contain them.
INSULTS = {
    0: ["the"],
    1: ["grumph", "blerk"],
    2: ["snivvel", "wozzit"],
    3: ["xarqoth", "yugnash"],
}


def generate_graded_text(seed: int, grade: int) -> str:
    insults = random.Random(seed).choices(INSULTS[grade], k=2)
    return f"{generate_text(seed, 20 + seed % 50)} {insults[0].upper()}! {insults[1]}."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((100 + seed, generate_graded_text(seed, seed % 4)) for seed in range(400)),
        *EDGE_CASE_ROWS,
    ]
    labels = [(100 + seed, seed % 4) for seed in range(400)]
    labels += [(None, 3), (4, None), (1, 0), (103, 0), (9999, 3), (5, -1)]
    return fit_toxicity(
        with_clashing_columns(documents(spark, rows)),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    true_model = OrdinalModel(np.array([0.0, 0.5, 1.5, 3.0]), np.array([0.5, 2.0, 4.0]))
    rows, columns = np.nonzero(rng.random((20_000, 4)) < 0.4)
    features = SparseRows(rows, columns, np.ones(len(rows)), 20_000)
    grades = (rng.random((20_000, 1)) < true_model.exceedance(features)).sum(axis=1)
    fitted_model = fit_ordinal(
        features, grades, n_features=4, n_grades=4, l1=0, l2=0, steps=150
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(true_model.thresholds, abs=0.1)


def test_expected_severity_matches_grades_of_unseen_texts(spark, model):
    scored_df = model.score(
        documents(
            spark,
            [
                (seed % 4, generate_graded_text(seed, seed % 4))
                for seed in range(500, 700)
            ],
        )
    )
    assert all(
        round(row.severity) == row.doc_id and row.toxic == (row.doc_id > 0)
        for row in scored_df.collect()
    )


def test_edge_case_rows_are_non_toxic_and_keep_their_columns(spark, model):
    short_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 10_000]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *short_rows,
                (50, f"{generate_text(0, 30_000)} {generate_graded_text(0, 3)}"),
            ],
        )
    )
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(
        docs_df.where("NOT doc_id <=> 50")
    )
    assert {
        row.severity
        for row in model.score(docs_df).where("doc_id IN (1, 2, 3)").collect()
    } == {0.0}
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 0), (7, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert fit_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), toxic_grades=3
    ).drop_toxic(docs_df).count() == len(EDGE_CASE_ROWS)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    model = fit_toxicity(docs_df, labels_df.where("doc_id % 4 != 0"), toxic_grades=3)
    scored_df = model.score(docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"))
    positive_rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert (
        len(model.regression.thresholds) == 3
        and positive_rates[1] > 0.9
        and positive_rates[0] < 0.01
    )
