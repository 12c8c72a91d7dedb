"""Document toxicity scoring using ordinal regression on word and word-prefix features.

There is no hand-curated word list, so language coverage depends on the labelled data. Spark counts every feature in
the labelled examples and selects those most associated with toxicity; ``ordinal.fit_ordinal`` fits their weights.
Weights are non-negative, so benign words cannot offset abusive ones. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from starloom.llm.ragged import RaggedArray, lengths_to_offsets
from starloom.llm.runtime import (
    doc_id,
    apply_text_udf,
    ship_library,
    stored,
    sanitized_text,
    with_struct_fields,
)
from starloom.llm.words import hash_strings, split_normalized, text_slices

# Word prefixes of these lengths are also features, acting as stems that match inflected forms.
_STEM_LENGTHS = (3, 5, 7)

# Long texts have more spurious matches. Log length, in units of this many words, is the only feature that lowers the score.
_LENGTH_UNIT = 500

# Candidate features must occur in at least two toxic examples and reach this toxic-to-clean frequency ratio.
_MIN_LIFT = 3

_L1, _L2 = 0.5, 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected ``features``, and the ``regression`` fitted on those features and text length."""

    features: np.ndarray
    regression: OrdinalModel

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``severity`` (expected grade), ``toxic_probability`` (of grade > 0) and ``toxic`` (above ``threshold``).

        Each row is scored independently on its full text. Null texts and texts with no words have severity 0. Existing
        columns with these names are replaced.
        """
        return with_struct_fields(
            documents, self._verdict(documents.sparkSession, threshold)
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter out the rows that ``score`` flags as toxic, leaving the schema unchanged."""
        return documents.where(
            ~self._verdict(documents.sparkSession, threshold)["toxic"]
        )

    def _verdict(self, spark: SparkSession, threshold: float) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            features, n_words = feature_values(texts, self.features)
            exceedance_probs = (
                self.regression.exceedance(features) * (n_words > 0)[:, None]
            )
            fields = [
                exceedance_probs.sum(axis=1),
                exceedance_probs[:, 0].copy(),
                exceedance_probs[:, 0] > threshold,
            ]
            return pa.StructArray.from_arrays(
                fields, ["severity", "toxic_probability", "toxic"]
            )

        return apply_text_udf(
            spark,
            score_batch,
            "severity double, toxic_probability double, toxic boolean",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    toxic_grades: int | None = None,
    max_examples: int = 50_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``grade``), where 0 is clean and higher grades are more severe.

    Set ``toxic_grades`` to refine binary labels: an initial fit ranks the toxic examples by their linear score, and
    they are bucketed by quantile into that many grades for the final fit.

    At most ``max_examples`` labels are used, sampled by ``doc_id`` hash. Labels with no id, grade or matching document
    are dropped. Examples are deduplicated by id and then by text, keeping the highest grade.
    If there are no toxic examples, the model classifies every document as clean.
    """
    ship_library(documents.sparkSession)
    valid_labels = (
        labels.select(doc_id(), F.col("grade").cast("int").alias("grade"))
        .dropna()
        .where("grade >= 0")
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
    )
    labelled = documents.select(doc_id(), sanitized_text().alias("text")).join(
        F.broadcast(sample.limit(max_examples)), "doc_id"
    )
    examples = stored(
        labelled.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
    )

    features = _select_features(examples, max_features)
    matrix, grades = _training_matrix(examples, features, max_examples)
    if not grades.any():
        return ToxicityModel(
            features, OrdinalModel(np.zeros(len(features) + 1), np.array([np.inf]))
        )

    def fit_regression(targets: np.ndarray) -> OrdinalModel:
        return fit_ordinal(
            matrix, targets, len(features) + 1, targets.max(initial=1) + 1, _L1, _L2
        )

    if toxic_grades:
        scores = matrix.times(fit_regression(np.sign(grades)).weights)
        bin_edges = np.quantile(
            scores[grades > 0], np.arange(1, toxic_grades) / toxic_grades
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(bin_edges, scores), 0)
    return ToxicityModel(features, fit_regression(grades))


def feature_values(
    texts: pa.Array, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse matrix (square roots of ``features`` counts, then a length feature) and per-text word counts."""
    words = split_normalized(texts)
    word_features = _hash_word_features(words.vocabulary)
    columns = word_features.holding(
        pd.Index(features).get_indexer(word_features.values)
    )
    matches = words.codes.expanded(columns.where(columns.values >= 0)).ended_by(
        len(features)
    )
    packed_coords, counts = np.unique(
        matches.owners() << 32 | matches.values, return_counts=True
    )
    rows = packed_coords >> 32
    columns = packed_coords & 0xFFFFFFFF
    n_words = words.codes.lengths
    values = np.where(
        columns < len(features),
        np.sqrt(counts),
        -np.log1p(n_words[rows] / _LENGTH_UNIT),
    )
    return SparseRows(rows, columns, values, len(texts)), n_words


def _hash_word_features(vocabulary: pa.Array) -> RaggedArray:
    """Hash each word and its stems, skipping stem lengths that exceed the word's length."""
    stems = [
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length), length)
        for length in _STEM_LENGTHS
    ]
    hashes = np.stack([hash_strings(vocabulary), *stems], axis=1).view(np.int64)
    valid_mask = pc.utf8_length(vocabulary).to_numpy()[:, None] >= np.array(
        [1, *_STEM_LENGTHS]
    )
    return RaggedArray(hashes[valid_mask], lengths_to_offsets(valid_mask.sum(axis=1)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in toxic and clean examples, per slice of the input."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = split_normalized(rows["text"])
        word_features = _hash_word_features(words.vocabulary)
        codes, features = pd.factorize(word_features.values)
        doc_features = words.codes.expanded(word_features.holding(codes))
        packed_coords = np.sort(doc_features.owners() << 32 | doc_features.values)
        packed_coords = packed_coords[np.diff(packed_coords, prepend=-1) > 0]
        is_toxic, codes = (
            rows["grade"].to_numpy()[packed_coords >> 32] > 0,
            packed_coords & 0xFFFFFFFF,
        )
        toxic_counts, clean_counts = (
            np.bincount(codes[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features that contribute most to the divergence of toxic from clean examples."""
    n_toxic, n_clean = (
        max(n, 1)
        for n in examples.selectExpr(
            "count_if(grade > 0)", "count_if(grade = 0)"
        ).first()
    )
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    prior = 1 / (n_toxic + n_clean)
    lift = (F.col("toxic") / n_toxic + prior) / (F.col("clean") / n_clean + prior)
    candidates = totals.where((F.col("toxic") >= 2) & (lift >= _MIN_LIFT))
    top_features = candidates.orderBy(
        F.desc(F.col("toxic") * F.log(lift)), "feature"
    ).limit(max_features)
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _training_matrix(
    examples: DataFrame, features: np.ndarray, max_examples: int
) -> tuple[SparseRows, np.ndarray]:
    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix, _ = feature_values(texts, features)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        return pa.StructArray.from_arrays(
            [RaggedArray(field, offsets).to_blobs() for field in fields],
            ["columns", "values"],
        )

    sparse_row = apply_text_udf(
        examples.sparkSession, featurize_batch, "columns binary, values binary"
    )
    featurized = examples.select(
        "grade", F.xxhash64("text").alias("order"), sparse_row.alias("row")
    )
    table = (
        featurized.orderBy("order")
        .limit(max_examples)
        .select("grade", "row.*")
        .toArrow()
    )
    columns = RaggedArray.from_blobs(table["columns"], np.int32)
    values = RaggedArray.from_blobs(table["values"], np.float32)
    return (
        SparseRows(columns.owners(), columns.values, values.values, len(table)),
        table["grade"].to_numpy(),
    )
