"""Scoring texts with a Brown class bigram model: ``P(word | previous) = P(class | previous class) P(word | class)``.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are identified by their
64-bit hashes. All token and bigram counts are kept in distributed tables, and each word is assigned a class based on
its own context. The exchange algorithm is initialised from a fast clustering of *units*: each frequent word is its own
unit, and the remaining words are bucketed into units by suffix. Out-of-vocabulary (OOV) words fall back to the class of
their suffix.

Class transitions are smoothed by Witten-Bell interpolation. Emissions are smoothed by absolute discounting, with the
discounted mass spread over the class's known words and an equal number of unknown ones, so probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.exchange import SWEEPS, class_bigrams, exchange_classes
from starloom.llm.ragged import lengths_to_offsets
from starloom.llm.runtime import (
    doc_id,
    apply_text_udf,
    ship_library,
    skew_join,
    stored,
    sanitized_text,
)
from starloom.llm.word_graph import (
    Passage,
    cluster_words,
    count_pairs,
    count_label_bigrams,
    most_frequent_words,
)
from starloom.llm.words import (
    TokenizedTexts,
    hash_strings,
    split_ascii_lower,
    text_slices,
)

_DISCOUNT = 0.75
_UNIGRAM_PRIOR = 0.1
_SUFFIX_LENGTH = 2

_RARE_TOKEN_TYPE = "struct<token: long, if_unseen: int, previous: int, following: int>"
_PARTIAL_SCORE_SCHEMA = f"n_tokens long, n_known long, unigram double, model double, rare array<{_RARE_TOKEN_TYPE}>"


class UnitVocabulary(NamedTuple):
    """Maps tokens to unit ids: 0 is the end token, followed by ``frequent`` words and ``n_endings`` suffix buckets."""

    frequent: pd.Index
    n_endings: int

    @property
    def size(self) -> int:
        return len(self.frequent) + self.n_endings

    def of(self, vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
        return self.of_hashes(hashes, _suffix_buckets(vocabulary, self.n_endings))

    def of_hashes(self, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        frequent_idx = self.frequent.get_indexer(hashes.view(np.int64))
        return np.where(
            frequent_idx >= 0,
            frequent_idx,
            len(self.frequent) + buckets.astype(np.int64),
        )


class ScoringTables(NamedTuple):
    """Lookup tables broadcast to every scoring task. Their size is bounded by the fit parameters.

    ``log_steps[a, b]`` is ``log10(P(b | a) / n)``, where ``n`` is the number of tokens in class ``b``.
    """

    units: UnitVocabulary
    unit_classes: np.ndarray
    log_steps: np.ndarray
    common: pd.DataFrame

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Sum the score terms that do not depend on rare tokens, and return the ``rare`` tokens for later lookup.

        Each rare token includes its suffix class and its neighbours' classes, with -1 for a rare or missing neighbour.
        """
        tokens = _tokenize(texts)
        hashes = _hash_tokens(tokens)
        common_idx = self.common.index.get_indexer(hashes)
        counts = np.append(self.common["count"], 0)[common_idx]
        is_common = common_idx >= 0
        classes = tokens.mapped(
            np.append(self.common["word_class"], np.int32(-1))[common_idx]
        )
        previous = np.roll(classes.values, 1)
        following = np.roll(classes.values, -1)
        previous[classes.offsets[:-1]], following[classes.offsets[1:] - 1] = 0, -1
        is_rare = classes.values < 0
        transitions = classes.holding(
            np.where(
                is_rare | (previous < 0), 0, self.log_steps[previous, classes.values]
            )
        )
        rare = tokens.codes.where(is_rare)
        oov_classes = self.unit_classes[
            self.units.of(tokens.vocabulary, hashes)
        ].astype(np.int32)
        rare_structs = pa.StructArray.from_arrays(
            [
                hashes[rare.values],
                oov_classes[rare.values],
                previous[is_rare],
                following[is_rare],
            ],
            ["token", "if_unseen", "previous", "following"],
        )
        fields = {
            "n_tokens": classes.lengths,
            "n_known": classes.lengths - rare.lengths,
            "unigram": tokens.mapped(
                np.log10(counts + _UNIGRAM_PRIOR) * is_common
            ).sums(),
            "model": transitions.sums()
            + tokens.mapped(np.log10(_discount_counts(counts)) * is_common).sums(),
            "rare": pa.ListArray.from_arrays(rare.offsets, rare_structs),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model.

    ``vocabulary`` has the ``count`` and ``word_class`` of every ``token``. ``n_tokens`` is the total token count and
    ``n_types`` is the number of distinct tokens.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    tables: ScoringTables

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, the log10 probability ``score``, and ``perplexity`` per row.

        ``unigram_score`` is a baseline: the log10 probability under a unigram model with add-0.1 smoothing.
        A null or empty text is scored as just the end token. Rows with null or duplicate ids are scored normally, other
        columns are ignored, and empty input produces an empty result.
        """
        spark = documents.sparkSession
        tables = spark.sparkContext.broadcast(self.tables)
        partial = apply_text_udf(
            spark,
            lambda texts: tables.value.partial_scores(texts),
            _PARTIAL_SCORE_SCHEMA,
        ).alias("partial")
        partial_df = documents.select(doc_id(), partial).select("doc_id", "partial.*")
        partial_df = stored(
            partial_df.withColumn("row", F.monotonically_increasing_id()), "scores"
        )

        rare_df = partial_df.select(
            "row", F.posexplode("rare").alias("place", "rare")
        ).select("row", "place", "rare.*")
        joined_df = skew_join(rare_df, self.vocabulary, ["token"], "left")
        token_class = F.coalesce("word_class", "if_unseen")
        prev_rare_class = F.lag(token_class).over(
            Window.partitionBy("row").orderBy("place")
        )
        joined_df = joined_df.withColumn(
            "previous",
            F.when(F.col("previous") < 0, prev_rare_class).otherwise(F.col("previous")),
        )
        outgoing = F.when(
            F.col("following") >= 0, self._log_step(token_class, F.col("following"))
        ).otherwise(0)
        transitions = self._log_step(F.col("previous"), token_class) + outgoing
        count = F.coalesce("count", F.lit(0))
        rare_scores_df = joined_df.groupBy("row").agg(
            F.count("count").alias("rare_n_known"),
            F.sum(F.log10(count + _UNIGRAM_PRIOR)).alias("rare_unigram"),
            F.sum(
                transitions
                + F.log10(F.greatest(count - _DISCOUNT, F.lit(0)) + _DISCOUNT / 2)
            ).alias("rare_model"),
        )
        sum_columns = ("n_known", "unigram", "model")
        n_known, unigram_score, model_score = (
            F.col(name) + F.zeroifnull(f"rare_{name}") for name in sum_columns
        )
        unigram_log_total = np.log10(
            self.n_tokens + _UNIGRAM_PRIOR * (self.n_types + 1)
        )
        return partial_df.join(rare_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (unigram_score - F.col("n_tokens") * float(unigram_log_total)).alias(
                "unigram_score"
            ),
            model_score.alias("score"),
            F.pow(10.0, -model_score / F.col("n_tokens")).alias("perplexity"),
        )

    def _log_step(self, source: Column, target: Column) -> Column:
        matrix_literal = F.lit(
            " ".join(map(repr, self.tables.log_steps.ravel().tolist()))
        )
        return F.get(
            F.split(matrix_literal, " ").cast("array<double>"),
            source * len(self.tables.log_steps) + target,
        )


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    frequent_words: int = 2048,
    n_endings: int = 512,
    common_words: int = 1 << 19,
    sweeps: int = SWEEPS,
) -> ClassModel:
    """Fit the model by counting all tokens and bigrams in the ``text`` of ``documents`` and clustering all words.

    ``frequent_words`` and ``n_endings`` control the initial clustering; any word may then be reassigned in each of the
    ``sweeps``. Counts and classes of the top ``common_words`` tokens are broadcast and the rest are joined; this limit
    does not affect scores. Null text is treated as empty, duplicate rows are counted each time they occur, and empty
    input produces an empty vocabulary.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passage]:
        for tokens in _tokenize_batches(batches):
            buckets = _suffix_buckets(tokens.vocabulary, n_endings)
            yield Passage(hash_strings(tokens.vocabulary), buckets, tokens.codes.values)

    # Tokenise only once; word and unit counts are derived from the bigram counts.
    blocks = count_pairs(
        documents.select(sanitized_text().alias("text")), iter_passages
    )
    frequent = pd.Index(most_frequent_words(blocks, frequent_words + 1))
    end_token = _hash_tokens(_tokenize(pa.array([""])))[-1]
    units = UnitVocabulary(
        frequent[frequent != end_token][:frequent_words].insert(0, end_token), n_endings
    )
    unit_classes, initial_counts = _cluster_units(
        count_label_bigrams(blocks, units.of_hashes, units.size), n_classes
    )

    def get_initial_classes(hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return unit_classes[units.of_hashes(hashes, buckets)]

    words, bigram_counts = cluster_words(
        spark, blocks, get_initial_classes, initial_counts, sweeps
    )
    words = stored(words, "classes")
    n_tokens, n_types = words.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    tables = ScoringTables(
        units,
        unit_classes,
        _log_transition_probs(bigram_counts),
        _most_frequent_tokens(words, common_words),
    )
    return ClassModel(words, n_tokens, n_types, tables)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts and append an end token, which also serves as the start token of the next text.

    The end token is a newline, so it cannot collide with any word.
    """
    words = split_ascii_lower(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(["\n"], words.vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, words.codes.ended_by(len(words.vocabulary)))


def _hash_tokens(tokens: TokenizedTexts) -> np.ndarray:
    return hash_strings(tokens.vocabulary).view(np.int64)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (
        _tokenize(batch["text"][chunk])
        for batch in batches
        for chunk in text_slices(batch["text"])
    )


def _suffix_buckets(vocabulary: pa.Array, n_endings: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(vocabulary, -_SUFFIX_LENGTH).dictionary_encode()
    buckets = (hash_strings(suffixes.dictionary) % np.uint64(n_endings)).astype(
        np.int64
    )
    return buckets[suffixes.indices.to_numpy()]


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pd.DataFrame:
    """Return the top rows by descending count, indexed by token. A histogram prefilter keeps the final sort small."""
    bins = vocabulary.groupBy(F.floor(8 * F.log2("count")).alias("band")).agg(
        F.min("count"), F.count("*")
    )
    histogram = sorted(bins.drop("band").collect(), reverse=True)
    rank_offsets = lengths_to_offsets([n_types for _, n_types in histogram])
    min_count = min(
        (
            count
            for (count, _), offset in zip(histogram, rank_offsets)
            if offset < limit
        ),
        default=0,
    )
    top_tokens = (
        vocabulary.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )
    return top_tokens.to_pandas().set_index("token")


def _cluster_units(
    bigrams: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each unit and the class bigram counts."""
    classes = exchange_classes(bigrams, n_classes)
    return classes, class_bigrams(bigrams, classes, n_classes)


def _log_transition_probs(counts: np.ndarray) -> np.ndarray:
    class_sizes = counts.sum(axis=0)
    n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    backoff = (class_sizes + 1) / (class_sizes + 1).sum()
    transitions = (counts + n_successors * backoff) / (
        counts.sum(axis=1, keepdims=True) + n_successors
    )
    return np.log10(transitions / np.maximum(class_sizes, 1))


def _discount_counts(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT / 2
