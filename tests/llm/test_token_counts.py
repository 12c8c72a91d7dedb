"""Tests for token counts against the ``sentencepiece`` library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries
from starloom.llm.token_counts import PieceCounter, with_token_counts
from starloom.llm.tokenizer import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir, executed_plan


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def test_counts_match_sentencepiece_for_short_and_long_pre_tokens(library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(rng.randrange(library.get_piece_size()))
        for _ in range(3000)
    ]
    alphabets = [
        "ab",
        "a ",
        " ",
        "etaoin",
        "=-_*/. \r\n",
        "日本語\U0001d11e\x00ࠀ߿￿ ▁",
        pieces,
    ]
    lengths = [*range(40), 100, 255, 256, 257, 1000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths * 3
    ]
    counter = PieceCounter(library.serialized_model_proto())
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]
    assert counter.count(pa.array([""])).tolist() == [0]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    counts_df = with_token_counts(
        docs_df, tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == to_multiset(expected)
    assert sorted(counts_df.columns) == sorted(
        docs_df.columns
    ) and "Exchange" not in executed_plan(counts_df)
    assert with_token_counts(
        documents(spark, []), tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    ).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = with_token_counts(
        invalid_utf8_df, tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    assert counts_df.select("n_tokens").first()[0] == len(library.encode("a�b"))


def test_sample_corpus_counts_match_sentencepiece(spark, library):
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in sample_rows()
    ]
    assert to_multiset(queries.token_counts(spark, data_dir("sf0.001"))) == to_multiset(
        (*row, row[2] > 4096) for row in expected
    )
