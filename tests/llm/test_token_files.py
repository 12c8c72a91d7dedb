"""Tests for Simple-8b against a word-by-word reference encoder, and for token files against the tokenizer."""

from __future__ import annotations

import zlib
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starloom.llm import queries, simple8b, tokenizer
from starloom.llm.token_files import TokenFiles
from starloom.llm.tokenizer import ID_TYPE, Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir

RUNS = st.lists(
    st.tuples(st.integers(0, 64), st.integers(1, 300), st.integers(0, 2**32)).map(
        lambda run: np.random.default_rng(run[2])
        .integers(0, 2 ** run[0], run[1], np.uint64)
        .view(np.int64)
    ),
    max_size=6,
).map(lambda runs: np.concatenate([np.empty(0, np.int64), *runs]))


def reference_packed_words(values: list[int]) -> list[int]:
    words = []
    for block in map(list, batched(values, simple8b.BLOCK_SIZE)):
        while block:
            selector, count, width = next(
                (selector, count, width)
                for selector, (count, width) in enumerate(
                    zip(simple8b.COUNTS, simple8b.WIDTHS)
                )
                if count <= len(block) and max(block[:count]) < 2**width
            )
            words.append(
                selector << 60
                | sum(
                    value << index * width for index, value in enumerate(block[:count])
                )
            )
            block = block[count:]
    return words


@settings(deadline=None, database=None, derandomize=True)
@given(RUNS, st.integers(0, 2000), st.integers(0, 600))
def test_simple8b_round_trips_arbitrary_integers_and_slices(values, start, length):
    encoded = simple8b.EncodedBlocks.from_bytes(**simple8b.encode(values).to_bytes())
    assert np.array_equal(simple8b.decode(encoded), values)
    assert np.array_equal(
        simple8b.decode(encoded, start, start + length), values[start : start + length]
    )
    assert encoded.escapes.tolist() == [
        value for value in values.tolist() if not 0 <= value < 2**59
    ]


def test_simple8b_packs_maximum_values_per_word():
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(0, 2 ** min(width, 59), 200) for width in simple8b.WIDTHS]
    )
    encoded = simple8b.encode(values)
    assert encoded.words.tolist() == reference_packed_words(values.tolist())
    assert set((encoded.words >> 60).tolist()) == set(range(16))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_across_cache_hits_and_evictions(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 9000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(reference_tokenizer.to_str().encode())
    assert encoder.works_by_word == by_word
    for texts in [
        *([generate_text(seed % 4, 80)] for seed in range(9)),
        [text or "" for _, text in EDGE_CASE_ROWS],
        [""],
    ]:
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, setting, tmp_path, library_ids
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    token_files = TokenFiles(spark, str(tmp_path))
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    token_files.write(
        docs_df, tokenizer_path(queries.WORD_TOKENIZER_FILE), end_id=1, segment_ids=50
    )

    written_rows = sorted(token_files.read().collect(), key=lambda row: row.start)
    token_ids = [np.frombuffer(row.ids, ID_TYPE).tolist() for row in written_rows]
    doc_ids = [row.doc_id for row in written_rows]
    assert to_multiset(zip(doc_ids, token_ids)) == to_multiset(
        (doc_id, [*library_ids(text), 1]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start + row.n_tokens for row in written_rows] == list(
        accumulate(map(len, token_ids))
    )

    chunks = sorted(token_files.read_range(77, 4321).collect())
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), ID_TYPE).tolist()
        == sum(token_ids, [])[77:4321]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_files.write(
            docs_df, tokenizer_path(queries.WORD_TOKENIZER_FILE), end_id=1
        )


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(
        documents(spark, []), tokenizer_path(queries.WORD_TOKENIZER_FILE), end_id=1
    )
    assert token_files.read().isEmpty()


def test_sample_corpus_checksums_match_reference_tokenizer(spark, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows()):
        token_ids = np.array([*library_ids(text), 1], ID_TYPE)
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(
        queries.token_id_files(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)
