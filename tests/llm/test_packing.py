"""Tests for the cutting-stock solver against known optima, and for packed sequences against the tokenizer."""

from __future__ import annotations

import zlib
from itertools import accumulate, groupby, product

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.cutting_stock import best_patterns, plan_cuts, solve_relaxation
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.tokenizer import ID_TYPE, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, data_dir


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    totals = []
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for sequence_id, sequence_pieces in groupby(
        sorted_pieces, lambda piece: piece.sequence_id
    ):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert (
            sequence_id == len(totals)
            and list(offsets) == [0, *accumulate(lengths)][:-1]
        )
        totals.append(sum(lengths))
    return totals


def test_knapsack_finds_best_pattern_containing_each_size():
    rng = np.random.default_rng(0)
    sizes = np.array([7, 3, 11, 5])
    patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23]
    )
    for prices in rng.uniform(-0.2, 1, (20, 4)):
        candidates = best_patterns(sizes, prices, 23)
        assert (candidates @ sizes <= 23).all()
        assert candidates @ prices == pytest.approx(
            [(patterns[size_counts > 0] @ prices).max() for size_counts in patterns.T]
        )


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    patterns, bin_counts = solve_relaxation(sizes, demands, 100)
    assert bin_counts.sum() == pytest.approx(
        452.25
    ) and bin_counts @ patterns == pytest.approx(demands)


def test_cutting_plan_uses_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 11/9 of the optimal number of bins on this input.
    sizes = np.array([51, 27, 26, 23])
    demands = np.array([6, 6, 6, 12]) * 10**9
    assert sum(cut.bins for cut in plan_cuts(sizes, demands, 100)) == 9 * 10**9


@pytest.mark.parametrize("most", [2, 50, 10**10])
def test_rounded_patterns_meet_demand_exactly(most):
    sizes = np.arange(1, 65)
    demands = np.random.default_rng(most).integers(0, most, 64)
    cuts = plan_cuts(sizes, demands, 64)
    assert np.array_equal(sum(cut.pattern * cut.bins for cut in cuts), demands)
    assert all(cut.pattern @ sizes <= 64 for cut in cuts)


def test_packs_edge_case_rows_and_skewed_lengths_without_losing_tokens(
    spark, library_ids
):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(0, 9)) for i in range(300))]
    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df, repacked_df = (
        pack_documents(
            df,
            tokenizer_path(queries.WORD_TOKENIZER_FILE),
            end_id=2,
            capacity=1000,
            sizes=64,
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    pieces = packed_df.collect()
    tokenized_docs = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 1000])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 1000)
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            np.frombuffer(row.ids, ID_TYPE).tolist(),
        )
        for row in pieces
    ]
    assert (
        to_multiset(actual) == to_multiset(expected)
        and max(sequence_lengths(pieces)) == 1000
    )
    assert to_multiset(repacked_df.drop("ids")) == to_multiset(packed_df.drop("ids"))

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=1000).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, ID_TYPE)[sum(row.lengths) :].tolist() == [7] * (
            1000 - sum(row.lengths)
        )


def test_empty_input_produces_no_pieces(spark):
    assert queries.packed_pieces(documents(spark, [])).isEmpty()


def test_packs_sample_corpus_with_little_padding(spark, library_ids):
    pieces = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    tokens_by_doc = {
        doc_id: np.array([*library_ids(text), 2], ID_TYPE)
        for doc_id, text in sample_rows()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2
