"""Tests for quality rules against reference SQL and hand-computed cases. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm import queries
from starloom.llm.quality import QualityRule, drop_low_quality, with_quality
from starloom.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import arrow_table, to_multiset, data_dir, executed_plan

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 9),
    "repeated_passages": f"{generate_text(0, 5)} {generate_text(1, 39)} {generate_text(0, 5)}",
    "word_length": f"{generate_text(0, 9)} {'x' * 200}",
    "symbols": f"{generate_text(0, 14)}###",
    "few_stop_words": generate_text(0, 26).replace("the", "tha"),
    "repeated_lines": generate_text(0, 50) + "\nthe end" * 4,
    "bullet_lines": "\n".join(f" • {generate_text(seed, 8)}" for seed in range(3)),
    "ellipsis_lines": f"{generate_text(0, 8)}… \n\n{generate_text(1, 8)}",
}


def test_each_rule_rejects_only_its_low_quality_example(spark):
    boundary_texts = [
        generate_text(0, 10),
        f"{generate_text(0, 5)} {generate_text(1, 40)} {generate_text(0, 5)}",
        f"{generate_text(0, 15)}###",
    ]
    results = (
        with_quality(
            documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts]))
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        ([rule_name], False) for rule_name in LOW_QUALITY_TEXTS
    ] + [([], True)] * 3


def test_overlapping_repeats_and_blank_lines_are_not_overcounted(spark):
    (row,) = with_quality(
        documents(spark, [(1, "a a a a a a b\n \n \né|\né|\né| ")])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (10, 13, 3, 1, 6)


def test_permuted_ngrams_are_not_counted_as_repeats(spark):
    ngrams = [" ".join(words) for words in product("abc", repeat=5)]
    text = " ".join(f"{ngram} gap{i}" for i, ngram in enumerate(ngrams))
    quality_df = with_quality(documents(spark, [(1, text), (2, f"{text} {ngrams[7]}")]))
    assert to_multiset(quality_df.select("doc_id", "n_repeat_words")) == to_multiset(
        [(1, 0), (2, 10)]
    )


def test_trims_only_ascii_whitespace_from_lines(spark):
    text = "\t\x0b - a...\x0c\r\n \t\x0b\x0c\r\n\xa0- b...\x1c\n\u2003\nc\td\nc d"
    (row,) = with_quality(documents(spark, [(1, text)])).collect()
    assert (
        row.n_words,
        row.n_lines,
        row.n_bullet_lines,
        row.n_ellipsis_lines,
        row.n_dup_lines,
    ) == (9, 5, 1, 1, 0)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_quality_verdicts_match_reference_sql(spark, tmp_path, tables):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "The, ", "\n", "\r", "-", "...", "#"], k=n))
        for n in range(0, 300, 3)
    ]
    rows = enumerate(
        [
            *(text for _, text in EDGE_CASE_ROWS),
            *LOW_QUALITY_TEXTS.values(),
            *random_texts,
        ]
    )
    pq.write_table(
        arrow_table(StructType.fromDDL("doc_id long, text string"), rows),
        tmp_path / "documents.parquet",
    )
    input_dir = data_dir("sf0.001") if tables == "sample" else tmp_path
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
    assert to_multiset(queries.quality_verdicts(spark, str(input_dir))) == to_multiset(
        connection.execute(QUALITY_VERDICTS).fetchall()
    )


def test_filter_preserves_valid_rows_without_python_udf_or_shuffle(spark, tmp_path):
    with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (12, "again " * 200_000)])
    ).write.parquet(f"{tmp_path}/rows")
    docs_df = spark.read.parquet(f"{tmp_path}/rows")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and not re.search(
        "Python|Exchange", executed_plan(filtered_df)
    )
    assert to_multiset(filtered_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "extra") for doc_id in (None, 6, 6, 6, 7, 8, 2**63 - 1)
    )
    assert (
        with_quality(docs_df).where("kept").count() == 7
        and drop_low_quality(documents(spark, [])).isEmpty()
    )


def test_filter_accepts_custom_rules(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c")])
    assert to_multiset(
        drop_low_quality(docs_df, [QualityRule("too_long", "n_words", at_most=2)])
    ) == to_multiset([(1, "a b")])
    assert drop_low_quality(docs_df, []).count() == 2


def test_rules_agree_with_sample_labels(spark):
    labels_df = queries.read_table(spark, data_dir("sf0.01"), "labels")
    quality_df = queries.quality_verdicts(spark, data_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        quality_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
