"""Small test corpora. All text here is synthetic, including the malformed and abusive examples."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *"start length ids size shard slot key place verdict found matches node fingerprint group row piece".split(),
    *"n_tokens n_bytes n_words kept score severity toxic tie count".split(),
    "a.b",
    "c`d",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, with "the" as every fifth word."""
    rng = random.Random(seed)
    return " ".join(
        "the" if index % 5 == 2 else "".join(rng.choices(_SYLLABLES, k=3))
        for index in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (None, generate_text(1, 30)),
    (None, None),
    (6, generate_text(2, 40)),
    (6, generate_text(2, 40)),
    (6, generate_text(3, 25)),
    (7, generate_text(2, 40)),
    (
        8,
        "Zo\xeb Zoë ̈x ΟΔΟΣ İß 日本語のテキスト 𝄞🙂 nul\x00byte no\xa0break line\x85\x1c it's ▁x",
    ),
    (9, "a<|endoftext|>b <|startoftext|> <s> </s> <unk> <0x41>"),
    (10, "  lead   and trail" + " " * 700),
    (11, "x" * 3000 + "\n" + "thethe" * 500),
    (2**63 - 1, generate_text(4, 30_000)),
    (-(2**63), "lowest id"),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def sample_rows(
    table_name: str = "documents",
    scale: str = "sf0.001",
    columns: tuple = ("doc_id", "text"),
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
