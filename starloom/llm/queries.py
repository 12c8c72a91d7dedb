"""Entry points with the signature ``(spark, data_dir)``. Each runs one operator over a full table in ``data_dir``.

Large outputs, such as token ids and formatted texts, are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chat_format import format_reply_trees, parse_turns, extract_loss_texts
from starloom.llm.class_model import fit_class_model
from starloom.llm.decontamination import with_contamination
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.packing import pack_documents
from starloom.llm.quality import BASE_RULES, with_quality
from starloom.llm.reply_trees import turns_to_messages
from starloom.llm.runtime import sanitized_text
from starloom.llm.sharding import shard_documents
from starloom.llm.token_counts import with_token_counts
from starloom.llm.token_files import TokenFiles
from starloom.llm.tokenizer import tokenizer_path
from starloom.llm.toxicity import ToxicityModel, fit_toxicity
from starloom.session import create_scratch_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back, and return each document's offset and checksum."""
    files = TokenFiles(spark, create_scratch_folder(spark, "tokens").path)
    files.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    counts = with_token_counts(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, co-locating duplicate texts where capacity allows."""
    return shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected severity, from 0 to 3."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select("doc_id", "severity", "toxic_probability", "toxic")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum item coverage and matching benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        F.col("matches.item_id").alias("benchmark_items"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents into connected components and count each document's links."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class bigram model on 90% of the documents, then score all documents with it and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(
        0
    )
    model = fit_class_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, flagging failures of the two base rules separately."""
    base_rules = F.array(*[F.lit(rule.name) for rule in BASE_RULES])
    return with_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows and return counts and checksums per conversation."""
    formatted = format_reply_trees(turns_to_messages(turns))
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "trained": F.array_join(
                extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table. Labels are binary, so toxic rows are split into three grades."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), labels, toxic_grades=3
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into context-length sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        documents,
        tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
        capacity=CONTEXT_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
