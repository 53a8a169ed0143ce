"""Queries that run each corpus operator on a full table, replacing large outputs with metrics and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.llm.collocations import mine_collocations
from sparkathlon.llm.frames import repartition_small_scan, text_or_empty
from sparkathlon.llm.html_extraction import extract_main_text
from sparkathlon.llm.line_dedup import drop_recurring_lines
from sparkathlon.llm.mixing import cyclic_weights, plan_mixture
from sparkathlon.llm.packing import SEQUENCE_LENGTH, pack_pieces
from sparkathlon.llm.quality_classifier import score_quality
from sparkathlon.llm.quality_rules import BASE_RULES, COUNT_COLS, apply_quality_rules
from sparkathlon.llm.simhash import find_near_duplicate_groups
from sparkathlon.llm.substring_dedup import remove_repeated_spans
from sparkathlon.llm.token_alignment import align_tokenizers
from sparkathlon.llm.tokenizing import tokenize_to_pieces
from sparkathlon.llm.window_packing import pack_windows
from sparkathlon.llm.words import split_words

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
WINDOW_END_ID = 1
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return repartition_small_scan(
        spark.read.parquet(f"{tables_dir}/{table_name}.parquet")
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_corpus(spark, tables_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        "removed_spans",
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training on the positive labels outside a 20% holdout."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(
        (F.col("quality") == 1) & ~held_out
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = score_quality(read_corpus(spark, tables_dir), trusted)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_corpus(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3; return each document's source size, target and sampled word count."""
    mixture_plan = plan_mixture(
        read_corpus(spark, tables_dir), cyclic_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines with a recurring template; return each document's text with its original and dropped line counts."""
    return drop_recurring_lines(read_corpus(spark, tables_dir).select("doc_id", "text"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a language-independent rule, and whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    evaluated = apply_quality_rules(
        read_corpus(spark, tables_dir).select("doc_id", "text")
    )
    return evaluated.select(
        "doc_id", *COUNT_COLS, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def tokenize_corpus(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and split its token ids into pieces that fit a training sequence."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize_to_pieces(documents, tokenizer_file, SEQUENCE_LENGTH)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in its document and sequence, with a checksum instead of its token ids."""
    pieces = tokenize_corpus(documents, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return build_packing_manifest(read_corpus(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations per language, among 2- to 5-grams that occur at least 100 times."""
    return mine_collocations(read_corpus(spark, tables_dir))


def compute_alignment_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, replacing the alignment groups with a digest."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        documents,
        f"{resolved_dir}/{BYTE_TOKENIZER_FILE}",
        f"{resolved_dir}/{PIECE_TOKENIZER_FILE}",
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document token, group and link statistics for two tokenizers, including corpus-wide link frequency."""
    return compute_alignment_digests(read_corpus(spark, tables_dir))


def build_window_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in its document and full-length sequence, with a checksum instead of its token ids."""
    tokenizer_file = (
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{BYTE_TOKENIZER_FILE}"
    )
    return pack_windows(
        documents, tokenizer_file, WINDOW_END_ID, content=F.crc32
    ).withColumnRenamed("ids", "ids_crc32")


def least_squares_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per piece. Only the last sequence may be partial."""
    return build_window_manifest(read_corpus(spark, tables_dir))
