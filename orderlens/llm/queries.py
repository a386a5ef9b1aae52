"""Queries that run each operator with its production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.backoff_model import score_texts
from orderlens.llm.jaccard_join import cluster_near_duplicates
from orderlens.llm.language_id import identify_languages, fit_language_profiles
from orderlens.llm.nearest_neighbours import build_index
from orderlens.llm.packing import tokenize_and_chunk, pack_chunks
from orderlens.llm.quality_cascade import (
    REPEATED_PHRASES,
    TOO_SHORT,
    apply_quality_rules,
)
from orderlens.llm.source_mixing import plan_mixture
from orderlens.llm.substring_dedup import remove_duplicate_spans
from orderlens.llm.tokenizing import Vocabulary, count_tokens
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity
from orderlens.llm.words import split_words
from orderlens.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and marking the rest `held_out`."""
    docs = _read_table(spark, data_dir).select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), fit_language_profiles(docs.filter("NOT held_out"))
    ).drop("text", "languages")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, training on 90% of them and marking the rest `held_out`."""
    return score_texts(
        _read_table(spark, data_dir).select("doc_id", _is_held_out(10, 0), "text"),
        ~F.col("held_out"),
    )


def repeated_passage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 20-word span deduplication, and hash the remaining words."""
    deduplicated = remove_duplicate_spans(
        _read_table(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(
        _read_table(spark, data_dir).select("doc_id", "text"), report=measures
    )
    base_failed = TOO_SHORT.rejects(F.col) | REPEATED_PHRASES.rejects(F.col)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _read_table(spark, data_dir).select("doc_id", "text")
    token_counts = count_tokens(docs, _vocabulary(COUNTING_TOKENIZER, tokenizer_dir))
    return token_counts.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture, capped at three epochs."""
    plan = plan_mixture(_read_table(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return cluster_near_duplicates(
        _read_table(spark, data_dir).select("doc_id", "text"),
        shingle_words=3,
        threshold=0.9,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels and marking the rest `held_out`."""
    docs = _read_table(spark, data_dir).select("doc_id", _is_held_out(3, 1), "text")
    labels = _read_table(spark, data_dir, "labels").select(
        "doc_id", "toxic", _is_held_out(3, 1)
    )
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter("NOT held_out"))
    ).drop("text")


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = build_training_chunks(_read_table(spark, data_dir), tokenizer_dir)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into chunks of at most 1,024 token ids."""
    return tokenize_and_chunk(
        docs.select("doc_id", "text"),
        _vocabulary(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag the holdout fold using the CRC32 of `doc_id`, so that other tools can reproduce the split."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _vocabulary(filename: str, tokenizer_dir: str | None) -> Vocabulary:
    return Vocabulary.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
