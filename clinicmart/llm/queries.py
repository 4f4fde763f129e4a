"""Corpus jobs by table: each takes (spark, data_dir), reads the tables it needs
from Parquet in ``data_dir`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.llm import exact_dedup as exact
from clinicmart.llm import decontamination, language, line_runs, mixing, packing, personal_data, quality, repeats, simhash, source_divergence, token_files
from clinicmart.sources.tables import read_table

TOKENIZER_FOLDER = os.environ.get("TOKENIZER_DIR", "")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that models don't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str = TOKENIZER_FOLDER) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), f"{tokenizers}/byte_bpe_50k.json")


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str = TOKENIZER_FOLDER) -> DataFrame:
    """Writes the corpus as seekable token files and lists what they hold."""
    return token_files.tokenized_corpus(read_table(spark, data_dir, "documents"), f"{tokenizers}/word_bpe_49k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = quality.train_quality_model(quality.labelled_sample(docs, labels.where(~held_out()), "quality"))
    scores = quality.quality_scores(docs, weights)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    docs = read_table(spark, data_dir, "documents")
    found = language.languages(docs, language.train_centroids(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in a few words."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the corpus, also where some words were changed."""
    return decontamination.benchmark_overlaps(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of lines that occur earlier."""
    kept = line_runs.without_repeated_runs(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "n_runs", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses and numbers of persons."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *personal_data.counts_by_kind("base"),
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.concat("base", "learned")).alias("spans"),
        F.size("learned").alias("n_learned"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mixing.mixed(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
