"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame, which ``run`` writes as Parquet in the session's shared
scratch space and reads again as the next step's documents.  All but the last
return the documents they keep, with all columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.llm import decontamination, exact_dedup, language, packing, simhash
from clinicmart.llm.queries import TOKENIZER_FOLDER
from clinicmart.session import materialize, release
from clinicmart.sources.tables import read_table


def _name() -> Column:
    """A document's id that also tells apart texts that share one.

    It is text that sorts as ``doc_id`` does, nulls last, and only rows that
    repeat both id and text have the same.
    """
    id_ = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    text = F.lpad(F.hex(F.xxhash64("text", F.col("text").isNull())), 16, "0")
    return F.concat(F.coalesce(id_, F.lit("null")), text)


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(_name().alias("doc_id"), "text")


def _only(docs: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose name is in ``listed``, or with ``left_anti`` is not."""
    rows = docs.withColumn("__name", _name())
    return rows.join(listed.select(F.col("doc_id").alias("__name")), "__name", how)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are like no language the corpus is labelled with."""
    return language.in_known_language(docs, language.train_centroids(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    kept = _only(docs, exact_dedup.exact_duplicates(_named(docs)).where("kept"))
    return kept.dropDuplicates(["__name"]).select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _only(docs, simhash.near_duplicates(_named(docs)).where("doc_id = component_id")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    found = decontamination.benchmark_overlaps(_named(docs), read_table(spark, data_dir, "benchmark"))
    # Written first, so that a short list goes to the documents and they stay where they are.
    return _only(docs, materialize(found.select("doc_id").distinct()), "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lays the remaining documents out in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, f"{TOKENIZER_FOLDER}/byte_bpe_50k.json")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_passages),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``data_dir``."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        if before is not None:
            release(before)
        before = docs
    return docs
