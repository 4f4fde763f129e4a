"""Language of a text by its nearest centroid.

A text is a vector of hashed byte n-grams of its lower-case form, weighted by
term frequency and inverse document frequency and scaled to length one.  The
texts of each language form several clusters; a new text takes the language of
the centroid with the largest cosine, and is rejected where it lies farther
from that centroid than the texts of the cluster did.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.features import letter_ngrams, text_slices
from clinicmart.session import bounded_batches, materialize, release

BUCKETS, LONGEST = 4096, 3
CLUSTERS, STEPS = 4, 8
# Texts that the centroids of one language are learned from at most.
MOST_EXAMPLES = 1500
# Share of the lowest cosine in a cluster that a text needs to belong there.
SLACK = 0.7
UNKNOWN = "und"
NAMES = ["doc_id", "lang_pred", "score", "rejected"]


class Centroids(NamedTuple):
    """``vectors`` has a row per cluster, with its language and lowest cosine."""

    idf: np.ndarray
    languages: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray


def counts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Matrices of n-gram counts, one row per text."""
    for rows, content, bounds in text_slices(texts):
        hashes, owner = letter_ngrams(content, bounds, LONGEST)
        cells = owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype("i8")
        yield rows, np.bincount(cells, minlength=(len(bounds) - 1) * BUCKETS).reshape(-1, BUCKETS)


def unit_vectors(count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(count).astype("f4") * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, k: int = CLUSTERS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one and the lowest cosine of each cluster's members."""
    centroids = vectors[:: max(1, len(vectors) // k)][:k]
    for _ in range(STEPS):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    near = vectors @ centroids.T
    own = np.where(near.argmax(1)[:, None] == np.arange(len(centroids)), near, 1)
    return centroids, own.min(0)


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, "i8")
    for batch in batches:
        for _, count in counts(batch.column(0)):
            total += (count > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "docs"])


def train_centroids(labelled: DataFrame, most: int = MOST_EXAMPLES) -> Centroids:
    """Centroids from the columns ``text`` and ``lang``, of about ``most`` texts a language."""
    labelled = labelled.where("lang is not null and text is not null").select(F.lower("text").alias("text"), "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(False)
    for lang, n in sizes.items():
        share = share | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(n)) < most))
    sample = materialize(labelled.where(share))
    found = sample.select("text").mapInArrow(_document_counts, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    docs = np.zeros(BUCKETS)
    for r in found.collect():
        docs[r.bucket] = r.docs
    idf = np.log1p(max(docs.max(), 1) / (docs + 1)).astype("f4")

    def cluster(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("text", "ascending")])
        rows = pa.concat_arrays(texts.column("text").chunks)
        vectors, lowest = clustered(np.concatenate([unit_vectors(c, idf) for _, c in counts(rows)]))
        columns = [texts.column("lang")[0].as_py()] * len(lowest), [v.tobytes() for v in vectors], lowest.astype("f8")
        return pa.table(dict(zip(["lang", "vector", "lowest"], map(pa.array, columns))))

    rows = sample.groupBy("lang").applyInArrow(cluster, "lang string, vector binary, lowest double").collect()
    # Groups come back in any order; ties between centroids go by language.
    rows.sort(key=lambda r: (r.lang, bytes(r.vector)))
    release(sample)
    vectors = np.array([np.frombuffer(r.vector, "f4") for r in rows], "f4").reshape(-1, BUCKETS)
    return Centroids(idf, np.array([r.lang for r in rows]), vectors, np.array([r.lowest for r in rows]))


def _predict(model: Centroids, texts: pa.Array, known: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The language, cosine and rejection of lower-case ``texts``; those not ``known`` have no letters."""
    if not len(model.languages):
        return pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts)), np.ones(len(texts), bool)
    best, score = np.zeros(len(texts), "i8"), np.zeros(len(texts))
    for rows, count in counts(texts):
        near = unit_vectors(count, model.idf) @ model.vectors.T
        best[rows], score[rows] = near.argmax(1), near.max(1)
    score = np.where(known, score.clip(0, 1), 0)
    names = np.where(known, model.languages[best], UNKNOWN)
    return pa.array(names.tolist(), pa.string()), score, ~known | (score < model.lowest[best] * SLACK)


def _with_text(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns``, the text in lower case and whether it has letters."""
    bounded_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    return docs.select(*columns, F.lower(text).alias("lower"), text.rlike(r"\p{L}").alias("letters"))


def languages(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``rejected`` for every row.

    A null text and a text without letters are ``und``, score 0, and rejected;
    so is every text if the model has no language.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, score, far = _predict(shared.value, batch.column(1), batch.column(2).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column(0), name, pa.array(score), pa.array(far)], NAMES)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _with_text(docs, F.col("doc_id")).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean"
    )


def in_known_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """The rows of ``docs``, with all columns, that :func:`languages` doesn't reject, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, lower, letters = batch.columns
            _, _, far = _predict(shared.value, lower, letters.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-2]).filter(pa.array(~far))

    return _with_text(docs, *docs.columns).mapInArrow(keep, docs.schema)
