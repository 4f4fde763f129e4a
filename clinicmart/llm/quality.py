"""Quality scores from hashed word n-grams and logistic regression.

The model is trained with follow-the-regularised-leader updates, which keep a
learning rate for each weight and leave rare n-grams at exactly zero.  Several
tasks each learn from their share of a bounded sample and their weights are
averaged.  A text's score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.features import text_slices, word_ngrams

# Weights, the last of which is the constant term.
BUCKETS = 1 << 18
LONGEST = 2
# Labelled texts that are learned from at most, and tasks that share them.
MOST_EXAMPLES, LEARNERS = 20_000, 8
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1


def examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text: n-gram counts over the root of their number."""
    for rows, content, bounds in text_slices(texts):
        hashes, owner = word_ngrams(content, bounds, LONGEST)
        keys, count = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS - 1)).astype("i8"), return_counts=True)
        total = np.bincount(owner, minlength=len(bounds) - 1)
        cuts = np.searchsorted(keys, np.arange(len(bounds)) * BUCKETS)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            value = count[a:b] / np.sqrt(max(total[k], 1))
            yield np.append(keys[a:b] % BUCKETS, BUCKETS - 1), np.append(value, 1.0)


def learned_weights(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights after some epochs of follow-the-regularised-leader updates."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at) -> np.ndarray:
        reach = np.maximum(np.abs(z[at]) - L1, 0) * -np.sign(z[at])
        return reach / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rows = list(examples(texts))
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, x = rows[k]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * x
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def _learn(share: pa.Table) -> pa.Table:
    share = share.sort_by([("text", "ascending")])
    texts = pa.concat_arrays(share.column("text").chunks)
    weights = learned_weights(texts, share.column("label").to_numpy())
    return pa.table({"examples": pa.array([len(texts)], pa.int64()), "weights": pa.array([weights.astype("f4").tobytes()])})


def train_quality_model(labelled: DataFrame) -> np.ndarray:
    """Weights from the columns ``text`` and ``label`` (0 or 1) of at most about
    ``MOST_EXAMPLES`` rows.  Without any row all weights are zero."""
    shares = (
        labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
        .where("label is not null")
        .withColumn("share", F.pmod(F.xxhash64("text"), F.lit(LEARNERS)))
        .groupBy("share")
        .applyInArrow(_learn, "examples long, weights binary")
        .collect()
    )
    total = sum(s.examples for s in shares)
    return sum((np.frombuffer(s.weights, "f4") * (s.examples / total) for s in shares), np.zeros(BUCKETS, "f4"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents, chosen by a hash of the id."""
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    n = max(labels.count(), 1)
    # At most about ``most`` rows, so they fit every task.
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def quality_scores(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    A null text counts as empty and gets the score of the constant term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            out = np.empty(batch.num_rows)
            for rows, content, bounds in text_slices(batch.column(1)):
                hashes, owner = word_ngrams(content, bounds, LONGEST)
                n = len(bounds) - 1
                total = np.bincount(owner, weights[(hashes % np.uint64(BUCKETS - 1)).astype("i8")], n)
                out[rows] = total / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1)) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-out)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(score, f"doc_id {id_type}, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
