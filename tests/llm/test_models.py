"""Quality and language models, on texts made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from clinicmart.llm.language import in_known_language, languages, train_centroids
from clinicmart.llm.quality import quality_scores, train_quality_model


def sentences(words, n, seed, ending=""):
    draw = random.Random(seed)
    return [" ".join(w + ending for w in draw.choices(words, k=draw.randrange(8, 60))) for _ in range(n)]


GOOD, BAD = "the river runs past old houses and green fields".split(), "buy now cheap click win money offer".split()
ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "the river " * 50000), (None, "old houses")]


def test_quality_of_unseen_texts(spark):
    train = [(t, y) for y, words in ((1, GOOD), (0, BAD)) for t in sentences(words, 150, y)]
    model = train_quality_model(spark.createDataFrame([*train, (None, 1), ("x", None)], "text string, label int"))
    unseen = [(k, t) for k, t in enumerate(sentences(GOOD, 50, 8) + sentences(BAD, 50, 9))]
    score = {r.doc_id: r.score for r in quality_scores(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert min(score[k] for k in range(50)) > 0.7 > max(score[k] for k in range(50, 100))


def test_language_of_unseen_texts(spark):
    spoken = {"en": GOOD, "de": "der fluss fließt an alten häusern und grünen feldern vorbei".split()}
    train = [(t, lang) for k, (lang, words) in enumerate(spoken.items()) for t in sentences(words, 80, k)]
    model = train_centroids(spark.createDataFrame([*train, (None, "en"), ("a", None)], "text string, lang string"))
    unseen = [(k, t) for k, t in enumerate(sentences(GOOD, 30, 8) + sentences(spoken["de"], 30, 9, "!"))]
    unseen += [(60, "Γειά σου Κόσμε, τι κάνεις σήμερα")]
    got = {r.doc_id: r for r in languages(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in range(60)] == ["en"] * 30 + ["de"] * 30
    assert [got[k].rejected for k in range(61)] == [False] * 60 + [True]


def test_odd_rows_and_empty_tables(spark):
    empty = spark.createDataFrame([], "text string, label int, lang string")
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit(1))
    weights, none = train_quality_model(empty), train_centroids(empty)
    assert [r.score for r in quality_scores(docs, weights).collect()] == [0.5] * 5
    assert {r.lang_pred for r in languages(docs, none).collect()} == {"und"}
    some = train_centroids(spark.createDataFrame([("the river", "en")] * 9, "text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in languages(docs, some).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", None: "en"}
    assert languages(docs.limit(0), some).count() == quality_scores(docs.limit(0), weights).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 1500, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the river "), 2000).alias("text"))
    none = train_centroids(spark.createDataFrame([], "text string, lang string"))
    assert in_known_language(docs, none).count() == 0
    # 30 MB of text, and Spark's own limit of 10,000 rows would let it pass whole.
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert 0 < sizes.agg(F.max("size")).first()[0] < 8_000_000
