import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(30)]
    leak = " ".join(draw.choices(words, k=24))
    near = " ".join(draw.choices(words, k=3000))
    rows = list(enumerate(texts)) + [(100, texts[0]), (101, f"{texts[1]} {leak}"), (102, near), (103, near + " end")]
    rows += [(104, None), (105, "12345 !!"), (106, "Γειά σου Κόσμε τι κάνεις")]
    # An id with two texts, of which one repeats another document's, a row that comes twice, and a negative id.
    rows += [(107, texts[2]), (107, " ".join(draw.choices(words, k=90))), (-5, texts[3]), (3, texts[3]), (4, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 100, "en")).withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()]
    assert sorted(kept) == [-5, 0, 1, 2, *range(4, 30), 102, 107]
