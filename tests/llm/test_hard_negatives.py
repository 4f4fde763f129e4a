"""Hard negatives against brute force, and table sums against plain products."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from clinicmart.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, anchor):
    valid = {}
    for id_, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            valid[id_] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = []
    for a, (v, label) in valid.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, (w, other) in valid.items() if b != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(-n, b) for n, b, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, k + 1, b, -p, n) for k, (n, b) in enumerate(fits[:3])]
    return sorted(out)


def test_equals_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS", 7)
    monkeypatch.setattr(H, "ROWS", 90)
    draw = random.Random(3)
    rows = [(k, [draw.gauss(0, 0.3) + (k % 3 == j) for j in range(11)], k % 3) for k in range(-20, 250)]
    rows += [(k, [0.5] * 11, k % 2) for k in range(300, 420)]  # many ties
    rows += [(500, None, 1), (501, [0.1] * 11, None), (502, [None] + [0.1] * 10, 1), (503, [math.nan] * 11, 1), (504, [math.inf] * 11, 1)]
    rows += [(510, [0.0] * 11, 1), (520, [-1.0] * 11, 9), (530, [1.0, 2.5], 0), (540, [], 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as part", "'x' as code").repartition(5)
    found = H.hard_negatives(docs, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda a: a % 10 == 0)
    twice = H.hard_negatives(docs.unionAll(docs), F.col("id") % 10 == 0).collect()
    assert sorted(twice) == sorted(found)


def test_subset_sums_are_exact():
    draw = np.random.default_rng(1)
    for largest in (1, 300, 1 << 24):
        rows, anchors = draw.integers(-largest, largest, (50, 24)), draw.integers(-largest, largest, (9, 24))
        codes = H.packed_planes(rows, largest.bit_length() + 1)
        assert (H.unpacked(codes) == rows).all()
        assert (H.SubsetSums(anchors).scores(codes) == rows @ anchors.T).all()


def test_no_rows_and_no_anchors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 50 == 0).collect() == []
    assert H.hard_negatives(spark.createDataFrame([(1, [0.5], 1)], SCHEMA), F.col("id") % 50 == 0).collect() == []
