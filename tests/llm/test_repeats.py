import hashlib
import random

from pyspark.sql import functions as F

from clinicmart.llm.repeats import maximal_repeats, without_repeats


def brute(rows, shortest=100):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - shortest + 1):
            window = data[at : at + shortest]
            if window in seen:
                gone[at : at + shortest] = b"\1" * shortest
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_brute_force(spark):
    draw = random.Random(3)
    passage = ["".join(draw.choices("abcdé ", k=n)) for n in (90, 99, 100, 101, 170, 400, 900)]
    rows = [(1, None), (2, ""), (3, "x" * 700), (4, "ab" * 300), (5, "x" * 99)]
    for k in range(60):
        parts = [p[draw.randrange(40) :] if draw.random() < 0.3 else p for p in draw.sample(passage, draw.randrange(4))]
        rows.append((k + 10, "".join(p + "".join(draw.choices("abc", k=draw.randrange(60))) for p in parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit(1)).repartition(4)
    assert sorted(tuple(r)[:5] for r in without_repeats(docs).collect()) == brute(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 300)]
    assert without_repeats(docs.limit(0)).collect() == []


def test_maximal_repeats_with_all_occurrences():
    found = {(n, tuple(sorted(places))) for n, places in maximal_repeats([b"xabcdy", b"zabcdy", b"zabcq"], 3)}
    assert found == {(3, ((0, 1), (1, 1), (2, 1))), (5, ((0, 1), (1, 1))), (4, ((1, 0), (2, 0)))}
