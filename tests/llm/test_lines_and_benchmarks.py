import itertools
import random

from pyspark.sql import functions as F

from clinicmart.llm.decontamination import MASKS, RUN, SIMILARITY, SPAN, benchmark_overlaps
from clinicmart.llm.line_runs import repeated_runs, without_repeated_runs


def without_runs(rows, shortest):
    """Brute force over (id, text) in order of ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines) - shortest + 1):
            run = tuple(lines[k : k + shortest])
            if run in seen:
                gone |= set(range(k, k + shortest))
            seen.add(run)
        out[doc_id] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    return out


def test_line_runs_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(k, "\n".join(draw.choices("abcdefgh", k=draw.randrange(1, 9)))) for k in range(40)]
    rows += [(50, None), (51, ""), (52, "a\n" * 3000), (53, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit(1)).repartition(3)
    for shortest in (2, 3):
        found = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_runs(docs, shortest).collect()}
        assert found == without_runs(rows, shortest)
    assert without_repeated_runs(docs.limit(0)).collect() == []


def test_runs_name_their_first_occurrence_and_whole_length(spark):
    song = [f"line {k}" for k in range(11)]
    rows = [
        (1, "\n".join(["x", *song, "y"])),
        (2, "\n".join(song[3:])),
        (3, "\n".join(["z", *song[:7], "other", *song[8:10]])),
        (3, "\n".join(["z", *song[:7], "other", *song[8:10]])),
        (None, "\n".join(["v", *song[9:]])),
        (4, "line 5\nnew\nline 6"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.at, r.length, r["first"].doc_id, r["first"].at) for r in repeated_runs(docs).collect()}
    # A null id comes first, so its two lines are the first occurrence of the song's end.
    assert found == {(1, 10, 2, None, 1), (2, 0, 8, 1, 4), (2, 6, 2, None, 1), (3, 1, 7, 1, 1), (3, 9, 2, 1, 9)}
    assert [r.n_removed for r in without_repeated_runs(docs).where("doc_id = 3").collect()] == [9, 9]


def test_long_single_lines_go_and_short_ones_stay(spark):
    long, unspaced = " ".join(f"word{k}" for k in range(50)), "日本語の文" * 10
    short = long.rsplit(" ", 1)[0]
    texts = [long, f"a\n{long}\nb", long, f"{short}\nc", f"d\n{short}", unspaced, f"e\n{unspaced}", unspaced[1:], f"f\n{unspaced[1:]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in without_repeated_runs(docs).collect()}
    assert found == dict(enumerate([long, "a\nb", "", *texts[3:6], "e", *texts[7:]]))


def test_masks_meet_every_passage_that_is_similar_enough():
    for length in range(SPAN, RUN + 1):
        changes = max(n for n in range(length) if length - n >= length * SIMILARITY)
        for changed in itertools.combinations(range(length), changes):
            assert any(
                all(mark == "0" or at + k not in changed for k, mark in enumerate(mask))
                for mask in MASKS
                for at in range(length - SPAN + 1)
            ), (length, changed)


def test_short_benchmark_items_match_word_for_word(spark):
    texts = ["so Who wrote  this book? asked", "who wrote that book?", "wrote this", "who", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote this book?"), (2, "wrote this"), (3, " ")], "item_id long, text string")
    found = {tuple(r) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(0, 1, 1, 4), (0, 2, 2, 2), (2, 2, 0, 2)}


def test_benchmark_passages_with_changed_words(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    item = draw.choices(words, k=30)
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    around = draw.choices(words, k=40)
    rows = [
        (1, " ".join(around + item)), (2, " ".join(around + changed + around).upper()), (3, " ".join(item[:9] + around)),
        (4, None), (5, ""), (None, " ".join(item)), (6, " ".join(draw.choices(words, k=20000))), (7, " ".join(item[5:25])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(1))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 1, 40), (2, 1, 40), (None, 1, 0), (7, 1, -5)}
    assert benchmark_overlaps(docs.limit(0), items).count() == benchmark_overlaps(docs, items.limit(0)).count() == 0
