"""Targets by weight with a cap, and copies that meet them."""

import random
from collections import defaultdict
from itertools import cycle

import pytest

from clinicmart.llm.mixing import mixed

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """The excess of full sources goes to the others again and again, until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = dict(zip(names, cycle(weights)))
    full, rest = {}, sum(sizes.values()) * share
    while True:
        open_ = [s for s in names if s not in full]
        level = rest / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not above:
            return full | {s: weight[s] * level for s in open_}
        for s in above:
            full[s] = most * sizes[s]
            rest -= full[s]


def test_targets_and_copies(spark):
    draw = random.Random(4)
    rows = [(k, " a\t" * draw.randrange(1, 40), draw.choice(["é", "a", "b", "c", "c", "c", "", None])) for k in range(3000)]
    rows += [(5000, None, "a"), (5001, " \n", "only blanks"), (None, "no id", "a"), (None, "no id", "a"), (6000, "x " * 4000, "b")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as size", "2 as count")
    found = mixed(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in found:
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    targets = expected_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        copies = r.target / r.source_size if r.source_size else 0
        assert abs(r.taken - copies * r.size) < max(r.size, 1e-9) or r.taken == copies * r.size
        assert r.taken % max(r.size, 1) == 0
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    again = mixed(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_rows_that_repeat_share_their_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 1000 + [(2, "c", "t")] * 1000, SCHEMA)
    found = [r.taken for r in mixed(docs).collect() if r.source == "s"]
    # Two words in three are of s, which has weight 5 of 7 and stops at twice its size.
    assert (len(found), sum(found)) == (1000, pytest.approx(min(4000, 4500 * 5 / 7), abs=2))


def test_each_document_keeps_its_chance(spark):
    # Two equal sources at 150%: each document is taken once or twice, half the time each.
    docs = spark.createDataFrame([(k, "w " * (k % 5 + 1), "s") for k in range(40)], SCHEMA)
    twice = defaultdict(int)
    for seed in range(12):
        for r in mixed(docs, seed=seed).collect():
            twice[r.doc_id] += r.taken == 2 * r.size
    assert 0.35 < sum(twice.values()) / (12 * 40) < 0.65
    assert 0 < min(twice.values()) and max(twice.values()) < 12


def test_empty_table(spark):
    assert mixed(spark.createDataFrame([], SCHEMA)).collect() == []
