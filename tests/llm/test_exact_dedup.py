import hashlib
import re

import pytest

from clinicmart.llm.exact_dedup import exact_duplicates, merged_texts


def expected(rows):
    """Brute force: the ids of equal texts in one list."""
    groups = {}
    for id_, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(id_)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, sha) for i in ids]
    return sorted(out, key=str)


def test_equals_brute_force_on_odd_rows(spark):
    long = "ä word \n" * 30000
    rows = [(5, "a b"), (2, "a \t\n b"), (9, "a b"), (1, None), (7, ""), (3, " "), (4, long), (8, long + "x"), (6, long)]
    rows += [(None, "a b"), (None, "lonely"), (11, "twice"), (11, "twice"), (12, "a b"), (13, "a b ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs = docs.selectExpr("*", "1 as id", "2 as copies", "3 as group_size")
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("limit", [0, 40, 1 << 30])
def test_spilled_subtrees_give_the_same_groups(limit):
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b" * 50 + b"1", b"b" * 50 + b"2", b"b" * 50, b"zz", b"zy"] * 3
    found = merged_texts(((t, k, 1, [k]) for k, t in enumerate(texts)), limit)
    assert sorted((n.id, n.copies, sorted(n.owners)) for n in found) == [(k, 3, [k, k + 10, k + 20]) for k in range(10)]
