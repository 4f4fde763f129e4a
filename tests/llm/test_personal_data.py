"""All addresses and numbers here are made up for the test."""

import re

from pyspark.sql import functions as F

from clinicmart.llm.personal_data import KINDS, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns(spark):
    texts = [
        None, "", "é😀 a.b@c.de_f@g.hi, a@b@c.d x@y", "1.2.3.4.5.6.7.8 001.02.3.255 256.1.1.1 99999999999.1.1.1", "@@ 1 2",
        "4111 1111 1111 1111, 4111-1111-1111-1112; 4111111111111111 12", "+1 (988) 555-2485 ext +4 +12345678901234567 +1(((((2",
        "9" * 30000 + " a" * 20000 + " m@n.op", "a" * 50000 + "@", "+1 555 123 4567.\n+1 555 123 4567",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", F.lit(1))
    for r in personal_data(docs).collect():
        want = []
        for k, kind in enumerate(KINDS):
            text = texts[r.doc_id] or ""
            if kind == "email" and len(text) > 40000:
                want += [(k, m.start(), m.end()) for m in re.finditer(r"m@n\.op", text)]
                continue
            want += [(k, m.start(), m.end()) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0])]
        assert [tuple(s) for s in r.base] == want, r.doc_id


def test_learned_identifiers_lead_to_new_contexts(spark):
    texts = [f"Please write to user{k}@mail.example.com today" for k in range(10)]
    texts += [f"Please write to person{k}@intranet today" for k in range(5)]
    texts += [f"You can mail me person{k}@intranet today" for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.learned] for r in personal_data(docs).collect()}
    assert found == {k: [(0, 16, 32)] if k >= 10 else [] for k in range(21)}


def test_every_entry_of_a_list_has_its_context(spark):
    rows = [(k, f"Please write to user{k}@mail.example.com today") for k in range(10)]
    rows += [(10, "write to a@intranet, b@intranet, c@intranet")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[10].learned] == [(0, 9, 19), (0, 21, 31), (0, 33, 43)]


def test_context_finds_unseen_identifiers(spark):
    rows = [(k, f"Please write to user{k}@mail.example.com today") for k in range(8)]
    rows += [(10, "please write to someone7@intranet soon"), (11, "It took the 3rd place"), (None, None)]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[10].learned] == [(0, 16, 33)]
    assert all(not r.learned for k, r in found.items() if k != 10)
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_contexts_are_learned_until_no_more_follow(spark):
    texts = [f"Please write to user{k}@mail.example.com today" for k in range(10)]
    texts += [f"Please write to person{k}@intranet today" for k in range(5)]
    texts += [f"You can mail me person{k}@intranet" for k in range(5)] + [f"You can mail me helper{k}@intranet" for k in range(3)]
    texts += [f"At night they ring helper{k}@intranet" for k in range(3)] + ["At night they ring porter7@intranet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.learned] for r in personal_data(docs).collect()}
    assert found[len(texts) - 1] == [(0, 19, 35)]
    assert all(bool(spans) == (k >= 10) for k, spans in found.items())


def test_texts_with_many_finds(spark):
    long = "x" * 100
    texts = [" ".join(f"{long} to u{k}@mail.example.com" for k in range(n)) for n in (63, 64, 65, 200)]
    texts += [f"{long} to someone@intranet"]
    for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert [tuple(s) for s in r.base] == [(0, *m.span()) for m in re.finditer(PLAIN["email"], texts[r.doc_id])]
        assert len(r.learned) == (r.doc_id == 4)
