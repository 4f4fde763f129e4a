"""Divergence of sources against the plain sum over all terms."""

import random
import re
from collections import Counter, defaultdict

from clinicmart.llm import source_divergence as S

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(rows, least_docs=10):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        groups[lang].add(source)
        count[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []

    def ranked(lang, source, part, values, most):
        values = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
        out.extend((lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(values))

    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(n):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 2) // total for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            ranked(lang, s, "pair", [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s], None)
            ranked(lang, s, "term", [(f(p[s][t], q[t]), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]], 10)
    return sorted(out)


def made_up(n):
    draw = random.Random(6)
    words = ["".join(draw.choices("abéßÅZ", k=draw.randint(1, 4))) for _ in range(150)]
    signs = [" ", ", ", "\n", "0", "_", "'", "—"]
    for k in range(n):
        text = "".join(draw.choice(words[: 30 + k % 120]) + draw.choice(signs) for _ in range(draw.randrange(60)))
        yield k, text, draw.choice(["fr", "fr", "de", None]), draw.choice(["a", "a", "a", "b", "c", "é", None, ""])


def test_equals_brute_force(spark, monkeypatch):
    rows = [*made_up(600), (1, None, "fr", "only null"), (2, "x" * 9000 + " Ab ab", "fr", "a"), (3, "few words", "it", "a"), (4, "", "it", "b")]
    rows += [(5, "same text", "fr", "a")] * 30 + [(None, "no id", "fr", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as term", "2 as value")
    expected = brute_force(rows)
    assert sorted(map(tuple, S.source_divergence(docs.repartition(4)).collect())) == expected
    monkeypatch.setattr(S, "COUNTED_BYTES", 500)
    monkeypatch.setattr(S, "TREE_ROWS", 7)
    assert sorted(map(tuple, S.source_divergence(docs.repartition(2)).collect())) == expected


def test_empty_table(spark):
    assert S.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
