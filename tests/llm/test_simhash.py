import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from clinicmart.llm.components import component_roots
from clinicmart.llm.simhash import near_duplicates, near_links, spanning_links


def components(nodes, near):
    """Brute force: the smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and near(a, b):
                    root[a], changed = root[b], True
        if not changed:
            return root
    return root


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({k: " " for k in range(9, 14)}).split(" ") if w]
    runs = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_equals_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}É" for k in range(400)]
    base = [draw.choices(words, k=300) for _ in range(6)]
    rows = [(0, None), (1, " \t"), (2, "One"), (3, "one"), (4, "ONE two"), (5, "one\x0btwo")]
    for k in range(60):
        text = list(base[k % 6])
        for _ in range(k % 4):
            text[draw.randrange(300)] = "other"
        rows.append((100 - k, " ".join(text)))
    rows += [(7, "x " * 40000), (None, "One")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1)).repartition(3)
    prints = {k: plain_fingerprint(t) for k, t in rows if k is not None}
    root = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {
        k: (f"{v:016x}", root[k]) for k, v in prints.items()
    }
    assert [r.component_id for r in found if r.doc_id is None] == [2]


def test_links_join_a_large_close_group(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for _ in range(300)}
    prints |= {draw.getrandbits(64) for _ in range(100)}
    signed = [(int(np.uint64(p).view("i8")),) for p in prints]
    links = near_links(spark.createDataFrame(signed, "print long"), 3)
    got = {r.node: r.root for r in component_roots(links).collect()}
    nodes = [p for (p,) in signed]
    want = components(nodes, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {n: got.get(n, n) for n in nodes} == want
    assert len(list(spanning_links(np.array(sorted(prints), "u8"), 64))) == len(prints) - 1


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
