"""Near duplicates by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits agree almost wholly in one of their
segments.  Each fingerprint is stored in a table per segment under that
segment's value, and asks each table for all values in a small Hamming ball
around its own.  What meets there is compared over all bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.components import component_roots
from clinicmart.session import materialize

SEED = 42
SEGMENTS = 2


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of all runs of ``shingle`` words, repeats included.

    ASCII capitals are lowered and ASCII white space separates words.  A text
    of fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print`` of every row; a null text counts as empty."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", text).mapInArrow(of, f"doc_id {id_type}, print long")


def spanning_links(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links of at most ``bits`` differing bits that join all fingerprints such links can join.

    What has been reached is not compared again, so a group of many close
    fingerprints costs about one comparison with each and gives one link each.
    """
    left = np.unique(prints)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= bits
            if near.any():
                yield from ((at, other) for other in left[near])
                reached.extend(left[near])
                left = left[~near]


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints of column ``print``,
    enough to connect all that differ in at most ``bits`` bits."""
    width, tables = 64 // SEGMENTS, []
    radius = bits // SEGMENTS
    for segment in range(SEGMENTS):
        own = F.shiftrightunsigned("print", segment * width).bitwiseAND((1 << width) - 1)
        own = own.bitwiseOR(F.lit(segment << width)) if segment else own
        flips = [sum(1 << k for k in some) for r in range(radius + 1) for some in combinations(range(width), r)]
        tables += [own.bitwiseXOR(F.lit(flip).cast("long")) for flip in flips]

    def links(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        size = np.diff(edges)
        pairs = edges[:-1][size == 2]
        near = pairs[np.bitwise_count(found[pairs] ^ found[pairs + 1]) <= bits]
        out = [(found[near], found[near + 1])]
        for at, n in zip(edges[:-1][size > 2], size[size > 2]):
            if some := list(spanning_links(found[at : at + n], bits)):
                out.append(tuple(np.array(some, "u8").T))
        columns = [pa.array(np.concatenate(x).view("i8")) for x in zip(*out)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, found = batch.column(0).to_numpy(), batch.column(1).to_numpy().view("u8")
            cut = int(np.searchsorted(keys, keys[-1]))
            if not waiting or cut or keys[0] != waiting[-1][0][-1]:
                waiting.append((keys[:cut], found[:cut]))
                yield links(*map(np.concatenate, zip(*waiting)))
                waiting = []
            waiting.append((keys[cut:], found[cut:]))
        if waiting:
            yield links(*map(np.concatenate, zip(*waiting)))

    asked = prints.select("print", F.explode(F.array(*tables)).alias("key")).select("key", "print")
    return asked.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    the component is the smallest id a document reaches over links.  Equal
    fingerprints count once.  A null id takes its component from the others,
    or has none; other columns of ``docs`` are ignored.
    """
    found = materialize(fingerprints(docs, shingle))
    distinct = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = component_roots(near_links(distinct, bits))
    members = distinct.join(roots, distinct.print == roots.node, "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    components = members.join(smallest, "root").select("print", "component_id")
    return found.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
