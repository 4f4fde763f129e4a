"""Exact duplicates, found by Patricia tries over hashed partitions.

Each task first merges the copies among its own rows, so a text that a third of
the corpus repeats reaches the next step once per slice of input.  The distinct
texts are then dealt out by length and content hash, and the task that owns a
partition inserts their full bytes into a compressed radix trie.  Texts meet in
one terminal node only if every byte agrees; the node keeps the smallest
document id and the number of copies.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Bytes of text, and rows, that a task merges before it sends the copies on.
MERGE_BYTES, MERGE_ROWS = 48 << 20, 200_000
# Owners of texts that leave a task together.
OWNERS_OUT = 10_000
# Bytes of text that a trie holds before it spills its largest subtree.
TRIE_BYTES = 128 << 20


def smallest(a, b):
    """The smaller of two ids; a null counts only where there is no other."""
    if a is None or b is None:
        return b if a is None else a
    return min(a, b)


def shared_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes on which ``a`` and ``b`` agree."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """An edge label and what lies below it; ``copies`` is 0 unless a text ends here."""

    __slots__ = ("label", "children", "id", "copies", "owners")

    def __init__(self, label: bytes):
        self.label, self.children, self.id, self.copies, self.owners = label, {}, None, 0, []


class PatriciaTrie:
    """A compressed radix trie of byte strings."""

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def insert(self, text: bytes) -> Node:
        """The terminal node of ``text``, made if need be."""
        node = self.root
        while text:
            child = node.children.get(text[0])
            if child is None:
                child = node.children[text[0]] = Node(text)
                self.bytes += len(text)
                return child
            n = shared_prefix(child.label, text)
            if n < len(child.label):
                fork = node.children[text[0]] = Node(text[:n])
                child.label = child.label[n:]
                fork.children[child.label[0]] = child
                child = fork
            node, text = child, text[n:]
        return node


def terminals(node: Node, prefix: bytes = b"") -> Iterator[tuple[bytes, Node]]:
    """Every text below ``node`` with its terminal node."""
    stack = [(node, prefix + node.label)]
    while stack:
        node, text = stack.pop()
        if node.copies:
            yield text, node
        stack += [(child, text + child.label) for child in node.children.values()]


def subtree_bytes(node: Node) -> int:
    total, stack = 0, [node]
    while stack:
        node = stack.pop()
        total += len(node.label)
        stack += node.children.values()
    return total


def stored(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def merged_texts(rows: Iterable[tuple], limit: int = TRIE_BYTES) -> Iterator[Node]:
    """One terminal node per distinct text of ``rows`` of (text, id, copies, owners).

    When the trie holds more than ``limit`` bytes, its largest subtree moves to
    a temporary file of this task, later texts below it follow, and the file is
    merged on its own afterwards, past the prefix that all its texts share.
    """
    trie, spilled = PatriciaTrie(), {}
    for text, id_, copies, owners in rows:
        branch = text[0] if text else None
        if branch in spilled:
            spill = spilled[branch]
            spill[1] = spill[1][: shared_prefix(spill[1], text)]
            pickle.dump((text, id_, copies, owners), spill[0])
            continue
        node = trie.insert(text)
        node.id, node.copies = smallest(node.id, id_), node.copies + copies
        node.owners.extend(owners)
        if trie.bytes > limit and len(trie.root.children) > 1:
            sizes = {k: subtree_bytes(v) for k, v in trie.root.children.items()}
            branch = max(sizes, key=sizes.get)
            file, subtree = tempfile.TemporaryFile(), trie.root.children.pop(branch)
            for whole, end in terminals(subtree):
                pickle.dump((whole, end.id, end.copies, end.owners), file)
            spilled[branch] = [file, subtree.label]
            trie.bytes -= sizes[branch]
    for _, node in terminals(trie.root):
        yield node
    del trie
    for file, prefix in spilled.values():
        with file:
            yield from merged_texts(((t[len(prefix) :], *rest) for t, *rest in stored(file)), limit)


def _merge_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the smallest id with its text in this slice; one row of each text carries the text."""

    def out() -> pa.RecordBatch:
        carried = [texts.pop(id(node), None) for _, _, node in rows]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], ids),
                pa.array([r[2].id for r in rows], ids),
                pa.array([r[1] for r in rows], pa.string()),
                pa.array([None if t is None else r[2].copies for r, t in zip(rows, carried)], pa.int64()),
                pa.array(carried, pa.binary()),
            ],
            ["id", "slice_id", "sha256", "copies", "text"],
        )

    trie, rows, texts, size, ids = PatriciaTrie(), [], {}, 0, None
    for batch in batches:
        ids = batch.column(0).type
        for id_, text, sha in zip(*(c.to_pylist() for c in batch.columns)):
            node = trie.insert(text)
            node.id, node.copies = smallest(node.id, id_), node.copies + 1
            texts.setdefault(id(node), text)
            rows.append((id_, sha, node))
            size += len(text)
            if size > MERGE_BYTES or len(rows) >= MERGE_ROWS:
                yield out()
                trie, rows, texts, size = PatriciaTrie(), [], {}, 0
    if rows:
        yield out()


def _merge_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = pa.int64()

    def rows():
        nonlocal ids
        for batch in batches:
            ids = batch.column(1).type
            for text, slice_id, sha, copies in zip(*(c.to_pylist() for c in batch.columns[:4])):
                yield text, slice_id, copies, [(slice_id, sha)]

    def out() -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*found), (ids, pa.string(), ids, pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["slice_id", "sha256", "keep_id", "group_size"])

    found = []
    for node in merged_texts(rows()):
        found += [(*owner, node.id, node.copies) for owner in set(node.owners)]
        if len(found) >= OWNERS_OUT:
            yield out()
            found = []
    if found:
        yield out()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after each run of white space became one
    space; a null text counts as empty.  Of equal texts the smallest id stays.
    A null id stays only in a group that has no other; rows that repeat both id
    and text are all kept or all dropped.  An empty table gives an empty
    result, and further columns of ``docs`` are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    id_type = docs.schema[id_col].dataType.simpleString()
    slices = materialize(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", F.col("text").cast("binary").alias("text"), F.sha2("text", 256).alias("sha256"))
        .mapInArrow(_merge_slices, f"id {id_type}, slice_id {id_type}, sha256 string, copies long, text binary")
    )
    groups = (
        slices.where("copies is not null")
        .select("text", "slice_id", "sha256", "copies", F.length("text").alias("size"), F.xxhash64("text").alias("hash"))
        .repartition("size", "hash")
        .mapInArrow(_merge_partitions, f"slice_id {id_type}, sha256 string, keep_id {id_type}, group_size long")
    )
    rows, owners = slices.select("id", "slice_id", "sha256").alias("r"), groups.alias("g")
    same = F.col("r.slice_id").eqNullSafe(F.col("g.slice_id")) & (F.col("r.sha256") == F.col("g.sha256"))
    return rows.join(owners, same).select(
        F.col("r.id").alias(id_col),
        F.col("g.keep_id").alias("keep_id"),
        F.col("g.group_size").alias("group_size"),
        F.col("r.id").eqNullSafe(F.col("g.keep_id")).alias("kept"),
        F.col("r.sha256").alias("text_sha256"),
    )
