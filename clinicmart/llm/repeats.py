"""Long passages that occur more than once in a corpus, byte for byte.

Of each window of ``shortest`` bytes, the short string with the smallest hash
is an anchor, so equal windows hold equal anchors at equal places.  Anchors meet
by hash.  Where all around an anchor agrees with an earlier place, the passage
is a copy.  Where the surroundings differ, a suffix array over them is scanned
with a stack: each interval of suffixes with a long common prefix that cannot be
extended to the left is a maximal repeat, given with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.exact_dedup import shared_prefix
from clinicmart.llm.features import mixed, powers, text_slices
from clinicmart.session import materialize

SHORTEST = 100
ANCHOR = 32
# Places that a task compares among its own texts before it sends them to others.
COMPARED_PLACES = 1_000_000
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each run of ``width`` neighbours."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = pick(out[:-step], out[step:]), have + step
    return out


def anchors(content: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, ...]:
    """Places of anchors, their hashes, and hashes of all bytes that share a window with them."""
    n, reach = len(content), shortest - ANCHOR
    if n < shortest:
        return (np.zeros(0, "i8"),) + (np.zeros(0, "u8"),) * 2
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum((content + np.uint64(1)) * powers(_BASE, n))])
    back = powers(_INVERSE, n + 1)
    hashes = mixed((total[ANCHOR:] - total[:-ANCHOR]) * back[: n - ANCHOR + 1])
    least = _sliding(np.minimum, hashes, reach + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Windows that cross texts choose no anchor.
    least = np.where(text[: len(least)] == text[shortest - 1 :], np.minimum(least, _LAST - np.uint64(1)), 0)
    padded = np.concatenate([np.zeros(reach, "u8"), least, np.zeros(reach, "u8")])
    at = np.flatnonzero(_sliding(np.maximum, padded, reach + 1) == hashes)
    begin, end = np.maximum(at - reach, bounds[text[at]]), np.minimum(at + shortest, bounds[text[at] + 1])
    around = mixed((total[end] - total[begin]) * back[begin]) + (at - begin).astype("u8") * np.uint64(_BASE)
    return at, hashes[at], around


def maximal_repeats(
    texts: list[bytes], shortest: int = SHORTEST, starts: list[tuple[int, int]] | None = None
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (text, place) of strings that occur more than
    once and become rarer when extended on either side, longer ones before those
    they begin with.  ``starts`` limits the places that are looked at."""
    if starts is None:
        starts = [(k, s) for k, t in enumerate(texts) for s in range(len(t) - shortest + 1)]
    suffixes = sorted((texts[k][s:], k, s) for k, s in starts)
    common = [shared_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
    stack: list[tuple[int, int]] = []
    for at, length in enumerate([*common, 0]):
        first = at
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            places = [(k, s) for _, k, s in suffixes[first : at + 1]]
            before = {texts[k][s - 1] if s else ("start", k) for k, s in places}
            if len(before) > 1:
                yield depth, places
        if length >= shortest and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _compared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of places (anchor, around, document, place) in order: where each run of
    equal surroundings starts, and the ranges (document, begin, end) that the
    others of a run cover.  Ranges that touch are one."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
    starts = np.flatnonzero(new)
    copies = rows[2:, (rows[2:] != rows[2:, starts[np.cumsum(new) - 1]]).any(0)]
    doc_id, at = copies[:, np.lexsort(copies[::-1])]
    # The last byte of a range may lie beyond the text; readers cut there.
    begin, end = np.maximum(at - (SHORTEST - ANCHOR), 0), at + SHORTEST
    apart = np.flatnonzero((doc_id[1:] != doc_id[:-1]) | (begin[1:] > end[:-1])) + 1
    first, last = (np.insert(apart, 0, 0), np.append(apart, len(at)) - 1) if len(at) else (apart, apart)
    return starts, np.stack([doc_id[first], begin[first], end[last]])


def _place_batch(rows: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["anchor", "around", "doc_id", "at", "end"])


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of anchors, with ``end`` null.  Of places with equal surroundings
    only the first is sent on; the others are copies whatever else the corpus
    holds, and become ranges up to ``end``, dealt out by document."""

    def compared(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(waiting, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts, ranges = _compared(rows)
        yield _place_batch([*rows[:, starts], pa.nulls(len(starts), pa.int64())])
        yield _place_batch([ranges[0], np.zeros_like(ranges[0]), *ranges])

    waiting, held = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, content, bounds in text_slices(batch.column(1)):
            at, hashes, around = anchors(content, bounds)
            text = np.searchsorted(bounds, at, "right") - 1
            waiting.append(np.stack([hashes.view("i8"), around.view("i8"), ids[rows][text], at - bounds[text]]))
            held += len(at)
            if held >= COMPARED_PLACES:
                yield from compared(waiting)
                waiting, held = [], 0
    if held:
        yield from compared(waiting)


def _sorted_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order: the ranges that copy an earlier place, and with ``end``
    null the first places of surroundings whose anchor has others too."""
    held = None

    def out(anchor, doc_id, at, end) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, doc_id, at, end)], ["anchor", "doc_id", "at", "end"])

    def firsts_out(rows: np.ndarray) -> pa.RecordBatch:
        return out(rows[0], *rows[2:], pa.nulls(rows.shape[1], pa.int64()))

    # ``held`` is the first place of the last surroundings, and whether its anchor had others before.
    for batch in batches:
        ranges = batch.filter(batch.column(4).is_valid())
        yield out(*(ranges.column(k) for k in (0, 2, 3, 4)))
        batch = batch.filter(batch.column(4).is_null())
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns[:4]])
        if held is not None:
            rows = np.concatenate([held[0][:, None], rows], axis=1)
        starts, ranges = _compared(rows)
        yield out(ranges[0], *ranges)
        firsts = rows[:, starts]
        same = firsts[0, 1:] == firsts[0, :-1]
        others = np.append(same, False) | np.insert(same, 0, held is not None and held[1])
        yield firsts_out(firsts[:, :-1][:, others[:-1]])
        held = firsts[:, -1], bool(others[-1])
    if held is not None and held[1]:
        yield firsts_out(held[0][:, None])


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reach = SHORTEST - ANCHOR
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            rows += [(p["anchor"], doc_id, p["at"], text[max(0, p["at"] - reach) : p["at"] + SHORTEST]) for p in places]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc_id", "at", "bytes"])


def later_spans(group: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Repeated ranges from places (document, anchor, bytes around it) that share an anchor.

    Equal windows hold the anchor at equal places, so a suffix array over one
    distance from the anchor at a time finds them all.  A maximal repeat begins
    where two places stop agreeing to the left; no other distance is looked at.
    """
    texts, reach = [g[2] for g in group], SHORTEST - ANCHOR
    begins = [max(0, at - reach) for _, at, _ in group]
    ends = [0] * len(group)
    before = sorted(g[2][: g[1] - begin][::-1] for g, begin in zip(group, begins))
    for distance in sorted({shared_prefix(a, b) for a, b in zip(before, before[1:])}, reverse=True):
        starts = [(k, g[1] - distance - begins[k]) for k, g in enumerate(group)]
        starts = [(k, s) for k, s in starts if 0 <= s <= len(texts[k]) - SHORTEST]
        for length, places in maximal_repeats(texts, SHORTEST, starts):
            found = sorted((group[k][0], begins[k] + s, k) for k, s in places)
            for doc_id, at, k in found:
                # Distances shrink, so what ends no later than an earlier range lies in it.
                if (doc_id, at) != found[0][:2] and at + length > ends[k]:
                    ends[k] = at + length
                    yield doc_id, at, at + length


def _later_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, anchor, rows = [], None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != row[0]:
                rows += later_spans(group)
                group, anchor = [], row[0]
            group.append(row[1:])
        yield _span_batch(rows)
        rows = []
    yield _span_batch(list(later_spans(group)))


def _span_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "begin", "end"])


def _comparable(docs: DataFrame) -> DataFrame:
    # A new name for the id keeps the plans of all uses alike, so that Spark can share their shuffle.
    known = docs.where("doc_id is not null and text is not null")
    return known.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``begin`` and ``end`` of byte ranges that also occur earlier:
    in a document with a smaller id, or further ahead in the same one.  Ranges
    may overlap; together they cover every repeat of ``SHORTEST`` bytes."""
    texts = _comparable(docs)
    order = ["anchor", "around", "doc_id", "at"]
    found = materialize(
        texts.mapInArrow(_anchor_rows, "anchor long, around long, doc_id long, at long, end long")
        .repartition("anchor")
        .sortWithinPartitions(*order)
        .mapInArrow(_sorted_copies, "anchor long, doc_id long, at long, end long")
    )
    copies = found.where("end is not null").select("doc_id", F.col("at").alias("begin"), "end")
    places = found.where("end is null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("places"))
    differing = (
        texts.join(places, F.col("id") == F.col("doc_id"))
        .select("id", "text", "places")
        .mapInArrow(_surroundings, "anchor long, doc_id long, at long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "at")
        .mapInArrow(_later_occurrences, "doc_id long, begin long, end long")
    )
    return copies.unionAll(differing)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kept, runs, last = [], 0, 0
            reached = -1
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if begin > reached:
                    kept.append(text[last:begin])
                    runs += 1
                last = reached = max(reached, min(end, len(text)))
            kept = b"".join([*kept, text[last:]])
            rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept``, the bytes that are left.

    A null text counts as empty.  An id stands for one document, so rows that
    repeat id and text don't count as repeats of each other; a row without an
    id is compared with nothing and stays whole.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    # The texts are joined as in ``repeated_spans``, so Spark shuffles them once for both.
    joined = _comparable(docs).join(spans, F.col("id") == F.col("doc_id"), "left").select("id", "text", "spans")
    whole = docs.where("doc_id is null or text is null").select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary"),
        F.lit(None).cast(spans.schema["spans"].dataType),
    )
    return joined.unionAll(whole).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
