"""Hard negatives for training embeddings: rows of another label that score
nearly as high with an anchor as its positives do.

Scores are exact inner products of whole numbers, added up from tables instead
of multiplied.  A row's components are packed as bit planes, a byte for the same
bit of eight neighbouring dimensions.  For an anchor and such a group of
dimensions a table holds the sum of the anchor's components for each of the 256
bytes, so a score is one look-up per plane and group, with a shift from each
plane to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.session import materialize

# Anchors, and rows, that one task holds against each other.
ANCHORS, ROWS = 1024, 32_768
# Rows that are scored at once; the first pieces are smaller, until good ones are known.
PIECE, FIRST_PIECE = 512, 32
NONE = -(1 << 62)
NAMES = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]


def packed_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bytes [row, plane, group of eight dimensions] of whole ``numbers`` in two's complement."""
    bits = (numbers[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype("u1"), axis=2, bitorder="little")


def unpacked(codes: np.ndarray) -> np.ndarray:
    """The numbers behind :func:`packed_planes`, with zeros up to a multiple of eight."""
    bits = np.unpackbits(codes, axis=2, bitorder="little").astype("i8")
    value = 1 << np.arange(codes.shape[1])
    value[-1] *= -1  # the highest plane is the sign
    return np.einsum("rpd,p->rd", bits, value)


class SubsetSums:
    """Scores packed rows against the anchors it was made for."""

    def __init__(self, anchors: np.ndarray):
        groups = anchors.shape[1] // 8
        largest = int(np.abs(anchors).max(initial=1))
        self.small = largest**2 * 4 * anchors.shape[1] < 2**31
        tables = np.zeros((groups, 256, len(anchors)), "i4" if self.small else "i8")
        parts = anchors.T.reshape(groups, 8, len(anchors))
        for bit in range(8):
            tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + parts[:, bit : bit + 1]
        self.tables = tables

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """[row, anchor], exact."""
        total = np.zeros((len(codes), self.tables.shape[2]), self.tables.dtype)
        for plane in reversed(range(codes.shape[1])):
            total <<= 1
            for group, table in enumerate(self.tables):
                found = table[codes[:, plane, group]]
                if plane == codes.shape[1] - 1:
                    total -= found
                else:
                    total += found
        return total


class Best:
    """The ``k`` highest scores of each list, ties by the order of rows."""

    def __init__(self, lists: int, k: int):
        self.k, self.score, self.row = k, np.full((lists, k), NONE), np.full((lists, k), -1)

    def add(self, scores: np.ndarray, wanted: np.ndarray, first_row: int) -> None:
        """Takes in ``scores`` [row, list] where ``wanted``; rows come in ascending order."""
        rows, lists = np.nonzero(wanted & (scores > self.score[:, -1]))
        touched = np.unique(lists)
        score = np.concatenate([self.score[touched].ravel(), scores[rows, lists]])
        row = np.concatenate([self.row[touched].ravel(), rows + first_row])
        owner = np.concatenate([np.repeat(touched, self.k), lists])
        order = np.lexsort((row, -score, owner))
        owner, score, row = owner[order], score[order], row[order]
        rank = np.arange(len(order)) - np.searchsorted(owner, owner)
        best = rank < self.k
        self.score[owner[best], rank[best]], self.row[owner[best], rank[best]] = score[best], row[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, row and score of all entries."""
        lists, at = np.nonzero(self.row >= 0)
        return lists, self.row[lists, at], self.score[lists, at]


def _codes(column: pa.ChunkedArray, planes: int) -> np.ndarray:
    codes = column.cast(pa.large_binary()).combine_chunks()
    content = np.frombuffer(b"".join(codes.to_pylist()), "u1")
    return content.reshape(len(codes), planes, -1)


def _pieces(n: int) -> Iterator[slice]:
    at, size = 0, FIRST_PIECE
    while at < n:
        yield slice(at, at + size)
        at, size = at + size, min(PIECE, size * 2)


def packed_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id``, ``label`` and ``code`` of the rows that take part, and the number of bit planes.

    A component becomes the whole number floor(256 * x).  Shorter vectors count as filled up with zeros.
    """
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    largest = F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1)))
    found = rows.agg(F.max(largest).alias("largest"), F.max(F.size("vector")).alias("size")).first()
    planes, width = int(found.largest or 0).bit_length() + 1, -(-(found["size"] or 1) // 8) * 8
    if 2 * planes + width.bit_length() > 63:
        raise ValueError("inner products of these vectors don't fit 64 bits")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            numbers = np.zeros((len(vectors), width), "i8")
            size = vectors.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(vectors)), size)
            numbers[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
            codes = [code.tobytes() for code in packed_planes(numbers, planes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.binary())], ["id", "label", "code"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    packed = rows.mapInArrow(pack, f"id {types['id']}, label {types['label']}, code binary")
    # Of rows that repeat an id, one takes part.
    return packed.groupBy("id").agg(F.min(F.struct("label", "code")).alias("r")).select("id", "r.*"), planes


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows whose id, as the column ``id``, meets ``anchor``.  Each
    has as positives the best ``positives`` other rows of its label, and for each
    of them the best ``negatives`` rows of other labels whose score is
    ``least`` to ``most`` per cent of the positive's.  Higher scores come first,
    ties by smaller id.  Rows with a null id, label, vector or component, or one
    that isn't finite, take no part.  An empty table gives no rows.

    Every anchor is held against every row, in blocks of both.
    """
    packed, planes = packed_vectors(rows, id_col, label_col, vector_col)
    packed = materialize(packed)
    sizes = packed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(anchor).alias("anchors")).first()
    parts, groups = max(1, -(-sizes.anchors // ANCHORS)), max(1, -(-sizes.rows // ROWS))
    id_type = packed.schema["id"].dataType.simpleString()

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """``df`` in ``n`` blocks, each once for every one of ``m`` blocks of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("part", "group")

    held = dealt(packed, "group", groups, "part", parts)
    asked = packed.where(anchor)

    def alike(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [pa.array([], t) for t in (rows.schema.field("id").type, rows.schema.field("id").type, pa.int64())]
        out = [pa.table(out, ["anchor_id", "positive_id", "score"])]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            labels, own = rows.column("label"), anchors.column("label")
            for label in own.unique():
                some, mine = rows.filter(pa.compute.equal(labels, label)), anchors.filter(pa.compute.equal(own, label))
                if not some.num_rows:
                    continue
                sums, best = SubsetSums(unpacked(_codes(mine.column("code"), planes))), Best(mine.num_rows, positives)
                codes = _codes(some.column("code"), planes)
                ids, asking = some.column("id").to_numpy(), mine.column("id").to_numpy()
                for piece in _pieces(len(codes)):
                    best.add(sums.scores(codes[piece]), ids[piece, None] != asking, piece.start)
                found, row, score = best.found()
                out.append(pa.table([mine.column("id").take(found), some.column("id").take(row), score], out[0].column_names))
        return pa.concat_tables(out)

    near = dealt(asked, "part", parts, "group", groups).cogroup(held).applyInArrow(
        alike, f"anchor_id {id_type}, positive_id {id_type}, score long"
    )
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives)
    pairs = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("n", "positive_id", "score"))).alias("positives"))
    asked = materialize(asked.join(pairs, F.col("id") == F.col("anchor_id")).select("id", "label", "code", "positives"))

    def unlike(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        kind = rows.schema.field("id").type
        out = [pa.table([pa.array([], t) for t in (kind, kind, kind, pa.int64(), pa.int64())], NAMES)]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            sums, codes = SubsetSums(unpacked(_codes(anchors.column("code"), planes))), _codes(rows.column("code"), planes)
            label, own = rows.column("label").to_numpy(), anchors.column("label").to_numpy()
            lists = anchors.column("positives").to_pylist()
            score = np.array([[p["score"] for p in some] + [0] * (positives - len(some)) for some in lists], "i8").T
            # An empty range stands for a positive that the anchor doesn't have.
            there = np.arange(positives)[:, None] < np.array([len(some) for some in lists])
            low, high = np.where(there, -(-score * least // 100), 1), np.where(there, score * most // 100, 0)
            best = [Best(len(own), negatives) for _ in range(positives)]
            for piece in _pieces(len(codes)):
                found = sums.scores(codes[piece])
                other = label[piece, None] != own
                for k in range(positives):
                    best[k].add(found, other & (found >= low[k]) & (found <= high[k]), piece.start)
            for k in range(positives):
                found, row, scores = best[k].found()
                ids = pa.array([lists[a][k]["positive_id"] for a in found.tolist()], kind)
                out.append(pa.table([anchors.column("id").take(found), ids, rows.column("id").take(row), score[k][found], scores], NAMES))
        return pa.concat_tables(out)

    found = dealt(asked, "part", parts, "group", groups).cogroup(held).applyInArrow(
        unlike, f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, positive_score long, negative_score long"
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
