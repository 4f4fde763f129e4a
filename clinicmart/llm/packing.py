"""Packing of documents into training sequences next to documents that read alike.

Documents are cut into full windows and a remainder.  The remainders are put in
order of content: each is compared with a fixed number of landmarks, remainders
drawn from the whole corpus, and sorts by the ones it is most like, the nearest
first.  Neighbours in that order share a shard, however many shards there are.
Each shard holds an inverted index of its remainders, scored by BM25 with
document frequencies of the whole corpus.  A seed opens a window and its best
unused neighbours fill it; the last one is cut where the window ends and what
is left of it stays in the index for a later window.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.tokens import word_tokenizer
from clinicmart.session import bounded_batches, materialize

# Remainders of one shard; their index fits a task at any corpus size.
SHARD_SIZE = 4096
# Remainders that all others are compared with, and how many of the nearest make
# up a place in the order: five numbers of eight bits fit a long beside TIE_BITS,
# which split a group of any size that has equal neighbours.
LANDMARKS, NEAREST, TIE_BITS = 256, 5, 23
# Documents that are encoded at once.
ENCODED_ROWS = 2000
# Terms in more than this share of a shard are scored for many seeds at once.
COMMON, SEEDS = 1 / 16, 32
K1, B = 1.2, 0.75


class Landmarks:
    """Finds for token ids their place in the order of content."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray):
        self.idf = idf
        known = np.unique(np.concatenate(pieces))
        # Terms that no landmark has share the last row, which is zero.
        self.row = np.full(len(idf), len(known))
        self.row[known] = np.arange(len(known))
        self.weight = np.zeros((len(known) + 1, len(pieces)), "f4")
        for k, piece in enumerate(pieces):
            terms, weight = self._weighted(piece)
            self.weight[self.row[terms], k] = weight / max(float(np.linalg.norm(weight)), 1e-9)
        # Landmarks that are alike get numbers next to each other.
        alike, chain = self.weight.T @ self.weight, [0]
        for _ in pieces[1:]:
            alike[:, chain[-1]] = -1
            chain.append(int(alike[chain[-1]].argmax()))
        self.weight = self.weight[:, chain]

    def _weighted(self, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms, count = np.unique(piece, return_counts=True)
        return terms, (self.idf[terms] * (1 + np.log(count))).astype("f4")

    def place(self, piece: np.ndarray) -> int:
        """The numbers of the nearest landmarks, the nearest in the highest bits."""
        terms, weight = self._weighted(piece)
        nearest = np.argsort(-(weight @ self.weight[self.row[terms]]), kind="stable")[:NEAREST]
        return int.from_bytes(bytes(nearest.tolist()).ljust(NEAREST, b"\0"), "big")


def bm25_scores(pieces: list[np.ndarray], idf: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function from a piece to the BM25 scores of all pieces for all its terms."""
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    pair, count = np.unique(np.concatenate(pieces).astype("i8") * len(pieces) + owner, return_counts=True)
    term, piece = pair // len(pieces), pair % len(pieces)
    size = np.array([len(p) for p in pieces])
    weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[piece] / size.mean()))
    terms, number, n = np.unique(term, return_inverse=True, return_counts=True)
    common = n > COMMON * len(pieces)
    dense = np.zeros((len(pieces), np.count_nonzero(common)), "f4")
    often = common[number]
    dense[piece[often], (np.cumsum(common) - 1)[number[often]]] = weight[often]
    held = np.zeros(dense.shape, "f4")
    held[piece[often], (np.cumsum(common) - 1)[number[often]]] = 1
    # Postings of the other terms, and these terms by piece.
    number, piece, weight = number[~often], piece[~often], weight[~often]
    starts = np.searchsorted(number, np.arange(len(terms) + 1)).tolist()
    order = np.argsort(piece, kind="stable")
    asked = np.split(number[order], np.searchsorted(piece[order], np.arange(1, len(pieces))))
    block, scores = -1, dense

    def score(k: int) -> np.ndarray:
        nonlocal block, scores
        if k // SEEDS != block:
            block = k // SEEDS
            scores = held[block * SEEDS : (block + 1) * SEEDS] @ dense.T
        spans = [slice(starts[t], starts[t + 1]) for t in asked[k].tolist()]
        if not spans:
            return scores[k % SEEDS].astype("f8")
        rare = np.bincount(np.concatenate([piece[s] for s in spans]), np.concatenate([weight[s] for s in spans]), len(pieces))
        return rare + scores[k % SEEDS]

    return score


def packed_windows(pieces: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, first token, end token) that use each token once."""
    scores = bm25_scores(pieces, idf)
    left = np.array([len(p) for p in pieces])
    used = np.zeros(len(pieces), "i8")
    following = 0

    def place(k: int, room: int) -> tuple[int, int, int]:
        n = min(room, int(left[k]))
        used[k] += n
        left[k] -= n
        return k, int(used[k]) - n, int(used[k])

    while True:
        while following < len(pieces) and not left[following]:
            following += 1
        if following == len(pieces):
            return
        out = [place(following, window)]
        room = window - out[0][2] + out[0][1]
        if room:
            score = scores(following)
            score[left == 0] = -1
            best = np.argsort(-score)
            for k in best[: np.count_nonzero(left)].tolist():
                out.append(place(k, room))
                room -= out[-1][2] - out[-1][1]
                if not room:
                    break
        yield out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Each document is its token ids and ``end_id``; a null or empty text is the
    end id alone.  Every id lies in one piece.  Only the last sequence of a
    shard can be shorter than ``window``.  Rows with null or repeated ids are
    packed like any other; an empty table gives no piece.
    """
    spark = bounded_batches(docs.sparkSession)
    end = np.array([end_id], "<u4")
    id_type = docs.schema[id_col].dataType.simpleString()
    head = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row", "ids", "term", "docs"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frequency, ids = word_tokenizer(tokenizer_file), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                part, rows = batch.slice(at, ENCODED_ROWS), []
                ids = part.column(0).type
                found = tokenizer.encode(part.column(1))
                for doc_id, row, tokens in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), found):
                    tokens = np.append(tokens, end)
                    terms, n, tokens = np.unique(tokens), len(tokens), tokens.tobytes()
                    if frequency is None or terms[-1] >= len(frequency):
                        grown = np.zeros(max(tokenizer.tokenizer.get_vocab_size(), int(terms[-1]) + 1), "i8")
                        grown[: 0 if frequency is None else len(frequency)] = 0 if frequency is None else frequency
                        frequency = grown
                    frequency[terms] += 1
                    for start in range(0, n, window):
                        piece = tokens[4 * start : 4 * (start + window)]
                        short = len(piece) < 4 * window
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n, row, piece if short else None))
                columns = [list(c) for c in zip(*rows)]
                kinds = [ids, *[pa.int64()] * 5, pa.binary()]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*arrays, *[pa.nulls(len(rows), pa.int64())] * 2], names)
        if frequency is not None:
            terms = np.flatnonzero(frequency)
            empty = [pa.nulls(len(terms), kind) for kind in (ids, *[pa.int64()] * 5, pa.binary())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(terms), pa.array(frequency[terms])], names)

    pieces = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
            F.monotonically_increasing_id().alias("row"),
        ).mapInArrow(cut, f"{head}, row long, ids binary, term long, docs long")
    )
    # One row per id of the vocabulary, and one with the sizes of the corpus.
    frequency = pieces.where("term is not null").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    sizes = pieces.agg(F.countDistinct("row").alias("docs"), F.count("ids").alias("short")).first()
    n = np.zeros(int(frequency.term.max()) + 1 if len(frequency) else 1)
    n[frequency.term.to_numpy("i8")] = frequency.docs
    weights = spark.sparkContext.broadcast(np.log1p((sizes.docs - n + 0.5) / (n + 0.5)).astype("f4"))

    # Copies of a remainder make one landmark.
    drawn = pieces.where("ids is not null").groupBy("length", "ids_crc32").agg(F.min("row").alias("row"))
    drawn = [r.row for r in drawn.orderBy(F.xxhash64("row")).limit(LANDMARKS).collect()]
    drawn = pieces.where(F.col("row").isin(drawn) & F.col("ids").isNotNull()).orderBy("row").collect()
    drawn = spark.sparkContext.broadcast([bytes(r.ids) for r in drawn])

    def ordered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = None
        for batch in batches:
            landmarks = landmarks or Landmarks([np.frombuffer(x, "<u4") for x in drawn.value], weights.value)
            places = np.array([landmarks.place(np.frombuffer(x, "<u4")) for x in batch.column("ids").to_pylist()], "i8")
            places = pa.array((places << TIE_BITS) + batch.column("tie").to_numpy())
            yield pa.RecordBatch.from_arrays([places, *batch.columns[1:]], ["place", *batch.schema.names[1:]])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= shard_size:
                rows = pa.Table.from_batches(waiting)
                yield packed(rows.slice(0, shard_size))
                waiting = rows.slice(shard_size).to_batches()
        if waiting:
            yield packed(pa.Table.from_batches(waiting))

    def packed(shard: pa.Table) -> pa.RecordBatch:
        shard = shard.combine_chunks()
        tokens = [np.frombuffer(x, "<u4") for x in shard.column("ids").to_pylist()]
        rows = []
        for parts in packed_windows(tokens, weights.value, window):
            offset = 0
            for piece, a, b in parts:
                rows.append((piece, a, b - a, zlib.crc32(tokens[piece][a:b]), parts[0][0], offset))
                offset += b - a
        piece, start, length, crc, seed, offset = (pa.array(x, pa.int64()) for x in zip(*rows))
        start = pa.compute.add(start, shard.column("start").take(piece))
        taken = [shard.column("doc_id").take(piece), start, length, crc, shard.column("doc_tokens").take(piece)]
        # A remainder opens one window at most, so its row names the window.
        out = pa.Table.from_arrays([*taken, shard.column("row").take(seed), offset], [*names[:5], "seed", "offset"])
        return out.combine_chunks().to_batches()[0]

    tie = F.pmod(F.xxhash64("row"), F.lit(1 << TIE_BITS)).alias("tie")
    short = pieces.where("ids is not null").select(tie, "row", "doc_id", "start", "doc_tokens", "ids")
    # Written first, because range partitioning reads its input twice.
    placed = materialize(
        short.mapInArrow(ordered, f"place long, row long, doc_id {id_type}, start long, doc_tokens long, ids binary")
    )
    short = placed.repartitionByRange("place").sortWithinPartitions("place", "row")
    short = short.mapInArrow(pack, f"{head}, seed long, offset long").withColumn("sequence_id", F.col("seed") * 2)
    full = pieces.where("ids is null and term is null").select(
        *names[:5], (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(short.drop("seed"))
