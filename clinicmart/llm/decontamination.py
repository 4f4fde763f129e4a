"""Benchmark passages in a corpus, found by spaced seeds.

A seed is a hash of the words at the marked positions of a fixed mask, so a
changed word at an open position does not hide a passage.  Seeds of the corpus
and of the benchmark are joined; around each hit the passage is compared word
by word, and counts where enough of a run of words agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.session import materialize

# Positions of equally long masks: 1 must agree, 0 may differ.  Together they meet
# every passage that is similar enough, wherever its changed words stand.
MASKS = ("11010011", "10110101", "01001111", "11011100")
SPAN = len(MASKS[0])
# Words of a benchmark item that must stand in a row, all of them if it has fewer.
RUN = 16
SIMILARITY = 0.8
# 64-bit cells of the filter that corpus seeds pass first: 1 MB for any benchmark.
CELLS = 1 << 17


def words(text: Column) -> Column:
    """Lower-case words between white space; none for a null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def seeds(column: str) -> Column:
    """Per mask the hash of each position of the words in ``column``, one mask after the other."""
    starts = F.sequence(F.lit(0), F.size(column) - SPAN)

    def hashed(k: int):
        marked = [j for j, mark in enumerate(MASKS[k]) if mark == "1"]
        return lambda at: F.xxhash64(F.lit(k), *[F.get(column, at + j) for j in marked])

    arrays = [F.transform(starts, hashed(k)) for k in range(len(MASKS))]
    return F.when(F.size(column) >= SPAN, F.concat(*arrays))


def positioned_seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` and ``seed`` for every position of every text and mask."""
    hashed = texts.select(key, (F.size("words") - SPAN + 1).alias("n"), seeds("words").alias("seeds"))
    # The outer form keeps Spark from hashing each text again to test for rows.
    return hashed.select(key, "n", F.posexplode_outer("seeds").alias("at", "seed")).where("seed is not null").select(
        key, (F.col("at") % F.col("n")).alias("at"), "seed"
    )


def whole_seeds(texts: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``at`` and ``seed``, the hash of all ``length`` words from each position on."""
    starts = F.sequence(F.lit(0), F.size("words") - length)
    hashed = F.transform(starts, lambda at: F.xxhash64(F.slice("words", at + 1, length)))
    return texts.where(F.size("words") >= length).select(key, F.posexplode_outer(hashed).alias("at", "seed"))


def _cell_filter(found: DataFrame) -> DataFrame:
    """One row with an array of ``CELLS`` longs in which the bit of each seed is set."""
    spark = found.sparkSession
    cell = found.select(
        F.col("seed").bitwiseAND(CELLS - 1).alias("cell"),
        F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, 20) & 63 as int))").alias("bits"),
    )
    cells = cell.unionAll(spark.range(CELLS).select("id", F.lit(0).cast("long"))).groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("cell", "bits")))
    return cells.agg(F.transform(ordered, lambda c: c.bits).alias("cells"))


def _agreeing(doc: str, item: str, shift: str) -> Column:
    """For each word of the item 1 if the document has it at the place ``shift`` words on, else 0."""

    def same(word: Column, k: Column) -> Column:
        at = k + F.col(shift)
        return F.when((at >= 0) & (F.get(doc, at) == word), 1).otherwise(0)

    return F.transform(item, same)


def _most_in_a_run(same: str, length: Column) -> Column:
    """The largest sum over ``length`` neighbours in ``same``."""
    starts = F.sequence(F.lit(1), F.size(same) - length + 1)
    return F.array_max(F.transform(starts, lambda at: F.aggregate(F.slice(same, at, length), F.lit(0), lambda n, x: n + x)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``same_words`` of each benchmark passage in ``docs``.

    ``first_word`` is where the item would begin in the document, from 0, and
    ``same_words`` the most agreeing words in one run.  Items of fewer words
    than a mask match word for word only.  Null texts hold nothing; rows with a
    null id are matched like others; rows that repeat an id count as one
    document.  An empty table on either side gives no rows, and other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    docs = texts.select("doc_id", words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    wanted, found = positioned_seeds(items, "item_id"), positioned_seeds(docs, "doc_id")
    size = F.size("words").alias("size")
    for r in items.select(size).where(F.col("size") < SPAN).distinct().collect():
        wanted = wanted.unionByName(whole_seeds(items.where(size == r["size"]), "item_id", r["size"]))
        found = found.unionByName(whole_seeds(docs, "doc_id", r["size"]))
    wanted = wanted.select("item_id", F.col("at").alias("item_at"), "seed")
    # One row of fixed size.
    known = F.broadcast(_cell_filter(wanted))
    bit = F.expr("getbit(cells[cast(seed & %d as int)], cast(shiftrightunsigned(seed, 20) & 63 as int)) = 1" % (CELLS - 1))
    hits = found.join(known, bit).select("doc_id", "at", "seed")
    laid = hits.join(wanted, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # Written first: hits are few as a rule, and Spark then sees that it can send them to the documents.
    laid = materialize(laid)
    items = items.select(F.col("item_id").alias("item"), F.col("words").alias("item_words"))
    laid = laid.withColumnRenamed("doc_id", "id")
    # Only documents with a hit are split into words again.
    docs = texts.join(laid.select("id").distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    docs = docs.select("doc_id", words(F.col("text")).alias("words"))
    length = F.least(F.lit(RUN), F.size("same"))
    return (
        docs.join(laid, F.col("doc_id").eqNullSafe(F.col("id")))
        .join(items, F.col("item_id").eqNullSafe(F.col("item")))
        .select("doc_id", "item_id", F.col("shift").alias("first_word"), _agreeing("words", "item_words", "shift").alias("same"))
        .select("doc_id", "item_id", "first_word", length.alias("length"), _most_in_a_run("same", length).alias("same_words"))
        .where(F.col("same_words") >= F.col("length") * SIMILARITY)
        .groupBy("doc_id", "item_id", "first_word")
        .agg(F.max("same_words").alias("same_words"))
    )
