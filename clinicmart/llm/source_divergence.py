"""Which sources of a language use other words than its others do.

For every pair of sources of a language the divergence of their term shares is
summed over all terms.  Most terms are absent from most sources, so a sum
starts from the value of terms that neither source has and adds corrections
for terms that one or both have.  For the latter, each term is a row of its
sources and shares, and the rows form a frequent-pattern tree: rows with equal
beginnings share a path, and a pair of shares is corrected once per node and
ancestor, times the terms below the node.

Shares are whole numbers and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.llm.features import text_slices
from clinicmart.session import materialize

# What one occurrence in every term's place would be worth.
SCALE = 1_000_000_000
# Documents of a language that a term must stand in.
LEAST_DOCS = 10
# Bytes of text whose terms are counted together.
COUNTED_BYTES = 8 << 20
# Term rows that are laid out as one tree.
TREE_ROWS = 4096

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype("u1")
_IN_TERM = (_LOWER >= 97) & (_LOWER <= 122) | (_BYTES >= 128)


def _terms(content: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts in ``content`` in lower case, and the text each is from."""
    inside = np.zeros(len(content) + 2, bool)
    inside[1:-1] = _IN_TERM[content]
    edge = inside[1:] != inside[:-1]
    # Terms don't reach from one text into the next.
    touching = bounds[1:-1]
    touching = np.unique(touching[inside[touching] & inside[touching + 1]])
    begin = np.union1d(np.flatnonzero(edge & inside[1:]), touching)
    end = np.union1d(np.flatnonzero(edge & inside[:-1]), touching)
    # An array of all runs, terms and what lies between, of which the terms are taken.
    edges = np.empty(2 * len(begin) + 1, "i4")
    edges[:-1:2], edges[1::2], edges[-1] = begin, end, len(content)
    runs = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(_LOWER[content])])
    terms = runs.take(pa.array(np.arange(0, len(edges) - 1, 2)))
    return terms.dictionary_encode(), np.searchsorted(bounds, begin, "right") - 1


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of each slice of texts: occurrences and documents."""
    for batch in batches:
        langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
        group = langs.indices.to_numpy().astype("i8") * len(sources.dictionary) + sources.indices.to_numpy()
        for rows, content, bounds in text_slices(batch.column(2), COUNTED_BYTES, batch.num_rows):
            terms, row = _terms(content, bounds)
            if not len(terms):
                continue
            size = len(terms.dictionary)
            cell, n = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
            pair, cells = np.unique(group[rows][cell // size] * size + cell % size, return_inverse=True)
            total = np.zeros(len(pair), "i8")
            np.add.at(total, cells, n)
            found = pair // size
            columns = [
                langs.dictionary.take(pa.array(found // len(sources.dictionary))),
                sources.dictionary.take(pa.array(found % len(sources.dictionary))),
                terms.dictionary.take(pa.array(pair % size)).cast(pa.string()),
                pa.array(total),
                pa.array(np.bincount(cells, minlength=len(pair))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / total), null where nothing is counted."""
    counted = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.when(total > 0, F.call_function("div", counted, total.cast("decimal(20,0)")) + 1)


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _diverging(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _tree_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections per pair of sources from term rows that come in order.

    Rows in order hold the tree: a node is a run of rows with an equal beginning.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_ROWS):
            part = batch.slice(at, TREE_ROWS)
            langs, items, times = part.column(0).dictionary_encode(), part.column(1), part.column(2).to_numpy()
            source, p, p0 = items.flatten().flatten()
            source = source.dictionary_encode()
            depth = items.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(depth)), depth)
            cell = row, np.arange(len(row)) - np.repeat(np.cumsum(depth) - depth, depth)
            rows = np.full((3, len(depth), depth.max()), -1, "i8")
            for k, values in enumerate((source.indices, p, p0)):
                rows[k][cell] = values.to_numpy()
            lang = langs.indices.to_numpy().astype("i8")
            same = np.zeros(rows.shape[1:], bool)
            same[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1]) & (rows[0, 1:] >= 0)
            same[1:] &= (lang[1:] == lang[:-1])[:, None]
            same = np.logical_and.accumulate(same, axis=1)
            n = len(source.dictionary)
            total = np.zeros(len(langs.dictionary) * n * n, "i8")
            for k in range(1, rows.shape[2]):
                node = np.flatnonzero(~same[:, k])
                below = np.add.reduceat(times, node)
                below, node = below[depth[node] > k], node[depth[node] > k]
                own, q, q0 = rows[:, node, k]
                for ancestor in range(k):
                    other, p, p0 = rows[:, node, ancestor]
                    change = _diverging(p, q) - _diverging(p, q0) - _diverging(p0, q) + _diverging(p0, q0)
                    np.add.at(total, (lang[node] * n + other) * n + own, change * below)
            pair = np.flatnonzero(total)
            names = [langs.dictionary.take(pa.array(pair // n // n)), source.dictionary.take(pa.array(pair // n % n))]
            columns = [*names, source.dictionary.take(pa.array(pair % n)), pa.array(total[pair])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` holds for each source of a language every other one with
    their divergence, part ``term`` the ``most_terms`` terms that the source
    uses more than its language does, with theirs.  Ranks start at 1, the
    largest value first, ties by item.

    Terms are runs of letters A to Z, in lower case, and of characters beyond
    ASCII.  A language keeps those that ``least_docs`` of its documents have.
    Null languages, sources and texts count as empty text; ids don't matter, so
    rows that repeat one count each.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = materialize(
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("items"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )

    # One row per source of a language, and then one per language.
    found = kept.select("lang", F.explode("items").alias("i")).groupBy("lang", F.col("i.source").alias("source")).agg(F.sum("i.n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("all"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["n", "terms", "all"]).withColumn("total", F.col("n") + F.col("terms") * 2)
    groups = materialize(groups.withColumn("p0", share(F.lit(0), F.col("total"))))
    of_source = F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "p0"))))
    langs = groups.groupBy("lang").agg(of_source.alias("of"), F.first(F.col("all") + F.col("terms") * 2).alias("total"))

    def item(i: Column) -> Column:
        of = F.col("of")[i["source"]]
        return F.struct(i["source"].alias("source"), share(i["n"], of["total"]).alias("p"), of["p0"].alias("p0"))

    rows = kept.join(langs, "lang").select("lang", "term", share(F.col("n"), F.col("total")).alias("q"), F.transform("items", item).alias("items"))
    rows = materialize(rows)
    each = rows.select("lang", "term", "q", F.explode("items").alias("i")).select("lang", "term", "q", "i.*")

    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = each.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    own = own.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= most_terms)

    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = groups.join(other, "lang").where("source <> item")
    neither = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * divergence(F.col("p0"), F.col("q0")), F.lit(0)).alias("value"))
    one = each.groupBy("lang", "source", "p", "p0").count().join(other, "lang").where("source <> item")
    change = F.col("count") * (divergence(F.col("p"), F.col("q0")) - divergence(F.col("p0"), F.col("q0")))
    one = one.groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    both = (
        rows.where(F.size("items") > 1).groupBy("lang", "items").count()
        .repartition("lang", F.slice("items", 1, 2)).sortWithinPartitions("lang", "items")
        .mapInArrow(_tree_corrections, "lang string, source string, item string, value long")
    )
    turned = one.unionByName(both)
    turned = turned.unionByName(turned.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = neither.unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(largest))
    return pairs.withColumn("part", F.lit("pair")).unionByName(own.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )
