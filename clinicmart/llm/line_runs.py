"""Repeated runs of lines and long single lines, found in a suffix array over line ids.

Each line becomes an id, and each position in a document a suffix of ids.
Suffixes are ranked by prefix doubling: the rank by 2n lines is the rank of the
pair made of the rank by n lines here and n lines on.  A suffix that is alone
with its prefix leaves the next step, and doubling ends when none is left.
Suffixes of one rank are an interval of the suffix array with a common prefix
of that many lines.  The deepest interval in which a suffix isn't the first
occurrence names the place it repeats.  How far the two agree beyond that depth
follows from the ranks of the shallower intervals, from the deepest to single
lines.  The first occurrence of a run stays and later ones are deleted.  A
single line counts as a run if it has many words, so short lines that many
documents share stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.operators.ranking import global_rank
from clinicmart.session import materialize, release

KEY = ["doc_id", "text_hash"]
PLACE = [*KEY, "at"]
# Scripts without spaces between words: each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Suffixes ranked by columns ``a`` and ``b``, each with the ``first`` place of
    its rank; those with a pair of their own are left out."""
    place = F.struct(*PLACE)
    pairs = suffixes.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    ranks, _ = global_rank(pairs.where("first != last").drop("last"), "a", "b", "rank")
    return suffixes.join(ranks, ["a", "b"]).drop("a", "b")


def _paired(suffixes: DataFrame, distance: int) -> DataFrame:
    """Each suffix's rank with that of the suffix ``distance`` lines on."""
    here, there = suffixes.alias("x"), suffixes.alias("y")
    on = _same_document("x", "y") & (F.col("y.at") == F.col("x.at") + distance)
    return here.join(there, on).select(*(f"x.{k}" for k in PLACE), F.col("x.rank").alias("a"), F.col("y.rank").alias("b"))


def _intervals(lines: DataFrame, shortest: int) -> dict[int, DataFrame]:
    """Suffixes that share a prefix with others, by the length of the prefix: up to
    ``shortest`` lines, then twice as many each time, until none is left."""
    # Rows that repeat id and text are one document.
    width, found = 1, {1: materialize(_ranked(lines).distinct())}
    while not found[width].isEmpty():
        step = min(width, shortest - width) if width < shortest else width
        found[width + step] = materialize(_ranked(_paired(found[width], step)))
        width += step
    return found


def _later(suffixes: DataFrame, width: int) -> DataFrame:
    """Suffixes that aren't the first of their interval, with its ``depth`` and ``first`` place."""
    found = F.struct(F.lit(width).alias("depth"), "first").alias("interval")
    return suffixes.where(~F.struct(*PLACE).eqNullSafe(F.col("first"))).select(*PLACE, found)


def _lengthened(runs: DataFrame, suffixes: DataFrame, width: int) -> DataFrame:
    """Runs of more than ``width`` lines, ``width`` longer where they and their first occurrence go on alike."""
    ranks = suffixes.select(*PLACE, "rank")
    later = _same_document("r", "x") & (F.col("x.at") == F.col("r.at") + F.col("r.length")) & (F.col("r.depth") > width)
    first = F.col("r.first.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("r.first.text_hash") == F.col("y.text_hash"))
    first &= (F.col("y.at") == F.col("r.first.at") + F.col("r.length")) & (F.col("x.rank") == F.col("y.rank"))
    more = F.when(F.col("y.rank").isNotNull(), width).otherwise(0)
    joined = runs.alias("r").join(ranks.alias("x"), later, "left").join(ranks.alias("y"), first, "left")
    return joined.select(*(f"r.{k}" for k in PLACE), "r.first", "r.depth", (F.col("r.length") + more).alias("length"))


def repeated_runs(docs: DataFrame, shortest: int = 2, words: int = 50) -> DataFrame:
    """Runs that occur earlier, by id and then line: ``doc_id``, ``text_hash``, ``at``,
    ``length`` in lines, and ``first``, the place of the first occurrence.

    A run has ``shortest`` lines or more, and goes on as long as both places
    agree; or it is one line of ``words`` words or more.  Runs with different
    first occurrences may overlap.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode_outer(F.split(text, "\n")).alias("at", "line"))
    # Two independent hashes stand for a line.
    long = F.col("line").rlike(rf"^\s*+(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{{words}}}").alias("long")
    ids = materialize(lines.select(*PLACE, F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), long))
    intervals = _intervals(ids, shortest)
    later = _later(intervals[1].where("long"), 1)
    for width, suffixes in intervals.items():
        if width >= shortest:
            later = later.unionByName(_later(suffixes, width))
    deepest = later.groupBy(*PLACE).agg(F.max("interval").alias("interval")).select(*PLACE, "interval.*")
    # A suffix that only continues the run of the line before it adds nothing.
    before = F.lag(F.struct("at", "first", "depth")).over(Window.partitionBy(*KEY).orderBy("at"))
    next_first = F.struct("before.first.doc_id", "before.first.text_hash", (F.col("before.first.at") + 1).alias("at"))
    continues = (F.col("before.at") == F.col("at") - 1) & (F.col("before.depth") >= shortest) & next_first.eqNullSafe(F.col("first"))
    starts = deepest.withColumn("before", before).where(~F.coalesce(continues, F.lit(False))).drop("before")
    runs = materialize(starts.withColumn("length", F.col("depth")))
    # The last interval is empty, and no two suffixes agree for twice the depth of the one before.
    for width in sorted(intervals, reverse=True)[2:]:
        runs = materialize(_lengthened(runs, intervals[width], width))
    for done in (ids, *intervals.values()):
        release(done)
    return runs.drop("depth")


def _lines_of(runs: DataFrame) -> DataFrame:
    """Each line of the runs once, also where runs overlap."""
    end = F.col("at") + F.col("length")
    earlier = F.max(end).over(Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    left = runs.select(*KEY, F.greatest("at", earlier).alias("start"), end.alias("end")).where("start < end")
    return left.select(*KEY, F.explode(F.sequence("start", F.col("end") - 1)).alias("at"))


def without_repeated_runs(docs: DataFrame, shortest: int = 2, words: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without repeated runs, ``n_lines``, ``n_removed`` and ``n_runs``.

    Lines end at line feeds.  A null text counts as one empty line.  Rows that
    repeat id and text are one document and share its result; null ids come
    first.  A document whose lines all go keeps an empty text.
    """
    removed = _lines_of(repeated_runs(docs, shortest, words)).groupBy(*KEY).agg(F.sort_array(F.collect_list("at")).alias("gone"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    joined = whole.alias("d").join(removed.alias("r"), _same_document("d", "r"), "left")
    lines, gone = F.split("text", "\n"), F.coalesce("gone", F.array().cast("array<int>"))
    joined = joined.select("d.doc_id", "text", gone.alias("gone"), F.size(lines).alias("n_lines"))
    # The first and last line of each run, and the lines between one run and the next.
    first = F.filter("gone", lambda k, i: (i == 0) | (F.get("gone", i - 1) != k - 1))
    last = F.filter("gone", lambda k, i: F.coalesce(F.get("gone", i + 1) != k + 1, F.lit(True)))
    runs = joined.select("*", first.alias("first"), F.concat(F.array(F.lit(-1)), last).alias("last"))
    between = F.transform(
        F.concat("first", F.array("n_lines")), lambda k, i: F.slice(lines, F.get("last", i) + 2, k - F.get("last", i) - 1)
    )
    return runs.select(
        "doc_id",
        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")).alias("text"),
        "n_lines",
        F.size("gone").alias("n_removed"),
        F.size("first").alias("n_runs"),
    )
