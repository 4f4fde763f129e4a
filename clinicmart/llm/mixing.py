"""Mixing the sources of a corpus to target weights by dependent rounding.

Each source has a target in words, and with it the copies that each of its
documents should have on average, such as 1.4.  The whole copies are taken, and
the fractions are rounded against each other: of two documents one takes words
from the other until it has a whole copy more or none, and the other goes on
with what is left.  So the words taken end within half a document of the target,
while each document keeps its chance.  Small groups of documents
are rounded side by side, and what they leave is rounded again, in a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.session import materialize

# Documents that are rounded against each other in one group.
GROUP = 64
# Equal rows that are written out by one step.
CHUNK = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: int) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size; one row per source).

    The sources, in order of their names and null last, take ``weights`` in
    turn.  They divide ``share`` of all words by weight; a source stops at
    ``most_copies`` times its size and leaves the excess to the others.
    """
    # One row per source, so a window over all of them is small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = (F.col("source_size") * most_copies).cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap)
    # Sources reach their cap in this order while the level of words per weight rises.
    first_full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = first_full.rowsBetween(Window.unboundedPreceding, -1), first_full.rowsBetween(0, Window.unboundedFollowing)
    everything = first_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", rest / F.sum("weight").over(onwards)).withColumn("n", F.row_number().over(first_full))
    open_ = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.struct("n", "level"))
    rows = rows.withColumn("level", F.min(open_).over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def _settled(parts: Column, seed: int) -> Column:
    """Rounds the documents in ``parts`` (size, words, ...) against each other.

    Gives ``left``, the one whose words are still a fraction of its size, and
    ``full``, those that take one more copy.
    """

    def step(state: Column, new: Column) -> Column:
        old = state["left"]
        both = old["words"] + new["words"]
        to_old = F.least(old["size"] - old["words"], new["words"])
        to_new = F.least(old["words"], new["size"] - new["words"])
        # The chance that keeps both documents' expected words as they are.
        draw = F.pmod(F.xxhash64(F.lit(seed), old["name"], new["name"]), F.lit(1 << 40)) / float(1 << 40)
        old_wins = draw * (to_old + to_new) < to_new
        winner, loser = F.when(old_wins, old).otherwise(new), F.when(old_wins, new).otherwise(old)
        fills = both >= winner["size"]
        left = F.when(fills, loser.withField("words", both - winner["size"])).otherwise(winner.withField("words", both))
        return F.struct(left.alias("left"), F.when(fills, F.array_append(state["full"], winner["name"])).otherwise(state["full"]).alias("full"))

    nothing = F.slice(F.transform(parts, lambda p: p["name"]), 1, 0)
    return F.aggregate(F.slice(parts, 2, GROUP * 100), F.struct(F.get(parts, F.lit(0)).alias("left"), nothing.alias("full")), step)


def mixed(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 42
) -> DataFrame:
    """Per document: doc_id, size, source, source_size, target and ``taken``.

    ``size`` is the number of words between white space, 0 for a null text;
    ``taken`` is size times the copies the mix has of the document.  Rows with
    a null or repeated id take part like any other, documents without words
    take nothing, and an empty table gives an empty result.  The same rows and
    seed give the same mix however the rows are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # Rows that agree in all of this are the same to the mix.
    rows = materialize(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").count())
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"), F.count("size").alias("docs"))
    groups = sizes.select("source", F.ceil(F.col("docs") / GROUP).alias("groups"))
    targets = materialize(source_targets(sizes.select("source", "source_size"), weights, share, most_copies).alias("t").join(
        groups.alias("g"), F.col("t.source").eqNullSafe(F.col("g.source"))
    ).select("t.*", "g.groups"))

    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("count")
    shared = (
        rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "source_size", "target", "groups", copies.alias("copies"))
        .withColumn("whole", F.floor("copies"))
    )
    part = F.struct(
        F.col("size").cast("double").alias("size"), ((F.col("copies") - F.col("whole")) * F.col("size")).alias("words"),
        F.struct("doc_id", "size").alias("name"),
    )
    group = F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")).alias("group")
    waiting = shared.where("copies > whole and size > 0").select("source", group, part.alias("part"))
    levels, most = [], targets.agg(F.max("groups")).first()[0] or 0
    while most:
        # Large documents first, so that the one left over tends to be small.
        parts = F.reverse(F.array_sort(F.collect_list("part")))
        settled = waiting.groupBy("source", "group").agg(parts.alias("parts")).select("source", "group", _settled(F.col("parts"), seed).alias("s"))
        settled = materialize(settled.select("source", "group", "s.*"))
        levels.append(settled.select("source", F.explode("full").alias("name")))
        waiting = settled.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("left").alias("part"))
        most = 0 if most == 1 else -(-most // GROUP)
    # One document per source is left and has no partner: it goes to the nearer side.
    more = waiting.where(F.col("part.size") <= F.col("part.words") * 2).select("source", "part.name") if levels else None
    for level in levels:
        more = more.unionByName(level)
    if more is None:
        more = shared.select("source", F.struct("doc_id", "size").alias("name")).limit(0)
    same = F.col("s.source").eqNullSafe(F.col("m.source")) & F.col("s.doc_id").eqNullSafe(F.col("m.name.doc_id"))
    joined = shared.alias("s").join(more.alias("m"), same & (F.col("s.size") == F.col("m.name.size")), "left")
    copies = F.col("whole") + F.when(F.col("m.name").isNotNull(), 1).otherwise(0)
    found = joined.select("s.doc_id", "s.source", "s.size", "source_size", "target", "count", copies.alias("copies"))
    # Equal rows share their copies evenly; each step writes out a bounded number of them.
    found = found.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(CHUNK).cast("long"))))
    found = found.withColumn("n", F.explode(F.sequence("first", F.least(F.col("first") + CHUNK, F.col("count")) - 1)))
    own = F.floor((F.col("n") + 1) * F.col("copies") / F.col("count")) - F.floor(F.col("n") * F.col("copies") / F.col("count"))
    return found.select("doc_id", "source", "size", "source_size", "target", (own * F.col("size")).alias("taken"))
