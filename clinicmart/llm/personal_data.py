"""Personal identifiers in texts, by patterns and by the words before them.

Plain patterns find well-formed addresses and numbers.  These seed a graph of
lexical patterns (the two words before an identifier) and instances (what
stands there).  A lexical pattern is worth the mean worth of its instances, an
instance the mean worth of its patterns, in a few rounds.  Each round admits
the patterns that stand before enough good instances, seeds or learned ones, so
what one pattern finds leads to others.  What patterns of enough worth find
joins the seeds, and the rounds start again until no further pattern is worth
enough.  These patterns mark identifiers that no plain pattern knows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.session import materialize, release

# Possessive repeats match what plain ones would and never try a run twice.  A
# match begins a run of its first characters or follows the match before it.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit or an at sign, and the numbers that follow it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[0-9(][0-9().+-]*+(?!\S))*+"
CONTEXT_WORDS = 2
# Finds that are appended one by one before they are put away together.
SLICE = 64

ROUNDS = 3
# Different good instances that a lexical pattern needs, and the worth that makes
# an instance or a pattern good.
SUPPORT, CONFIDENCE = 3, 0.6


def _scanned(items: Column, none: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` makes of all items in turn; it gets what is done, of which it may read the last, and appends one.

    Appending copies an array, so only short ones grow, and time doesn't grow
    with the square of the items.
    """

    def added(done: Column, part: Column) -> Column:
        last = F.slice(F.coalesce(F.get(done, F.size(done) - 1), none), -1, 1)
        both = F.aggregate(part, last, step)
        return F.concat(done, F.array(F.slice(both, F.size(last) + 1, F.size(part))))

    def scanned(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(SLICE))
        slices = F.transform(starts, lambda k: F.slice(every, k, SLICE))
        return F.flatten(F.aggregate(slices, F.slice(F.array(none), 1, 0), added))

    # As the variable of a function, the items are computed once and not for each slice.
    return F.get(F.transform(F.array(items), scanned), 0)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches with the text before each: ``before``, ``found``, ``start``, ``end``."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("before"), b.alias("found")))

    def placed(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1).end, F.lit(0)) + F.length(pair.before)
        end = start + F.length(pair.found)
        here = F.struct(pair.before.alias("before"), pair.found.alias("found"), start.alias("start"), end.alias("end"))
        return F.concat(done, F.array(here))

    none = F.array().cast("array<struct<before:string,found:string,start:int,end:int>>")
    return _scanned(pairs, none, placed)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and summed digit by digit, makes a multiple of ten."""

    def added(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    length = F.length(_digits(found))
    if kind == "phone":
        return length.between(8, 15)
    return F.when(length.between(16, 19), _luhn(_digits(found))).otherwise(False)


def _is_valid(kind: str):
    return lambda m: _valid(kind, m.found)


def base_spans(text: str) -> dict[str, Column]:
    """Per kind the valid matches in the column ``text``: ``kind`` (its number), ``start`` and ``end``."""
    out = {}
    for k, (kind, pattern) in enumerate(KINDS.items()):
        valid = F.filter(_matches(F.col(text), pattern), _is_valid(kind))
        out[kind] = F.transform(valid, _span(k))
    return out


def _span(k: int):
    return lambda m: F.struct(F.lit(k).alias("kind"), m.start.alias("start"), m.end.alias("end"))


def _context(before: Column) -> Column:
    """The last words of what stands before, in lower case."""
    # Read backwards, so that a long text isn't searched from its start.
    last = F.regexp_extract(F.reverse(before), rf"^\s*+(\S++(?:\s++\S++){{0,{CONTEXT_WORDS - 1}}})", 1)
    return F.lower(F.regexp_replace(F.reverse(last), r"\s+", " "))


def _candidates(text: Column) -> Column:
    """Words that may be identifiers: ``pattern``, ``instance``, ``start`` and ``end``.

    The pattern leaves out other candidates, so all entries of a list have the
    words before the list.
    """

    def described(done: Column, m: Column) -> Column:
        bare = F.regexp_replace(m.found, r"[.,;:!?]+$", "")
        before = F.concat_ws(" ", F.get(done, F.size(done) - 1).pattern, m.before)
        here = F.struct(
            _context(before).alias("pattern"),
            F.lower(bare).alias("instance"),
            m.start.alias("start"),
            (m.start + F.length(bare)).alias("end"),
        )
        return F.concat(done, F.array(here))

    none = F.array().cast("array<struct<pattern:string,instance:string,start:int,end:int>>")
    return _scanned(_matches(text, CANDIDATE), none, described)


def _weighed(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``worth`` of the patterns admitted after a few rounds from the seeds."""
    instances = seeds
    for _ in range(ROUNDS):
        patterns = (
            graph.join(instances, "instance")
            .groupBy("pattern", "kind")
            .agg((F.sum("worth") / F.max("n")).alias("worth"), F.count_if(F.col("worth") >= CONFIDENCE).alias("good"))
            .where(F.col("good") >= SUPPORT)
            .drop("good")
        )
        reached = graph.join(patterns, "pattern").groupBy("instance", "kind").agg(F.avg("worth").alias("worth"))
        instances = seeds.unionByName(reached.join(seeds, "instance", "left_anti").select("instance", "kind", "worth"))
    return patterns


def learned_patterns(candidates: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``worth`` of lexical patterns that are worth enough.

    ``candidates`` has ``pattern``, ``instance`` and ``known``, the kind of a
    seed or null.  Each pair of pattern and instance counts once.
    """
    links = materialize(candidates.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("known").alias("known")))
    seeds = links.where("known is not null").groupBy("instance").agg(F.max("known").alias("kind")).withColumn("worth", F.lit(1.0))
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"))
    # Patterns with fewer instances can never be admitted.
    graph = materialize(links.join(sizes.where(F.col("n") >= SUPPORT), "pattern").select("pattern", "instance", "n"))
    known = 0
    while True:
        good = materialize(_weighed(graph, seeds).where(F.col("worth") >= CONFIDENCE))
        if (n := good.count()) <= known:
            break
        known = n
        found = graph.join(good, "pattern").groupBy("instance").agg(F.max_by("kind", "worth").alias("kind"))
        seeds = materialize(seeds.unionByName(found.join(seeds, "instance", "left_anti").withColumn("worth", F.lit(1.0))))
    release(links)
    release(graph)
    return good


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``base`` and ``learned``: spans of ``kind`` (its place
    in ``KINDS``), ``start`` and ``end`` in characters, in order.

    A null text counts as empty.  Null and repeated ids are kept apart by row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.when(F.col("text").rlike("[0-9@]"), F.concat(*base_spans("text").values()))
    candidate = F.when(F.col("text").rlike("[0-9@]"), _candidates(F.col("text")))
    found = materialize(
        texts.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), candidate.alias("candidates"))
    )
    spans = F.coalesce("base", F.array().cast(found.schema["base"].dataType))
    each = found.where(F.size("candidates") > 0).select("row", spans.alias("base"), F.explode("candidates").alias("c"))
    over = F.filter("base", lambda s: (s.start < F.col("c.end")) & (s.end > F.col("c.start")))
    each = each.select("row", "c.*", F.get(over, F.lit(0)).kind.alias("known"))
    patterns = learned_patterns(each)
    learned = (
        each.where("known is null")
        .join(patterns, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.max_by("kind", "worth").alias("kind"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    )
    none = F.array().cast(found.schema["base"].dataType)
    return found.join(learned, "row", "left").select("doc_id", spans.alias("base"), F.coalesce("learned", none).alias("learned"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` by kind and start, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    text = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(name, s.kind), s.start, s.end))
    return F.array_join(text, ",")


def counts_by_kind(spans: str) -> list[Column]:
    kinds = enumerate(KINDS)
    return [F.size(F.filter(spans, _is_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in kinds]


def _is_kind(k: int):
    return lambda s: s.kind == k
