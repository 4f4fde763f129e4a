"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.session import materialize, release


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours (only its larger, or only its smaller ones) to the smallest of them all."""
    arcs = links.select("a", "b")
    if larger_only:
        arcs = arcs.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = arcs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = arcs.where("b > a") if larger_only else arcs
    moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger_only:
        moved = moved.unionAll(smallest.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links with columns ``a`` and ``b``: each linked node as ``node`` with
    the smallest node it reaches as ``root``; the roots themselves are left out.

    Alternates two steps that hang neighbours on the smallest node near them,
    until the graph is a set of stars.  Each step groups with partial
    aggregates and joins, so no node's links meet in one task for good.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.select(a, b).where("a > b").distinct())
    before = None
    while True:
        now = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) % 1000003"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        following = materialize(_toward_smallest(_toward_smallest(links, True), False))
        release(links)
        links, before = following, now
