"""Exact table-wide ranks and quantile scores without a single-partition window.

A ``row_number()`` over the whole table runs in one task.  Instead the rows are
range-partitioned on (value, tie-breaker), sorted inside each partition and
numbered there; the table is materialised so that every later step sees the
same partitions; the row count of each partition (one small row per
partition) gives its offset, and rank = offset + local position.  Including
the tie-breaker in the range key spreads heavy ties (for example most
revenues being 0) over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.session import materialize

_PID = "__rank_pid"
_LOCAL = "__rank_local"
_OFFSET = "__rank_offset"


def global_rank(
    df: DataFrame,
    value: str,
    tie_breaker: str,
    rank_col: str = "rank_asc",
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rank all rows 1..n by ``value`` ascending, ties by ``tie_breaker`` ascending.

    NULL values sort first.  Returns (ranked rows, one-row frame with ``n``).
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (
        df.repartitionByRange(num_partitions, F.col(value).asc_nulls_first(), F.col(tie_breaker).asc_nulls_first())
        .sortWithinPartitions(F.col(value).asc_nulls_first(), F.col(tie_breaker).asc_nulls_first())
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id holds the partition id in its upper bits
        # and the row's position within the partition in its lower 33 bits.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
    )
    parts = materialize(parts)
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = parts.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET),
    )
    ranked = (
        parts.join(F.broadcast(offsets), _PID)
        .withColumn(rank_col, F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL) + F.lit(1))
        .drop(_PID, _LOCAL, _OFFSET)
    )
    total = counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))
    return ranked, total


def quartile_of_rank(rank: F.Column, n: F.Column, quarters: int = 4, single: int = 3) -> F.Column:
    """Quantile bin with edges interpolated over ranks 1..n.

    bin = max(1, floor((q(rank - 1) + n - 2) / (n - 1))); n = 6 gives 1,1,2,3,4,4.
    A table of one row gets ``single``.  Not an equal-count ``ntile``.
    """
    num = F.lit(quarters) * (rank - 1) + n - 2
    den = n - 1
    # Exact integer floor division: num - (num mod den) is a multiple of den.
    binned = F.greatest(F.lit(1), ((num - F.pmod(num, den)) / den).cast("bigint")).cast("int")
    return F.when(n == 1, F.lit(single)).when(n > 1, binned)


def rank_and_bin(
    df: DataFrame, value: str, tie_breaker: str, out: str, quarters: int = 4, single: int = 3
) -> DataFrame:
    """Add column ``out``: the quantile bin of each row's table-wide rank by ``value``.

    A row without a value has no rank and no bin, and does not count for the others.
    """
    ranked, total = global_rank(df.where(F.col(value).isNotNull()), value, tie_breaker, rank_col="__rank")
    binned = (
        ranked.crossJoin(F.broadcast(total))
        .withColumn(out, quartile_of_rank(F.col("__rank"), F.col("n"), quarters, single))
        .drop("__rank", "n")
    )
    return binned.unionByName(df.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("int")))


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order``.

    ``order`` must be unique.  Rows are range-partitioned on ``order`` and
    materialised; each partition's maximum (one small row per partition)
    gives the maximum of all earlier partitions, and a running maximum inside
    each partition finishes the job, so no task sees more than its slice.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = materialize(df.repartitionByRange(num_partitions, F.col(order)).withColumn(_PID, F.spark_partition_id()))
    part_max = parts.groupBy(_PID).agg(F.max(value).alias("__pmax"))
    earlier = part_max.select(
        _PID, F.max("__pmax").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier")
    )
    running = F.max(value).over(Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        parts.withColumn("__running", running)
        .join(F.broadcast(earlier), _PID)
        .withColumn(out, F.greatest(F.col("__earlier"), F.col("__running")))
        .drop(_PID, "__earlier", "__running")
    )


def ordered_keys(
    df: DataFrame, entity: str, order: str, prefix: str, width: int, key_col: str = "key", first_col: str = "first_order"
) -> DataFrame:
    """Gap-free readable keys (prefix + zero-padded number) for each ``entity``,
    numbered by its smallest ``order`` (ties by the entity itself).

    Numbers wider than ``width`` keep all their digits.  One row per non-NULL
    entity: a partially aggregated ``groupBy`` then an exact global rank.
    """
    firsts = df.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.min(order).alias(first_col))
    ranked, _ = global_rank(firsts, first_col, entity, rank_col="__n")
    key = F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("__n")))
    return ranked.select(entity, key.alias(key_col), first_col)
