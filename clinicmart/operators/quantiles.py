"""Exact interpolated quantiles per group without gathering a group's values.

Values are first reduced to (group, value, count) with a partially aggregated
``groupBy`` (ties collapse, so hot values cost nothing), then range-partitioned
on (group, value) so every task holds a slice of the global order.  Each
partition's total gives its offset; a running sum inside each partition gives
every distinct value its span [before, before + count) of order positions.
The requested positions (a handful per group) are then matched to spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.session import materialize

_PID = "__q_pid"


def exact_quantiles(
    long: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per ``group``: quantiles of non-null ``value`` with linear interpolation
    between order statistics at position (count - 1) x p; {1, 2, 3, 10} gives
    1.75, 2.5, 4.75 at 0.25, 0.5, 0.75.  Returns group and one column per name."""
    spark = long.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    parts = materialize(
        counts.repartitionByRange(n_parts, group, value).withColumn(_PID, F.spark_partition_id())
    )
    totals = parts.groupBy(_PID).agg(F.sum("__c").alias("__w"))
    offsets = totals.select(
        _PID, F.coalesce(F.sum("__w").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    local_before = F.coalesce(
        F.sum("__c").over(Window.partitionBy(_PID).orderBy(group, value).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    spans = parts.withColumn("__local", local_before).join(F.broadcast(offsets), _PID)
    spans = spans.withColumn("__before", F.col("__off") + F.col("__local"))
    # One row per group: where it starts in the global order and how many values it has.
    starts = spans.groupBy(group).agg(F.min("__before").alias("__start"), F.sum("__c").alias("__n"))
    targets = []
    for p, name in zip(probs, names):
        pos = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos).cast("bigint")
        targets.append(
            starts.select(
                group, F.lit(name).alias("__name"), (F.col("__start") + lo).alias("__lo"),
                (F.col("__start") + F.least(lo + 1, F.col("__n") - 1)).alias("__hi"),
                (pos - lo.cast("double")).alias("__frac"),
            )
        )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    # A few target rows per group: bounded by groups x quantiles, broadcast.
    wanted = F.broadcast(wanted.withColumnRenamed(group, "__g"))
    before, end = F.col("__before"), F.col("__before") + F.col("__c")
    has_lo = (before <= F.col("__lo")) & (F.col("__lo") < end)
    has_hi = (before <= F.col("__hi")) & (F.col("__hi") < end)
    matched = spans.join(wanted, (F.col(group) == F.col("__g")) & (has_lo | has_hi))
    v = F.col(value).cast("double")
    picked = matched.groupBy(group, "__name").agg(
        F.max(F.when(has_lo, v)).alias("__vlo"),
        F.max(F.when(has_hi, v)).alias("__vhi"),
        F.first("__frac").alias("__frac"),
    )
    interp = F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * F.col("__frac")
    return picked.groupBy(group).pivot("__name", list(names)).agg(F.first(interp))
