"""As-of join: for each row what was valid on its day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_on(df: DataFrame, history: DataFrame, key: str, day: str, since: str, values: Sequence[str]) -> DataFrame:
    """``df`` with ``since`` and ``values`` of the row of ``history`` that was valid on ``day``.

    That is the row with the same ``key`` and the latest ``since`` on or before
    ``day``; they are null where there is none.  Of history rows that agree in
    key and ``since``, the one with the largest values counts.

    The search runs over distinct (key, day) pairs and their result is joined
    back on both, so a key that holds most rows is spread by its days.
    """
    version = F.struct(F.col(since).alias("since"), *[F.col(v) for v in values])
    changes = history.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    changes = changes.select(F.col(key).alias("__key"), F.col(since).alias("__day"), version.alias("__version"))
    asked = df.select(F.col(key).alias("__key"), F.col(day).alias("__day")).distinct()
    nothing = F.lit(None).cast(changes.schema["__version"].dataType)
    until_day = Window.partitionBy("__key").orderBy("__day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        asked.withColumn("__asked", F.lit(True))
        .unionByName(changes.withColumn("__asked", F.lit(False)), allowMissingColumns=True)
        .withColumn("__valid", F.max(F.coalesce("__version", nothing)).over(until_day))
        .where(F.col("__asked") & F.col("__key").isNotNull() & F.col("__day").isNotNull())
        .select("__key", "__day", "__valid")
    )
    matched = df.join(found, (F.col(key) == F.col("__key")) & (F.col(day) == F.col("__day")), "left")
    return matched.select(
        *[F.col(f"`{c}`") for c in df.columns], F.col("__valid.since").alias(since), *[F.col(f"__valid.{v}").alias(v) for v in values]
    )
