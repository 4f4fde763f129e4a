"""Line-level operators over the export: copies, file order, first rows.

The export may deliver a line twice and one account (the front-desk walk-in
account) can hold a large share of all lines.  These operators avoid putting
one key's lines into one task: per-key results are computed with partially
aggregated ``groupBy`` and joined back on a key that includes a unique line
column, so a hot patient's lines still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(df: DataFrame, key: str | Sequence[str] = "appointment_id") -> DataFrame:
    """One row per line.

    The export delivers a repeated line as an exact copy (same key, same
    values), so dropping repeated whole rows of the selected columns leaves one
    row per key.  This runs as a hash aggregate on the row itself, with
    map-side combining, instead of a sort-based ``first()`` per column.
    Callers select the columns they need first.  On a stream, the key is kept
    in Spark's streaming de-duplication state instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not selected: {missing}")
    return df.dropDuplicates(keys) if df.isStreaming else df.distinct()


def flag_first_in_order(
    df: DataFrame, group: str, order: str, flag: str = "is_first_visit"
) -> DataFrame:
    """Add ``flag``: true on the rows holding their group's smallest ``order``.

    NULL group values form one group of their own.  Copies of the first row
    (same ``order``) are all flagged.  The per-group minimum is a partial
    aggregate; the join back is on (group, order), which spreads hot groups.
    """
    firsts = (
        df.groupBy(group)
        .agg(F.min(order).alias("__first_order"))
        .select(F.col(group).alias("__first_group"), "__first_order", F.lit(True).alias(flag))
    )
    cond = F.col(group).eqNullSafe(F.col("__first_group")) & (F.col(order) == F.col("__first_order"))
    joined = df.join(firsts, cond, "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def first_non_null(value: str, order: str) -> F.Column:
    """Aggregate: ``value`` on the group's smallest ``order`` where it is not NULL."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order)))
