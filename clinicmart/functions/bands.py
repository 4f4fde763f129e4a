"""Fixed BI bands and tier ladders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking lead-time bands, right-closed edges (en dash in labels).
LEAD_TIME_EDGES = (-1, 0, 7, 30, 9999)
LEAD_TIME_LABELS = ("Same day", "1–7 days", "8–30 days", "30+ days")
# Age bands for the fact, right-closed edges (en dash in labels).
AGE_BAND_EDGES = (17, 29, 44, 59, 120)
AGE_BAND_LABELS = ("18–29", "30–44", "45–59", "60+")
# Value tiers by RFM score: minimum score for each tier, best first.
LTV_TIERS = (("Champion", 10), ("Loyalist", 7), ("At-Risk", 5))
LTV_FLOOR_TIER = "Lost"


def right_closed_bins(c: Column, edges: Sequence[float], labels: Sequence[str], otherwise=None) -> Column:
    """Label ``c`` by the bin (edges[i], edges[i+1]] it falls in; else ``otherwise``."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise).cast("string"))


def lead_time_bucket(days: Column) -> Column:
    return right_closed_bins(days, LEAD_TIME_EDGES, LEAD_TIME_LABELS)


def age_band(age: Column) -> Column:
    return right_closed_bins(age, AGE_BAND_EDGES, AGE_BAND_LABELS)


def age_group(age: Column) -> Column:
    """Open-ended age ladder used for treatment weights (minors join the youngest)."""
    return (
        F.when(age < 30, F.lit("18-29"))
        .when(age < 45, F.lit("30-44"))
        .when(age < 60, F.lit("45-59"))
        .when(age.isNotNull(), F.lit("60+"))
    )


def ltv_tier(score: Column) -> Column:
    expr = None
    for name, low in LTV_TIERS:
        expr = F.when(score >= low, F.lit(name)) if expr is None else expr.when(score >= low, F.lit(name))
    return expr.when(score.isNotNull(), F.lit(LTV_FLOOR_TIER))


def capitalise_first(c: Column) -> Column:
    """First character upper case, the rest lower case ('ultra PREMIUM' -> 'Ultra premium')."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))
