"""Lenient type cleaning of exported text columns.

The booking export writes timestamps, money, scores and day counts as text,
with junk mixed in.  These expressions turn them into typed values without
ever raising (Spark runs in ANSI mode), so one bad line cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export timestamps: ISO 8601, second precision, UTC designator.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# A decimal number with optional sign, fraction and exponent (after trimming).
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Scale used when money is summed exactly.
MONEY_SUM_TYPE = "decimal(38,9)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: str | Column) -> Column:
    """Timestamp from ``yyyy-MM-ddTHH:mm:ssZ`` text; other text is NULL.

    A column that already holds timestamps or dates, as typed exports do, keeps its values.
    Interpreted in the session time zone, which the jobs pin to UTC.
    """
    c = col_of(c)
    text = c.cast("string")
    typed = F.when(F.typeof(c).rlike("^(timestamp|date)"), c.try_cast("timestamp"))
    return typed.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


def utc_text(c: str | Column) -> Column:
    """The text that the export writes for a timestamp; text stays as it is."""
    c = col_of(c)
    written = F.date_format(c.try_cast("timestamp"), ISO_UTC_FORMAT)
    return F.when(F.typeof(c).rlike("^(timestamp|date)"), written).otherwise(c.cast("string"))


def numeric_text(c: str | Column) -> Column:
    """Double value of a decimal text, NULL for junk, empty or NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def money_value(c: str | Column) -> Column:
    """Revenue text as a double; junk and empty count as 0."""
    return F.coalesce(numeric_text(c), F.lit(0.0))


def whole_days_value(c: str | Column) -> Column:
    """Day-count text truncated toward zero ('3.7' is 3); junk and empty are 0."""
    return F.coalesce(numeric_text(c).try_cast("int"), F.lit(0))


def no_show_flag(c: str | Column) -> Column:
    """1 when the text is exactly 'Yes', else 0 (case, spaces and NULL give 0)."""
    return F.when(col_of(c) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0))


def attended(c: str | Column) -> Column:
    """Attended in the marts' sense: no-show text not exactly 'Yes'."""
    return F.coalesce(col_of(c) != F.lit("Yes"), F.lit(True))


def bool_as_int(c: str | Column) -> Column:
    """1/0 for true/false; NULL kept."""
    return col_of(c).cast("int")


def clamp_low(c: str | Column, low: int) -> Column:
    """Raise values below ``low`` to ``low``; NULL stays NULL."""
    c = col_of(c)
    return F.when(c < low, F.lit(low)).otherwise(c)


def clamp(c: Column, low: float, high: float) -> Column:
    """Clip into [low, high]; NULL stays NULL (unlike ``greatest``)."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even on the scaled double: 0.545 -> 0.55, 0.575 -> 0.57."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """part / whole x 100 rounded half to even; NULL when whole is 0 or NULL."""
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)


def exact_money(c: Column) -> Column:
    """Money as a wide decimal, so that sums are exact to the cent; amounts beyond its range are NULL."""
    return c.try_cast(MONEY_SUM_TYPE)


def money_total(c: Column) -> Column:
    """Exact sum of money values, returned as a double (0 over no rows)."""
    return F.coalesce(F.sum(exact_money(c)), F.lit(0).cast(MONEY_SUM_TYPE)).cast("double")


def money_mean_positive(c: Column, digits: int = 2) -> Column:
    """Mean of the values above 0, rounded; NULL when there is none."""
    pos = F.when(c > 0, exact_money(c))
    return round_half_even(F.try_divide(F.sum(pos).cast("double"), F.count(pos).cast("double")), digits)
