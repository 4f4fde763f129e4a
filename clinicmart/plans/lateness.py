"""Late lines: visits dated well before the latest visit already delivered.

A line is late when its visit day is more than the allowed lateness before
the latest visit day among lines earlier in the file.  Copies of a line are
assessed once; lines whose visit day does not parse are never late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.functions import calendar
from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import distinct_lines
from clinicmart.operators.ranking import prefix_max_before

ALLOWED_LATENESS_DAYS = 7
LATE_COLUMNS = ("source_line", "appointment_id", "appointment_day", "max_seen_day", "days_late")


def late_rule(day: Column, max_seen: Column, allowed_days: int) -> Column:
    return day.isNotNull() & max_seen.isNotNull() & (
        F.unix_micros(max_seen) - F.unix_micros(day) > F.lit(allowed_days * 86_400_000_000)
    )


def assess_lines(lines: DataFrame, earlier_max: Column | None = None, allowed_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Distinct lines with parsed visit day, the latest earlier visit day and a late flag.

    ``earlier_max`` optionally carries the latest visit day of lines before this
    set (from earlier stream batches).
    """
    typed = distinct_lines(lines, "source_line").withColumn("__day", C.parse_utc("appointment_day"))
    assessed = prefix_max_before(typed, "source_line", "__day", "max_seen_day")
    if earlier_max is not None:
        assessed = assessed.withColumn("max_seen_day", F.greatest(F.col("max_seen_day"), earlier_max))
    return assessed.withColumn("__late", late_rule(F.col("__day"), F.col("max_seen_day"), allowed_days))


def late_lines(raw: DataFrame, allowed_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """One row per late distinct line with how many whole days late it is."""
    assessed = assess_lines(raw, allowed_days=allowed_days).where("__late")
    return assessed.select(
        "source_line", "appointment_id", F.col("__day").alias("appointment_day"), "max_seen_day",
        calendar.floor_days_between(F.col("max_seen_day"), F.col("__day")).alias("days_late"),
    )
