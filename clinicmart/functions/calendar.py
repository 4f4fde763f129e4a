"""Calendar parts of timestamps (interpreted in the UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` text of the timestamp's month."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """Months since year 0, so differences count calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_index_label(idx: Column) -> Column:
    """Inverse of :func:`month_index` as ``yyyy-MM`` text."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"))


def date_parts(ts: Column, prefix: str = "appt_") -> dict[str, Column]:
    """The eight BI calendar columns: date, year, month, month name, quarter,
    year-month, ISO week (beside the calendar year) and weekday name."""
    return {
        f"{prefix}date": F.to_date(ts),
        f"{prefix}year": F.year(ts),
        f"{prefix}month_num": F.month(ts),
        f"{prefix}month_name": F.date_format(ts, "MMM"),
        f"{prefix}quarter": F.concat(F.lit("Q"), F.quarter(ts).cast("string")),
        f"{prefix}yearmonth": month_label(ts),
        f"{prefix}week": F.weekofyear(ts),
        f"{prefix}dayofweek": F.date_format(ts, "EEEE"),
    }


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Floor of the elapsed time in days (fractional days round down)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def years_between(as_of: Column, d: Column, digits: int = 1) -> Column:
    """(as_of - d) in days / 365, rounded half to even."""
    from clinicmart.functions.cleaning import round_half_even

    return round_half_even(F.datediff(as_of, d) / F.lit(365.0), digits)
