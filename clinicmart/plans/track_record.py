"""What was known of a patient when a booking was made.

Visits are added up per patient and day, with running totals from day to day;
a booking then takes the totals as of the day before it was made.  A patient
with very many lines has no more rows here than days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.operators.asof import valid_on


def _visits(export: DataFrame) -> DataFrame:
    """Patient, day and whether it was missed, one row per appointment with a valid day."""
    lines = export.select("appointment_id", "patient_id", "appointment_day", "no_show").distinct()
    day = F.to_date(C.parse_utc("appointment_day"))
    return lines.select("appointment_id", "patient_id", day.alias("day"), C.no_show_flag("no_show").alias("missed"))


def booking_track_record(bookings: DataFrame, earlier: Sequence[DataFrame]) -> DataFrame:
    """Per appointment of ``bookings``: its patient's visits before the day it was booked.

    Visits come from ``bookings`` and all ``earlier`` exports; the booking itself
    doesn't count.  All is null where the patient is unknown or the booking day
    doesn't parse.
    """
    own = _visits(bookings)
    visits = own
    for export in earlier:
        visits = visits.unionByName(_visits(export))
    days = visits.where("patient_id is not null and day is not null").groupBy("patient_id", "day")
    days = days.agg(F.count(F.lit(1)).alias("visits"), F.sum("missed").alias("missed"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    history = days.select(
        "patient_id", F.col("day").alias("last_day"),
        F.sum("visits").over(so_far).alias("all_visits"), F.sum("missed").over(so_far).alias("all_missed"),
        F.col("visits").alias("last_visits"), F.col("missed").alias("last_missed"),
        F.lag("day").over(by_day).alias("day_before"), F.lag("missed").over(by_day).alias("missed_before"),
    )
    booked = bookings.select("appointment_id", F.to_date(C.parse_utc("scheduled_day")).alias("booked")).distinct()
    asked = own.join(booked, "appointment_id").withColumn("until", F.date_sub("booked", 1))
    values = ["all_visits", "all_missed", "last_visits", "last_missed", "day_before", "missed_before"]
    found = valid_on(asked, history, "patient_id", "until", "last_day", values)

    # Some bookings are dated after their own visit, which is then taken out again.
    itself = F.coalesce((F.col("day") <= F.col("until")).cast("int"), F.lit(0))
    on_last = itself * F.coalesce((F.col("day") == F.col("last_day")).cast("int"), F.lit(0))
    alone = (on_last == 1) & (F.col("last_visits") == 1)
    last = F.when(alone, F.col("day_before")).otherwise(F.col("last_day"))
    missed = F.when(alone, F.col("missed_before")).otherwise(F.col("last_missed") - on_last * F.col("missed"))
    known = F.col("patient_id").isNotNull() & F.col("booked").isNotNull()
    return found.select(
        "appointment_id",
        F.when(known, F.coalesce("all_visits", F.lit(0)) - itself).cast("long").alias("known_visits"),
        F.when(known, F.coalesce("all_missed", F.lit(0)) - itself * F.col("missed")).cast("long").alias("known_no_shows"),
        F.when(known, last).alias("last_visit_date"),
        F.when(known, F.date_diff("booked", last)).alias("days_since_last"),
        F.when(known & last.isNotNull(), missed > 0).alias("last_missed"),
    )
