"""The appointment fact stored by month, and its refresh from deliveries.

A delivery rewrites only the months it has new appointments for.  The months
each delivery wrote are kept in a small table beside the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.plans import marts
from clinicmart.session import materialize, release
from clinicmart.sources.partitions import finish_replacements, read_partitions, replace_partitions

# The tables in a fact's folder and the column each is stored by.
STORED_BY = {"fact": "appt_yearmonth", "deliveries": "delivery"}


def stored_fact(spark: SparkSession, folder: str) -> DataFrame | None:
    """The fact in ``folder``, or None before its first delivery."""
    fact = read_partitions(spark, f"{folder}/fact", STORED_BY["fact"])
    return None if fact is None else fact.select(*marts.FACT_COLUMNS)


def refresh_months(spark: SparkSession, enriched: DataFrame, clinics: DataFrame, folder: str, delivery: int) -> list[str]:
    """Bring the fact in ``folder`` up to date with one delivery of enriched lines.

    Returns the months it wrote: those for which the delivery has an
    appointment that the fact lacks.  Repeating a delivery writes nothing, and
    a run that failed is finished by the next one.
    """
    finish_replacements(spark, folder, STORED_BY)
    stored = stored_fact(spark, folder)
    new = marts.fact_appointments(enriched, clinics)
    if stored is not None:
        new = new.join(stored.select("appointment_id"), "appointment_id", "left_anti").select(*marts.FACT_COLUMNS)
    new = materialize(new)
    written = new.select("appt_yearmonth").distinct()
    months = sorted(r.appt_yearmonth for r in written.collect())
    if months:
        # Only new rows are gathered by month; stored ones are read by month already.
        whole = new.hint("rebalance", STORED_BY["fact"])
        if stored is not None:
            whole = whole.unionByName(stored.where(F.col("appt_yearmonth").isin(months)))
        log = written.select(F.col("appt_yearmonth").alias("month"), F.lit(int(delivery)).alias("delivery"))
        replace_partitions(spark, folder, {"fact": whole, "deliveries": log}, STORED_BY)
    release(new)
    return months


def month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored month: appointments, attended ones, revenue and the deliveries that wrote it."""
    totals = stored_fact(spark, folder).groupBy("appt_yearmonth").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("no_show") == 0).alias("attended"),
        C.money_total(F.col("revenue_usd")).alias("revenue_usd"),
    )
    log = read_partitions(spark, f"{folder}/deliveries", STORED_BY["deliveries"])
    log = log.groupBy(F.col("month").alias("appt_yearmonth")).agg(
        F.sort_array(F.collect_set(F.col("delivery").cast("int"))).alias("deliveries")
    )
    return totals.join(log, "appt_yearmonth", "left")
