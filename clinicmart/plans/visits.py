"""Analyses of CRM visits: prices paid, time until patients return, and the
treatments they take one after another.

Copies of a visit count once.  Visits are first reduced to one row per patient
and day, or treatment and day, so no patient or treatment with many visits
overloads a task.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.operators.asof import valid_on


def price_on_visit_day(visits: DataFrame, prices: DataFrame) -> DataFrame:
    """What patients paid against the list price on the day of their visit.

    ``prices`` (treatment_id, valid_from, price) holds until the treatment's
    next ``valid_from``.  One row per treatment and price period with a paid
    visit; visits before the first price have a null ``valid_from``.
    """
    paid = visits.select("visit_id", "treatment_id", "visit_date", "revenue_usd").distinct().where("revenue_usd > 0")
    by_day = paid.groupBy("treatment_id", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(C.exact_money(F.col("revenue_usd"))).alias("revenue_usd")
    )
    prices = prices.select("treatment_id", "valid_from", C.exact_money(F.col("price")).alias("price"))
    priced = valid_on(by_day, prices, "treatment_id", "visit_date", "valid_from", ["price"])
    totals = priced.groupBy("treatment_id", "valid_from").agg(
        F.sum("visits").alias("visits"),
        F.sum("revenue_usd").cast("double").alias("revenue_usd"),
        F.sum(F.col("price") * F.col("visits")).cast("double").alias("list_usd"),
    )
    return totals.withColumn("paid_share", F.try_divide("revenue_usd", "list_usd"))


def time_to_return(visits: DataFrame) -> DataFrame:
    """Share of patients still away after their first treatment (Kaplan-Meier).

    A patient returns on the next later visit day.  One who has not returned by
    the table's last visit day is followed up to that day and counts as at risk
    until then.  One row per first treatment and number of days after which a
    patient returned.
    """
    days = visits.groupBy("patient_id", "visit_date").agg(F.min(F.struct("visit_id", "treatment_id")).alias("visit"))
    by_day = Window.partitionBy("patient_id").orderBy("visit_date")
    firsts = (
        days.where(F.col("visit_date").isNotNull())
        .select(
            "visit_date",
            F.col("visit.treatment_id").alias("first_treatment_id"),
            F.row_number().over(by_day).alias("n"),
            F.lead("visit_date").over(by_day).alias("next"),
        )
        .where("n = 1")
    )
    end = visits.agg(F.max("visit_date").alias("end"))
    wait = F.date_diff(F.coalesce("next", "end"), F.col("visit_date")).alias("days")
    waits = (
        firsts.crossJoin(F.broadcast(end))
        .groupBy("first_treatment_id", wait)
        .agg(F.count(F.lit(1)).alias("patients"), F.count("next").alias("returned"))
    )
    # One row per treatment and number of days from here on.
    longer = Window.partitionBy("first_treatment_id").orderBy(F.desc("days"))
    shorter = Window.partitionBy("first_treatment_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = waits.withColumn("at_risk", F.sum("patients").over(longer)).where("returned > 0")
    return curve.select(
        "first_treatment_id", "days", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("share_away"),
    )


def treatment_sequences(visits: DataFrame, least_share: float = 0.003) -> DataFrame:
    """Treatments that at least ``least_share`` of all patients take one after another.

    Each treatment of a sequence is on a later day than the one before; other
    visits may lie between.  Sequences may repeat a treatment and be of any length.
    """
    days = visits.groupBy("patient_id", "visit_date").agg(F.collect_set("treatment_id").alias("treatments"))
    histories = days.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("visit_date", "treatments"))).alias("days"))
    histories = histories.select(F.col("days.treatments").alias("sequence"))
    patients = histories.agg(F.count(F.lit(1)).alias("all"))
    # A hair below the share, which is then checked exactly.
    search = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(histories)
    alone = F.forall("sequence", lambda day: F.size(day) == 1)
    return (
        found.where(alone & (F.size("sequence") > 1))
        .crossJoin(F.broadcast(patients))
        .select(F.flatten("sequence").alias("treatments"), F.col("freq").alias("patients"), (F.col("freq") / F.col("all")).alias("share"))
        .where(F.col("share") >= least_share)
    )
