"""The BI star schema: appointment fact, patient, clinic and treatment
dimensions, and the monthly funnel.

All marts read the enriched export.  Copies of a line (same appointment_id)
count once; text columns are cleaned leniently by :func:`clean_enriched`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.functions import bands, calendar
from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import distinct_lines, first_non_null
from clinicmart.operators.ranking import rank_and_bin
from clinicmart.session import materialize
from clinicmart.sources.tables import (
    CLINIC_OPTIONAL,
    CLINIC_REQUIRED,
    ENRICHED_COLUMNS,
    TREATMENT_COLUMNS,
    add_missing_columns,
    require_columns,
)

CLEAN_TYPES_COLUMNS = (
    "appointment_id", "appointment_day", "scheduled_day", "no_show", "is_first_visit",
    "revenue_usd", "satisfaction_score", "booking_lead_days",
)

FACT_COLUMNS = (
    "patient_id", "appointment_id", "gender", "scheduled_day", "appointment_day", "age",
    "scholarship", "hypertension", "diabetes", "alcoholism", "handicap", "sms_received",
    "source_line", "clinic_id", "clinic_tier", "treatment_id", "treatment_name",
    "treatment_category", "revenue_usd", "acquisition_channel", "is_first_visit",
    "satisfaction_score", "booking_lead_days", "no_show", "appt_date", "appt_year",
    "appt_month_num", "appt_month_name", "appt_quarter", "appt_yearmonth", "appt_week",
    "appt_dayofweek", "lead_time_bucket", "age_band", "monthly_rent_usd",
)

ROLLUP_ATTRIBUTES = ("first_name", "last_name", "email", "gender", "age", "clinic_id", "acquisition_channel")
ROLLUP_SOURCE_COLUMNS = (
    "patient_id", "source_line", *ROLLUP_ATTRIBUTES, "appointment_day", "no_show",
    "revenue_usd", "satisfaction_score", "treatment_category",
)
MART_SOURCE_COLUMNS = tuple(
    dict.fromkeys(
        [c for c in FACT_COLUMNS if c in ENRICHED_COLUMNS]
        + ["first_name", "last_name", "email"]
    )
)
FUNNEL_SOURCE_COLUMNS = (
    "appointment_day", "clinic_id", "clinic_tier", "acquisition_channel", "is_first_visit", "no_show", "revenue_usd",
)


_TYPED = {
    "appointment_day": lambda: C.parse_utc("appointment_day"),
    "scheduled_day": lambda: C.parse_utc("scheduled_day"),
    "no_show": lambda: C.no_show_flag("no_show"),
    "is_first_visit": lambda: C.bool_as_int("is_first_visit"),
    "revenue_usd": lambda: C.money_value("revenue_usd"),
    "satisfaction_score": lambda: C.numeric_text("satisfaction_score"),
    "booking_lead_days": lambda: C.whole_days_value("booking_lead_days"),
}


def clean_enriched(
    enriched: DataFrame, columns: Sequence[str] | None = None, deduplicated: bool = False
) -> DataFrame:
    """Distinct lines of the enriched export with the text columns typed.

    appointment_day / scheduled_day become UTC timestamps (junk is NULL);
    no_show becomes 1 for exactly 'Yes' else 0; is_first_visit 1/0 (NULL kept);
    revenue_usd a double (junk 0); satisfaction_score a double (junk NULL);
    booking_lead_days an int truncated toward zero (junk 0).  Only ``columns``
    (default: all) are kept; they are selected before copies are dropped, so
    the de-duplicating shuffle carries no unused column.  ``deduplicated``
    says the input already holds one row per line (a shared, materialised
    de-duplication), which skips that shuffle.
    """
    keep = list(enriched.columns if columns is None else dict.fromkeys(["appointment_id", *columns]))
    require_columns(enriched, ENRICHED_COLUMNS if columns is None else keep, "appointments_enriched")
    lines = enriched.select(*keep)
    if not deduplicated:
        lines = distinct_lines(lines, "appointment_id")
    return lines.withColumns({c: f() for c, f in _TYPED.items() if c in keep})


def clean_types(enriched: DataFrame) -> DataFrame:
    """The shared typed columns of every distinct enriched line."""
    return clean_enriched(enriched, CLEAN_TYPES_COLUMNS).select(*CLEAN_TYPES_COLUMNS)


def band_columns(age: Column, lead_days: Column) -> dict[str, Column]:
    return {"lead_time_bucket": bands.lead_time_bucket(lead_days), "age_band": bands.age_band(age)}


def fact_appointments(enriched: DataFrame, clinics: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per distinct appointment with typed values, calendar parts,
    lead and age bands and the clinic's monthly rent.

    Lines whose visit day does not parse are left out; identity, district and
    unknown extra columns are not carried.  Rent comes from the clinic list by
    exact clinic_id (NULL when the list has no rent column).
    """
    source = [c for c in FACT_COLUMNS if c in ENRICHED_COLUMNS]
    lines = clean_enriched(enriched, source, deduplicated).where(F.col("appointment_day").isNotNull())
    lines = lines.withColumn("age", C.clamp_low("age", 0))
    lines = lines.withColumns(calendar.date_parts(F.col("appointment_day")))
    lines = lines.withColumns(band_columns(F.col("age"), F.col("booking_lead_days")))
    if "monthly_rent_usd" in clinics.columns:
        rent = clinics.select("clinic_id", F.col("monthly_rent_usd").cast("int"))
        lines = lines.join(rent, "clinic_id", "left")
    else:
        lines = lines.withColumn("monthly_rent_usd", F.lit(None).cast("int"))
    return lines.select(*FACT_COLUMNS)


def bands_of_lines(enriched: DataFrame) -> DataFrame:
    """Cleaned age and lead days of each distinct line with their BI bands."""
    lines = clean_enriched(enriched, ["age", "booking_lead_days"]).withColumn("age", C.clamp_low("age", 0))
    return lines.select(
        "appointment_id",
        "age",
        bands.age_band(F.col("age")).alias("age_band"),
        "booking_lead_days",
        bands.lead_time_bucket(F.col("booking_lead_days")).alias("lead_time_bucket"),
    )


def date_parts_of_raw(raw: DataFrame) -> DataFrame:
    """The eight calendar columns of every distinct raw line whose visit day parses."""
    lines = distinct_lines(raw.select("appointment_id", "appointment_day"), "appointment_id")
    lines = lines.withColumn("_ts", C.parse_utc("appointment_day"))
    lines = lines.where(F.col("_ts").isNotNull())
    parts = calendar.date_parts(F.col("_ts"))
    return lines.select("appointment_id", *[v.alias(k) for k, v in parts.items()])


def patient_rollup(enriched: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per patient: first-seen attributes, counts, spend, satisfaction,
    treatment variety, recency and tenure.

    Attributes are taken per column from the lowest source_line where that
    column is set.  Recency is measured to the latest visit day of the whole
    table.  One ``groupBy`` with partial aggregation, so a patient holding a
    large share of the lines does not overload one task.
    """
    lines = clean_enriched(enriched, ROLLUP_SOURCE_COLUMNS, deduplicated)
    reference_day = lines.agg(F.max("appointment_day").alias("__reference_day"))
    attended = F.col("no_show") == 0
    per_patient = (
        lines.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            *[first_non_null(c, "source_line").alias(c) for c in ROLLUP_ATTRIBUTES],
            F.min("appointment_day").alias("__first_ts"),
            F.max("appointment_day").alias("__last_ts"),
            F.count(F.lit(1)).alias("total_appointments"),
            F.count_if(attended).alias("attended_visits"),
            C.money_total(F.col("revenue_usd")).alias("__revenue"),
            C.money_mean_positive(F.col("revenue_usd")).alias("avg_spend_per_visit"),
            F.avg("satisfaction_score").alias("__satisfaction"),
            F.count_distinct("treatment_category").alias("treatment_diversity"),
        )
    )
    out = per_patient.crossJoin(F.broadcast(reference_day))
    revenue = C.round_half_even(F.col("__revenue"), 2)
    return out.select(
        F.col("patient_id"),
        *[F.col(c) for c in ROLLUP_ATTRIBUTES],
        F.to_date("__first_ts").alias("first_visit_date"),
        F.to_date("__last_ts").alias("last_visit_date"),
        "total_appointments",
        "attended_visits",
        revenue.alias("lifetime_revenue"),
        "avg_spend_per_visit",
        C.round_half_even(F.col("__satisfaction"), 2).alias("avg_satisfaction"),
        "treatment_diversity",
        calendar.floor_days_between(F.col("__reference_day"), F.col("__last_ts")).alias("recency_days"),
        F.col("attended_visits").alias("frequency"),
        revenue.alias("monetary"),
        calendar.floor_days_between(F.col("__last_ts"), F.col("__first_ts")).alias("tenure_days"),
    )


def score_rfm(
    patients: DataFrame, key: str = "patient_id",
    recency: str = "recency_days", frequency: str = "frequency", monetary: str = "monetary",
) -> DataFrame:
    """Add r/f/m quartile scores from exact table-wide ranks, their sum and a tier.

    Each measure is ranked ascending with ties broken by ``key``; recency's
    score is reversed (5 - bin), so recent patients score high.
    """
    columns = patients.columns
    # Materialised once: range partitioning samples its input before the
    # shuffle, so an unmaterialised roll-up would be computed again per pass.
    base = materialize(patients)
    # Each measure is ranked in a narrow pass (key and measure only); the three
    # bins are then joined back on the key, so the wide rows move once.
    # The three passes are independent jobs and are submitted concurrently.
    passes = ((recency, "__r_bin"), (frequency, "f_score"), (monetary, "m_score"))

    def rank_pass(spec: tuple[str, str]) -> DataFrame:
        measure, out = spec
        return rank_and_bin(base.select(key, measure), measure, key, out).select(key, out)

    with ThreadPoolExecutor(max_workers=len(passes)) as pool:
        all_bins = list(pool.map(rank_pass, passes))
    scored = base
    for bins in all_bins:
        scored = scored.join(bins, key)
    scored = scored.withColumn("r_score", (F.lit(5) - F.col("__r_bin")).cast("int"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        *columns, "r_score", "f_score", "m_score",
        total.cast("int").alias("rfm_score"), bands.ltv_tier(total).alias("ltv_tier"),
    )


def dim_patients(enriched: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Patient roll-up plus RFM quartile scores and a value tier."""
    return score_rfm(patient_rollup(enriched, deduplicated))


def tier_order(tier: Column) -> Column:
    """Sort key: exactly 'premium' first, then exactly 'standard', then the rest."""
    return F.when(tier == "premium", 0).when(tier == "standard", 1).otherwise(9)


def dim_clinics(clinics: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Clinic list with years open (to ``as_of``, default today) and a display
    tier label; premium clinics first, then standard, then the rest."""
    require_columns(clinics, CLINIC_REQUIRED, "clinic_catalog")
    clinics = add_missing_columns(clinics, CLINIC_OPTIONAL, "clinic_catalog")
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    out = clinics.select(
        *CLINIC_REQUIRED,
        F.col("monthly_rent_usd").cast("int").alias("monthly_rent_usd"),
        F.col("capacity_chairs").cast("int").alias("capacity_chairs"),
        F.col("opened_date").cast("date").alias("opened_date"),
    )
    out = out.withColumns(
        {
            "years_open": calendar.years_between(as_of_col, F.col("opened_date")),
            "tier_label": bands.capitalise_first(F.col("tier")),
        }
    )
    return out.orderBy(tier_order(F.col("tier")), F.col("clinic_id").asc_nulls_last())


def dim_treatments(treatments: DataFrame) -> DataFrame:
    """The price list passed through with its types fixed."""
    require_columns(treatments, TREATMENT_COLUMNS, "treatment_catalog")
    return treatments.select(
        F.col("treatment_id").cast("string"),
        F.col("treatment_name").cast("string"),
        F.col("category").cast("string"),
        F.col("base_price").cast("int"),
        F.col("duration_min").cast("int"),
    )


FUNNEL_KEYS = (
    "yearmonth", "year", "month_num", "month_name", "quarter",
    "clinic_id", "clinic_tier", "acquisition_channel",
)


def funnel_measures(attended: Column, first_visit: Column, revenue: Column) -> list[Column]:
    """Aggregates shared by the funnel marts (partial aggregation friendly)."""
    return [
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(first_visit == 1).alias("new_patients"),
        F.count_if(attended).alias("attended"),
        F.count_if(~attended).alias("no_shows"),
        C.round_half_even(C.money_total(revenue), 2).alias("total_revenue"),
        C.money_mean_positive(revenue).alias("avg_revenue"),
    ]


def monthly_funnel(enriched: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Bookings, first visits, attendance, no-shows, revenue and rates per
    month, clinic, tier and channel; cells with a NULL key part are left out."""
    lines = clean_enriched(enriched, FUNNEL_SOURCE_COLUMNS, deduplicated)
    lines = lines.withColumn("month", F.trunc(F.to_date("appointment_day"), "month"))
    keys = ("month", "clinic_id", "clinic_tier", "acquisition_channel")
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    agg = lines.groupBy(*keys).agg(
        *funnel_measures(F.col("no_show") == 0, F.col("is_first_visit"), F.col("revenue_usd"))
    )
    # Months are written out once per cell, not once per line.
    month = F.col("month")
    agg = agg.withColumns(
        {
            "yearmonth": calendar.month_label(month),
            "year": F.year(month),
            "month_num": F.month(month),
            "month_name": F.date_format(month, "MMM"),
            "quarter": F.concat(F.lit("Q"), F.quarter(month).cast("string")),
            "show_up_rate_pct": C.percent(F.col("attended"), F.col("total_leads")),
            "new_patient_rate_pct": C.percent(F.col("new_patients"), F.col("total_leads")),
        }
    )
    measures = [c for c in agg.columns if c not in ("month", *FUNNEL_KEYS)]
    return agg.select(*FUNNEL_KEYS, *measures).orderBy("yearmonth", "clinic_id", "acquisition_channel")


def revenue_rank(enriched: DataFrame) -> DataFrame:
    """Every distinct appointment ranked 1..n by revenue across the whole table,
    ties split by appointment_id (exact, without a single-partition window)."""
    from clinicmart.operators.ranking import global_rank

    lines = clean_enriched(enriched, ["revenue_usd"]).select("appointment_id", "revenue_usd")
    ranked, _ = global_rank(lines, "revenue_usd", "appointment_id", rank_col="rank_asc")
    return ranked.select("appointment_id", "revenue_usd", "rank_asc")


def revenue_quartile(enriched: DataFrame) -> DataFrame:
    """Every distinct appointment scored 1-4 by the quartile of its revenue rank."""
    lines = clean_enriched(enriched, ["revenue_usd"]).select("appointment_id", "revenue_usd")
    return rank_and_bin(lines, "revenue_usd", "appointment_id", "quartile").select(
        "appointment_id", "revenue_usd", "quartile"
    )
