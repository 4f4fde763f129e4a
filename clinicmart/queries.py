"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  These are the entry
points a scheduler or notebook calls; the logic lives in ``clinicmart.plans``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from clinicmart.plans import analytics, enrichment, marts, patient_spans, pseudonyms, quality, reports, track_record, visits
from clinicmart.operators.lines import distinct_lines
from clinicmart.session import materialize, run_folder, utc_session
from clinicmart.sources.tables import read_table

# Clinic ages are measured to the run date (the session's current date, UTC).
DEFAULT_AS_OF = None


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(utc_session(spark), data_dir, "appointments_enriched")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(utc_session(spark), data_dir, "appointments_raw")


def _clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(utc_session(spark), data_dir, "clinic_catalog")


def clean_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clean_types(_enriched(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.date_parts_of_raw(_raw(spark, data_dir))


def bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.bands_of_lines(_enriched(spark, data_dir))


def fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_appointments(_enriched(spark, data_dir), _clinics(spark, data_dir))


def patient_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.patient_rollup(_enriched(spark, data_dir))


def dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_patients(_enriched(spark, data_dir))


def dim_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_clinics(_clinics(spark, data_dir), as_of=DEFAULT_AS_OF)


def dim_clinics_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    slim = _clinics(spark, data_dir).select("clinic_id", "clinic_name", "city", "state", "tier")
    return marts.dim_clinics(slim, as_of=DEFAULT_AS_OF)


def dim_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_treatments(read_table(utc_session(spark), data_dir, "treatment_catalog"))


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_funnel(_enriched(spark, data_dir))


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.revenue_rank(_enriched(spark, data_dir))


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.revenue_quartile(_enriched(spark, data_dir))


# --- enrichment ---------------------------------------------------------------


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.patient_buckets(_raw(spark, data_dir))


def clinic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.clinic_assignment(_raw(spark, data_dir))


def first_visit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.first_visit_flag(_raw(spark, data_dir))


def booking_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.booking_lead_days(_raw(spark, data_dir))


def treatment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.treatment_assignment(_raw(spark, data_dir))


def channel_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.channel_assignment(_raw(spark, data_dir))


def revenue_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.revenue_pricing(_raw(spark, data_dir))


def satisfaction_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.satisfaction_draw(_raw(spark, data_dir))


def synthetic_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.synthetic_identity(_raw(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.surrogate_keys(_raw(spark, data_dir))


# --- jobs and reports -----------------------------------------------------------


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_numeric(_raw(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_text(_raw(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_describe(_raw(spark, data_dir))


INPUT_TABLES = (
    "appointments_raw", "appointments_enriched", "clinic_catalog", "treatment_catalog",
    "patient_roster", "visit_history", "marketing_funnel",
)


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_manifest({t: read_table(utc_session(spark), data_dir, t) for t in INPUT_TABLES})


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    # The three marts share one materialised de-duplication of the lines.
    enriched = _enriched(spark, data_dir)
    lines = materialize(distinct_lines(enriched.select(*marts.MART_SOURCE_COLUMNS), "appointment_id"))
    fact = marts.fact_appointments(lines, _clinics(spark, data_dir), deduplicated=True)
    return reports.mart_kpis(
        fact, marts.dim_patients(lines, deduplicated=True), marts.monthly_funnel(lines, deduplicated=True)
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_distribution(dim_patients(spark, data_dir))


def tier_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_by_clinic(dim_patients(spark, data_dir))


def revenue_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_clinic(_enriched(spark, data_dir))


def attended_revenue_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attended_revenue_by_clinic(_enriched(spark, data_dir))


def enrichment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrichment_kpis(_enriched(spark, data_dir))


def treatment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_mix(_enriched(spark, data_dir), "treatment_category")


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_mix(_enriched(spark, data_dir), "acquisition_channel")


def no_show_by_lead_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.no_show_by_lead_and_age(fact_appointments(spark, data_dir))


def district_no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_no_show_rates(_raw(spark, data_dir))


def revenue_to_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_to_rent(_enriched(spark, data_dir), _clinics(spark, data_dir))


def month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_grid(_enriched(spark, data_dir), _clinics(spark, data_dir))


def funnel_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_full_grid(_enriched(spark, data_dir), _clinics(spark, data_dir))


def _crm(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(utc_session(spark), data_dir, name)


def visit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visit_kpis(_crm(spark, data_dir, "visit_history"), _crm(spark, data_dir, "patient_roster"))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_conversion(_crm(spark, data_dir, "marketing_funnel"))


def marketing_cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.marketing_cost_per_patient(_crm(spark, data_dir, "marketing_funnel"))


def marketing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.marketing_return(
        *[_crm(spark, data_dir, name) for name in ("marketing_funnel", "patient_roster", "visit_history")]
    )


def clinic_visit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clinic_visit_mix(_crm(spark, data_dir, "visit_history"))


def patient_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_channel_mix(_crm(spark, data_dir, "patient_roster"))


def visit_history_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.visit_history_rfm(_crm(spark, data_dir, "visit_history"))


# --- data quality and approximate analyses --------------------------------------


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.split_clean_and_quarantine(spark, _raw(spark, data_dir))["quarantine"].select(
        "source_line", "appointment_id", "reasons"
    )


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(_raw(spark, data_dir))


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_monthly_patients(_enriched(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_revenue_quantiles(_enriched(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_rfm_scores(_enriched(spark, data_dir))


def no_show_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.no_show_risk_model(_raw(spark, data_dir))


def no_show_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.no_show_model_quality(read_table(utc_session(spark), data_dir, "appointments_prior"))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinicmart.plans import lateness

    return lateness.late_lines(_raw(spark, data_dir))


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_attendance(_enriched(spark, data_dir))


def clinic_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clinic_utilisation(fact_appointments(spark, data_dir), _clinics(spark, data_dir))


def treatment_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.treatment_revenue_mix(fact_appointments(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_subtotals(fact_appointments(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequent_values(_raw(spark, data_dir))


def patients_in_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(utc_session(spark), "patient-spans")
    for export in ("appointments_prior", "appointments_enriched", "appointments_raw"):
        patient_spans.add_export(spark, read_table(spark, data_dir, export), folder)
    return patient_spans.patients_in_spans(spark, folder)


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.time_to_return(_crm(spark, data_dir, "visit_history"))


def treatment_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.treatment_sequences(_crm(spark, data_dir, "visit_history"))


def pseudonymised_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudonyms.pseudonymised_crm(spark, _crm(spark, data_dir, "patient_roster"), _crm(spark, data_dir, "visit_history"))


def booking_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    earlier = [read_table(spark, data_dir, name) for name in ("appointments_enriched", "appointments_prior")]
    return track_record.booking_track_record(_raw(spark, data_dir), earlier)
