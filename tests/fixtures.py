"""Small hand-built tables for the semantic tests (all values made up)."""

from __future__ import annotations

ENRICHED_SCHEMA = (
    "patient_id bigint, appointment_id bigint, gender string, scheduled_day string, appointment_day string, "
    "age int, neighbourhood string, scholarship int, hypertension int, diabetes int, alcoholism int, "
    "handicap int, sms_received int, no_show string, source_line bigint, clinic_id string, clinic_name string, "
    "clinic_tier string, treatment_id string, treatment_name string, treatment_category string, "
    "revenue_usd string, acquisition_channel string, is_first_visit boolean, satisfaction_score string, "
    "booking_lead_days string, first_name string, last_name string, email string"
)

# Nine lines: (patient, visit day, no-show, first visit, revenue, clinic, channel).
WORKED = [
    (1, "2020-01-10", "No", True, "100", "C01", "Referral"),
    (2, "2020-01-15", "Yes", True, "0", "C01", "Referral"),
    (1, "2020-02-10", "No", False, "200", "C01", "Referral"),
    (2, "2020-02-20", "No", False, "300", "C01", "Referral"),
    (3, "2020-03-05", "Yes", True, "0", "C03", "Walk-in"),
    (3, "2020-02-01", "No", False, "50", "C03", "Walk-in"),
    (4, "2020-02-25", "No", True, "400", "C03", "Walk-in"),
    (5, "2020-02-25", "Yes", True, "0", "C03", "Walk-in"),
    (6, "2020-02-28", "No", True, "0", "C03", "Walk-in"),
]


def worked_enriched(spark, extra_copies: bool = True):
    rows = []
    for i, (pid, day, ns, fv, rev, clinic, channel) in enumerate(WORKED, start=1):
        tier = "premium" if clinic == "C01" else "standard"
        rows.append(
            (pid, i, "F", f"{day}T08:00:00Z", f"{day}T00:00:00Z", 30, "DISTRICT", 0, 0, 0, 0, 0, 0, ns, i,
             clinic, "Name", tier, "T01", "Treatment", "injectables", rev, channel, fv,
             None if ns == "Yes" else "4.0", "3", "Ann", "Lee", "ann.lee10@x.example")
        )
    if extra_copies:
        rows.append(rows[2])  # an exact copy of line 3
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)
