"""From a raw export and own catalogues to the BI tables, whatever the input's file type."""

import tempfile

import pytest

from clinicmart.plans import  quality
from clinicmart.sources.tables import read_csv_table

INPUTS = ("appointments_raw", "clinic_catalog", "treatment_catalog")


def _totals(df):
    return sorted(df.collect(), key=lambda r: (r.appt_yearmonth, r.clinic_id))


def test_csv_columns_are_typed_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/lines.csv", "w", encoding="utf-8") as out:
        out.write('age, patient_id ,note\n31,2.9872499824296E13,"two\nlines"\nx,,\n')
    rows = read_csv_table(spark, folder, {"age": "int", "patient_id": "bigint"}).collect()
    assert [tuple(r) for r in rows] == [(31, 29872499824296, "two\nlines"), (None, None, None)]


def test_key_check_counts_missing_and_unknown_keys(spark):
    # Made-up keys: one fact row without a clinic, two with an unknown one, one that differs in case.
    fact = spark.createDataFrame(
        [(1, "C01", "T01"), (1, None, "T01"), (2, "C09", "T01"), (2, "C09", None), (2, "c01", "T01")],
        "patient_id bigint, clinic_id string, treatment_id string",
    )
    patients = spark.createDataFrame([(1, "C01"), (2, "C01")], "patient_id bigint, clinic_id string")
    tables = {
        "fact_appointments": fact, "dim_patients": patients,
        "dim_clinics": spark.createDataFrame([("C01",)], "clinic_id string"),
        "dim_treatments": spark.createDataFrame([("T01",)], "treatment_id string"),
        "agg_monthly_funnel": patients.limit(0),
    }
    out_dir = tempfile.mkdtemp(prefix="keys-")
    got = {(r[0], r[1]): tuple(r)[3:] for r in quality.star_key_check(tables, out_dir).collect()}
    assert got == {
        ("fact_appointments", "patient_id"): (5, 0, 5, 0, 0),
        ("fact_appointments", "clinic_id"): (5, 1, 1, 3, 2),
        ("fact_appointments", "treatment_id"): (5, 1, 4, 0, 0),
        ("dim_patients", "clinic_id"): (2, 0, 2, 0, 0),
        ("agg_monthly_funnel", "clinic_id"): (0, 0, 0, 0, 0),
    }
    orphans = spark.read.parquet(f"{out_dir}/orphan_keys").collect()
    assert sorted((r.key, r.rows) for r in orphans) == [("C09", 2), ("c01", 1)]
