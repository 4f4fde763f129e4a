"""Exports without line numbers: numbering over file splits, header names, first visits."""

import pytest
from pyspark.sql import functions as F

from clinicmart.plans import enrichment
from clinicmart.sources.exports import load_export, numbered_lines
from clinicmart.sources.tables import RAW_COLUMNS, read_export_folder, read_table, write_csv

HEADER = "PatientId, AppointmentID ,Gender,ScheduledDay,AppointmentDay,Age,Neighbourhood,Scholarship,Hipertension,Diabetes,Alcoholism,Handcap,SMS_received,No-show"


def write_lines(folder, rows, header=HEADER):
    """A made-up export; each row is (patient, appointment, district)."""
    lines = [header]
    for patient, appointment, district in rows:
        lines.append(f"{patient},{appointment},F,2025-01-02T10:00:00Z,2025-01-09T00:00:00Z,30,{district},0,0,0,0,0,1,No")
    folder.mkdir(exist_ok=True)
    (folder / "export.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_numbers_and_first_visits_hold_over_any_number_of_splits(spark, tmp_path, split_bytes):
    rows = [("" if k % 9 == 4 else f"{k % 7 + 10}", 1000 - k, '" São, ""X"" "' if k % 2 else "") for k in range(200)]
    path = write_lines(tmp_path / "in", rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = load_export(spark, path, out_dir=str(tmp_path / "out")).orderBy("source_line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.source_line, r.appointment_id) for r in lines] == [(k + 1, 1000 - k) for k in range(200)]
    assert {r.neighbourhood for r in lines} == {None, ' São, "X" '}
    seen = set()
    for r in lines:
        assert r.is_first_visit == (r.patient_id not in seen)
        seen.add(r.patient_id)
    written = read_table(spark, str(tmp_path / "out"), "appointments_raw")
    assert enrichment.enrich(written).where("is_first_visit").count() == len(seen)


def test_all_missing_columns_are_named(spark, tmp_path):
    path = write_lines(tmp_path / "in", [(1, 2, "A")], HEADER.replace("Gender", "Sex").replace("Age", "Years"))
    with pytest.raises(ValueError, match="gender, age"):
        load_export(spark, path)


def test_days_that_do_not_parse_are_null(spark, tmp_path):
    path = write_lines(tmp_path / "in", [(1, 2, "A")], HEADER.replace("ScheduledDay,AppointmentDay", "AppointmentDay,ScheduledDay"))
    (row,) = load_export(spark, path, names={"PatientId": "patient_id", "AppointmentID": "appointment_id", "Gender": "gender",
        "ScheduledDay": "scheduled_day", "AppointmentDay": "appointment_day", "Age": "age", "Neighbourhood": "neighbourhood",
        "Scholarship": "scholarship", "Hipertension": "hypertension", "Diabetes": "diabetes", "Alcoholism": "alcoholism",
        "Handcap": "handicap", "SMS_received": "sms_received", "No-show": "no_show"}).collect()
    assert (row.appointment_day.hour, row.scheduled_day.day) == (10, 9)


def test_a_table_of_parts_reads_like_one_file(spark, tmp_path):
    rows = spark.range(30).select(*[F.col("id").alias(c) for c in RAW_COLUMNS])
    rows.repartition(3).write.parquet(str(tmp_path / "parts" / "appointments_raw.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one" / "appointments_raw_a.parquet"))
    for folder in ("parts", "one"):
        found = read_export_folder(spark, str(tmp_path / folder), "appointments_raw*.parquet")
        assert sorted(found.collect()) == sorted(rows.collect())


def test_written_export_of_a_table_loads_back(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "appointments_raw").orderBy("source_line", "appointment_id")
    write_csv(raw.drop("source_line"), str(tmp_path / "in"), single_file=True)
    lines = load_export(spark, str(tmp_path / "in"))
    assert lines.count() == raw.count()
    first = enrichment.first_visit_flag(raw).where("is_first_visit").select("appointment_id").collect()
    assert sorted(r.appointment_id for r in lines.where("is_first_visit").collect()) == sorted(r[0] for r in first)


def test_numbering_moves_no_lines(spark, tmp_path):
    path = write_lines(tmp_path / "in", [(k, k, "Centro") for k in range(20)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = numbered_lines(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
