"""Estimates from sketches stay within their stated error."""

from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from clinicmart.plans import patient_spans, reports
from clinicmart.sources.tables import read_table

EXPORTS = ("appointments_prior", "appointments_enriched", "appointments_raw")


def test_patients_of_every_span_are_within_five_percent(spark, sf_small, tmp_path):
    seen = {}
    for name in EXPORTS:
        lines = read_table(spark, sf_small, name)
        for _ in range(2):  # adding an export again changes nothing
            patient_spans.add_export(spark, lines, str(tmp_path))
        valid = lines.where("patient_id is not null and coalesce(no_show, '') <> 'Yes' and appointment_day rlike '^2[0-9-]{9}T[0-9:]{8}Z$'")
        for r in valid.select(F.substring("appointment_day", 1, 7).alias("month"), "patient_id").distinct().collect():
            seen.setdefault(r.month, set()).add(r.patient_id)
    found = {(r.first_month, r.last_month): r.patients_estimate for r in patient_spans.patients_in_spans(spark, str(tmp_path)).collect()}
    assert set(found) == set(combinations_with_replacement(sorted(seen), 2))
    for (first, last), estimate in found.items():
        exact = len(set().union(*[seen[m] for m in seen if first <= m <= last]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_frequent_values_are_found_and_rare_ones_not(spark):
    # One value fills 1% of a column whose other values are almost all different.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("a"),
        F.when(F.col("id") % 10 == 0, F.when(F.col("id") % 40 == 0, "").otherwise(F.col("id").cast("string"))).alias("b"),
        F.lit(None).cast("int").alias("none"),
    )
    found = {(r.column_name, r.value): r.lines_estimate for r in reports.frequent_values(df.repartition(7)).collect()}
    assert set(found) == {("a", "-1"), ("b", "")}
    assert abs(found["a", "-1"] - 2000) <= 200 and abs(found["b", ""] - 5000) <= 20


def test_no_lines_have_no_frequent_values(spark):
    assert reports.frequent_values(spark.createDataFrame([], "a int, b string")).collect() == []
