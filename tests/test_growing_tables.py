"""Jobs that add to what earlier runs wrote: any split of the input gives the same tables."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from clinicmart.plans import marts, patient_state
from clinicmart.sources.tables import read_table
from clinicmart.streaming import jobs as streams


def _rows(df):
    return Counter(df.collect())


def test_patient_dimension_over_unordered_and_repeated_deliveries(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "appointments_enriched")
    out_dir = tempfile.mkdtemp(prefix="patients-")
    late, early = lines.where("source_line > 700"), lines.where("source_line <= 700")
    for delivery in (late, early, late, lines.limit(0)):
        got = patient_state.refresh_patient_dimension(spark, delivery, out_dir)
    assert _rows(got) == _rows(marts.dim_patients(lines))


def test_patient_dimension_after_a_run_that_stopped_halfway(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "appointments_enriched")
    out_dir = tempfile.mkdtemp(prefix="patients-")
    patient_state.refresh_patient_dimension(spark, lines.where("source_line <= 700"), out_dir)
    # The second run noted its appointments, then stopped before its patients were written.
    lines.select("appointment_id").write.parquet(f"{out_dir}/delivered/v=2")
    got = patient_state.refresh_patient_dimension(spark, lines.where("source_line > 700"), out_dir)
    assert _rows(got) == _rows(marts.dim_patients(lines))


def test_copies_of_a_late_line_in_different_batches_count_once(spark, sf_tiny):
    raw = read_table(spark, sf_tiny, "appointments_raw")
    line = raw.first().asDict()
    # Made-up lines: the second is nine days behind the first, and comes again in each file.
    days = [(1, "2025-03-20T00:00:00Z"), (2, "2025-03-11T00:00:00Z")]
    made = [line | {"source_line": n, "appointment_id": n, "appointment_day": day} for n, day in days]
    base = tempfile.mkdtemp(prefix="late-")
    for file in (made, made[1:], made[1:]):
        spark.createDataFrame(file, raw.schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        got = streams.stream_late_lines(spark, f"{base}/in", raw.schema, f"{base}/out", f"{base}/checkpoint")
    assert [(r.source_line, r.days_late) for r in got.collect()] == [(2, 9)]
    assert spark.read.parquet(f"{base}/out/on_time").agg(F.count("*")).first()[0] == 1
