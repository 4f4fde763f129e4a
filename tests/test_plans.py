"""Plan properties: no Python in the plans, pruned scans, partition-independent scores."""

from collections import Counter

import pytest

from clinicmart import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(queries.monthly_funnel(spark, sf_tiny))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    for unused in ("first_name", "email", "neighbourhood", "treatment_name", "satisfaction_score"):
        assert unused not in scan


def test_scores_do_not_depend_on_partitioning(spark, sf_tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Counter(tuple(r) for r in queries.dim_patients(spark, sf_tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Counter(tuple(r) for r in queries.dim_patients(spark, sf_tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("name", ["first_visit_flag", "patient_rollup", "surrogate_keys"])
def test_no_window_over_patient_lines(spark, sf_tiny, name):
    plan = _plan(getattr(queries, name)(spark, sf_tiny))
    for line in plan.split("\n"):
        if "Window [" in line:
            spec = line.split("windowspecdefinition(", 1)[-1]
            assert "patient_id" not in spec.split(",", 1)[0], line


def test_hot_patient_results_stay_exact(spark):
    from clinicmart.plans import enrichment, marts

    # Made-up lines: one account holds a third of all lines.
    n = 3000
    rows = []
    for i in range(n):
        pid = 99999999999999 if i % 3 == 0 else 10_000 + i // 3
        rows.append((pid, i, "F", "2024-01-01T09:00:00Z", f"2024-{1 + i % 12:02d}-15T00:00:00Z", 30, "D", 0, 0, 0, 0, 0, 0,
                     "Yes" if i % 5 == 0 else "No", i + 1))
    schema = ("patient_id bigint, appointment_id bigint, gender string, scheduled_day string, appointment_day string, "
              "age int, neighbourhood string, scholarship int, hypertension int, diabetes int, alcoholism int, handicap int, "
              "sms_received int, no_show string, source_line bigint")
    raw = spark.createDataFrame(rows, schema).repartition(6)
    flags = {r.source_line: r.is_first_visit for r in enrichment.first_visit_flag(raw).collect()}
    first_line = {}
    for pid, *_rest, line in rows:
        first_line.setdefault(pid, line)
    assert flags == {line: first_line[pid] == line for pid, *_r, line in rows}
    enriched = enrichment.enrich(raw)
    hot = marts.patient_rollup(enriched).where("patient_id = 99999999999999").first()
    assert hot.total_appointments == n // 3
    assert hot.attended_visits == sum(1 for i in range(0, n, 3) if i % 5 != 0)


def test_funnel_writes_months_out_per_cell(spark, sf_tiny):
    plan = queries.monthly_funnel(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    labels, lines = plan.split("Aggregate", 1)
    assert "date_format" in labels and "date_format" not in lines
