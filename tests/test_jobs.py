"""Writing jobs, profiles, approximate analyses and late lines on the small tables."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from clinicmart import queries
from clinicmart.plans import lateness
from clinicmart.sources.tables import read_table

from helpers import duckdb_result


def _rows(df):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_describe_numeric_matches_interpolated_quantiles(spark, sf_small):
    got = {r.column_name: r for r in queries.describe_numeric(spark, sf_small).collect()}
    exp = duckdb_result(sf_small, """
        SELECT 'age' AS c, count(age) n, quantile_cont(age, 0.25) p25, quantile_cont(age, 0.5) p50,
               quantile_cont(age, 0.75) p75, stddev_samp(age) sd FROM appointments_raw
        UNION ALL SELECT 'patient_id', count(patient_id), quantile_cont(patient_id, 0.25), quantile_cont(patient_id, 0.5),
               quantile_cont(patient_id, 0.75), stddev_samp(patient_id) FROM appointments_raw
        UNION ALL SELECT 'handicap', count(handicap), quantile_cont(handicap, 0.25), quantile_cont(handicap, 0.5),
               quantile_cont(handicap, 0.75), stddev_samp(handicap) FROM appointments_raw""")
    for r in exp.itertuples():
        g = got[r.c]
        assert g["count"] == r.n
        assert g.p25 == pytest.approx(r.p25) and g.p50 == pytest.approx(r.p50) and g.p75 == pytest.approx(r.p75)
        assert g["std"] == pytest.approx(r.sd)


def test_exact_quantiles_small_example(spark):
    from clinicmart.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("a", None)], "g string, v double")
    got = {r.g: (r.p25, r.p50, r.p75) for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), ("p25", "p50", "p75")).collect()}
    assert got == {"a": (1.75, 2.5, 4.75), "b": (5.0, 5.0, 5.0)}


def test_approximations_within_bounds(spark, sf_small):
    exact = duckdb_result(sf_small, """
        SELECT strftime(try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m') ym, clinic_id, count(DISTINCT patient_id) n
        FROM appointments_enriched
        WHERE patient_id IS NOT NULL AND clinic_id IS NOT NULL AND coalesce(no_show <> 'Yes', true)
          AND try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL GROUP BY ALL""")
    est = {(r.yearmonth, r.clinic_id): r.patients_estimate for r in queries.approx_monthly_patients(spark, sf_small).collect()}
    assert len(est) == len(exact)
    for r in exact.itertuples():
        assert abs(est[(r.ym, r.clinic_id)] - r.n) <= 0.05 * r.n
    raw = read_table(spark, sf_small, "appointments_raw")
    approx = {r.column_name: r for r in queries.approx_describe(spark, sf_small).collect()}
    ages = sorted(r.age for r in raw.where("age IS NOT NULL").select("age").collect())
    n = len(ages)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = getattr(approx["age"], col)
        lo = sum(1 for a in ages if a < v) / n
        hi = sum(1 for a in ages if a <= v) / n
        assert lo - 0.01 <= q <= hi + 0.01


def test_late_lines_match_brute_force(spark):
    # Made-up lines: (source_line, appointment_day); line 4 comes twice.
    days = [(1, "2025-03-01T00:00:00Z"), (2, "2025-03-20T00:00:00Z"), (3, "2025-03-12T00:00:00Z"),
            (4, "2025-03-05T00:00:00Z"), (4, "2025-03-05T00:00:00Z"), (5, "junk"), (6, "2025-03-13T00:00:00Z"),
            (7, "2025-01-01T00:00:00Z")]
    df = spark.createDataFrame([(s, s * 10, d) for s, d in days], "source_line long, appointment_id long, appointment_day string")
    got = {r.source_line: r.days_late for r in lateness.late_lines(df).collect()}
    assert got == {3: 8, 4: 15, 7: 78}


def test_late_lines_on_table_match_brute_force(spark, sf_tiny):
    raw = read_table(spark, sf_tiny, "appointments_raw")
    got = {r.source_line for r in lateness.late_lines(raw).collect()}
    lines = sorted({(r.source_line, r.appointment_day) for r in raw.select("source_line", "appointment_day").collect()})
    seen, expected = None, set()
    for line, day in lines:
        ts = dt.datetime.strptime(day, "%Y-%m-%dT%H:%M:%SZ") if day and len(day) == 20 else None
        if ts and seen and (seen - ts) > dt.timedelta(days=7):
            expected.add(line)
        if ts:
            seen = max(seen, ts) if seen else ts
    assert got == expected


def test_month_grid_is_full_product(spark, sf_small):
    grid = queries.month_grid(spark, sf_small)
    months = grid.select("yearmonth").distinct().count()
    clinics = grid.select("clinic_id").distinct().count()
    channels = grid.select("acquisition_channel").distinct().count()
    assert grid.count() == months * clinics * channels
    full = queries.funnel_full_grid(spark, sf_small)
    assert full.count() == grid.count()
    assert full.where("total_leads = 0 AND show_up_rate_pct IS NOT NULL").count() == 0


def test_no_show_model_finds_the_risk_in_bookings(spark, sf_small):
    quality = queries.no_show_model_quality(spark, sf_small).collect()
    held_out = sum(r.bookings for r in quality)
    miss = sum(r.bookings * abs(r.mean_predicted - r.observed_rate) for r in quality if r.bookings) / held_out
    assert quality[0].auc > 0.75 and miss < 0.05
    assert [r.bin for r in quality] == list(range(10))


def test_no_show_model_scores_each_unseen_booking_once(spark, sf_small):
    raw = read_table(spark, sf_small, "appointments_raw")
    scored = queries.no_show_risk_model(spark, sf_small)
    assert scored.where("no_show_probability BETWEEN 0 AND 1").count() == scored.select("appointment_id").distinct().count()
    unknown = raw.where("coalesce(no_show, '') NOT IN ('Yes', 'No')").select("appointment_id").distinct()
    assert unknown.count() > 0 and unknown.join(scored, "appointment_id", "left_anti").count() == 0


def test_quarantine_split_is_complete(spark, sf_small):
    from clinicmart.plans import quality

    raw = read_table(spark, sf_small, "appointments_raw")
    parts = quality.split_clean_and_quarantine(spark, raw, out_dir=tempfile.mkdtemp(prefix="q-"))
    lines = raw.select("source_line").distinct().count()
    assert parts["clean"].count() + parts["quarantine"].count() == lines


def test_table_manifest_counts_everything(spark, sf_small):
    got = {r.table_name: r.row_count for r in queries.table_manifest(spark, sf_small).collect()}
    assert got["appointments_raw"] == read_table(spark, sf_small, "appointments_raw").count()
    assert len(got) == 7


def test_file_order_follows_lines_over_splits(spark):
    from clinicmart.sources.tables import with_file_order

    folder = tempfile.mkdtemp(prefix="order-")
    rows = spark.range(0, 20000).selectExpr("id AS line", "uuid() AS pad")
    rows.coalesce(1).write.mode("overwrite").option("parquet.block.size", 64 * 1024).parquet(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = with_file_order(spark.read.parquet(folder))
        assert df.rdd.getNumPartitions() > 1
        lines = [r.line for r in df.orderBy("source_line").select("line").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == list(range(20000))


def test_command_line_runs_a_job(spark, sf_tiny):
    from clinicmart.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-") + "/funnel"
    main(["monthly_funnel", sf_tiny, out])
    assert spark.read.parquet(out).count() == queries.monthly_funnel(spark, sf_tiny).count()


def test_revenue_quantiles_rank_error(spark, sf_small):
    from clinicmart.plans.marts import clean_enriched

    enriched = read_table(spark, sf_small, "appointments_enriched")
    got = {r.clinic_id: r for r in queries.approx_revenue_quantiles(spark, sf_small).collect()}
    lines = clean_enriched(enriched, ["clinic_id", "revenue_usd"]).where("clinic_id IS NOT NULL AND revenue_usd > 0")
    values = {}
    for r in lines.select("clinic_id", "revenue_usd").collect():
        values.setdefault(r.clinic_id, []).append(r.revenue_usd)
    for clinic, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[clinic].lines == n
        prev = float("-inf")
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[clinic], col)
            assert v in vals and v >= prev
            prev = v
            below = sum(1 for x in vals if x < v) / n
            upto = sum(1 for x in vals if x <= v) / n
            assert below - 0.01 <= q <= upto + 0.01


def test_approx_rfm_scores_properties(spark, sf_small):
    out = queries.approx_rfm_scores(spark, sf_small)
    rows = out.collect()
    assert len(rows) == queries.patient_rollup(spark, sf_small).count()
    for r in rows:
        assert 1 <= r.r_score <= 4 and 1 <= r.f_score <= 4 and 1 <= r.m_score <= 4
        assert r.rfm_score == r.r_score + r.f_score + r.m_score
    by_monetary = {}
    for r in rows:
        by_monetary.setdefault(r.monetary, set()).add(r.m_score)
    assert all(len(scores) == 1 for scores in by_monetary.values())
    lower, higher = min(rows, key=lambda r: r.monetary), max(rows, key=lambda r: r.monetary)
    assert lower.m_score <= higher.m_score
