"""Semantics of the cleaning, banding, ranking and mart rules on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicmart.functions import bands, calendar
from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import first_non_null, flag_first_in_order
from clinicmart.operators.ranking import global_rank, quartile_of_rank
from clinicmart.plans import enrichment, marts

from fixtures import worked_enriched


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_hash_bucket_examples(spark):
    df = one_col(spark, [0, 1, 2, 4, 5], "bigint")
    got = df.select(enrichment.hash_bucket(F.col("v")).alias("b"), enrichment.clinic_of(F.col("v")).alias("c")).collect()
    assert [(r.b, r.c) for r in got] == [(17850, "C01"), (88411, "C06"), (79212, "C06"), (61900, "C04"), (693, "C01")]


def test_lead_days_floor_then_abs(spark):
    rows = [("2020-03-10T09:00:00Z", "2020-03-10T00:00:00Z"), ("2020-03-10T09:00:00Z", "2020-03-11T00:00:00Z"),
            ("pending", "2020-03-11T00:00:00Z"), ("2020-03-20T00:00:00Z", "2020-03-11T00:00:00Z")]
    df = spark.createDataFrame(rows, "s string, a string")
    got = [r.d for r in df.select(enrichment.lead_days_of(F.col("s"), F.col("a")).alias("d")).collect()]
    assert got == [1, 0, 0, 9]


def test_bands(spark):
    lead = one_col(spark, [0, 1, 7, 8, 30, 31, 10000], "int")
    assert [r.b for r in lead.select(bands.lead_time_bucket(F.col("v")).alias("b")).collect()] == [
        "Same day", "1–7 days", "1–7 days", "8–30 days", "8–30 days", "30+ days", None]
    age = one_col(spark, [-1, 17, 18, 29, 30, 120, 121], "int")
    assert [r.b for r in age.select(bands.age_band(F.col("v")).alias("b")).collect()] == [
        None, None, "18–29", "18–29", "30–44", "60+", None]


@pytest.mark.parametrize("n,expected", [(2, [1, 4]), (3, [1, 2, 4]), (6, [1, 1, 2, 3, 4, 4]), (1, [3])])
def test_quartile_bins(spark, n, expected):
    df = one_col(spark, list(range(1, n + 1)), "bigint")
    got = [r.q for r in df.select(quartile_of_rank(F.col("v"), F.lit(n).cast("bigint")).alias("q")).orderBy("v").collect()]
    assert got == expected


def test_rounding_half_even_on_scaled_value(spark):
    df = one_col(spark, [0.545, 0.575], "double")
    assert [r.r for r in df.select(C.round_half_even(F.col("v"), 2).alias("r")).collect()] == [0.55, 0.57]
    assert one_col(spark, [81.25], "double").select(C.round_half_even(F.col("v"), 1)).first()[0] == 81.2


def test_lenient_numbers(spark):
    df = one_col(spark, ["abc", " 3.7", "", None, "1e2", "NaN", "-"], "string")
    got = df.select(C.money_value("v").alias("m"), C.numeric_text("v").alias("n"), C.whole_days_value("v").alias("d")).collect()
    assert [r.m for r in got] == [0.0, 3.7, 0.0, 0.0, 100.0, 0.0, 0.0]
    assert [r.n for r in got] == [None, 3.7, None, None, 100.0, None, None]
    assert [r.d for r in got] == [0, 3, 0, 0, 100, 0, 0]


def test_no_show_flag_is_exact(spark):
    df = one_col(spark, ["Yes", "yes", None, " Yes", "No"], "string")
    assert [r.f for r in df.select(C.no_show_flag("v").alias("f")).collect()] == [1, 0, 0, 0, 0]


def test_timestamp_parse_is_strict(spark):
    df = one_col(spark, ["2021-01-01T00:00:00Z", "2021-02-30T00:00:00Z", "2021-1-01T00:00:00Z", "N/A", ""], "string")
    got = [r.t for r in df.select(C.parse_utc("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2021, 1, 1) and got[1:] == [None, None, None, None]


def test_iso_week_beside_calendar_year(spark):
    df = spark.createDataFrame([("2021-01-01T00:00:00Z",)], "v string").select(C.parse_utc("v").alias("t"))
    parts = df.select(*[c.alias(k) for k, c in calendar.date_parts(F.col("t")).items()]).first()
    assert (parts.appt_year, parts.appt_week, parts.appt_dayofweek, parts.appt_month_name, parts.appt_quarter) == (
        2021, 53, "Friday", "Jan", "Q1")


def test_capitalise_first_only(spark):
    df = one_col(spark, ["ultra PREMIUM", None, "standard ", ""], "string")
    assert [r.t for r in df.select(bands.capitalise_first(F.col("v")).alias("t")).collect()] == [
        "Ultra premium", None, "Standard ", ""]


def test_ordered_first_skips_nulls(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "b", 2), (1, "c", 3)], "k int, v string, o int")
    assert df.groupBy("k").agg(first_non_null("v", "o").alias("f")).first().f == "b"


def test_first_flag_groups_nulls_and_copies(spark):
    rows = [(1, None), (2, 10), (3, None), (4, 10), (2, 10), (5, 11)]
    df = spark.createDataFrame(rows, "line long, pid long")
    got = sorted((r.line, r.pid, r.f) for r in flag_first_in_order(df, "pid", "line", "f").collect())
    assert got == [(1, None, True), (2, 10, True), (2, 10, True), (3, None, False), (4, 10, False), (5, 11, True)]


def test_global_rank_splits_heavy_ties_across_partitions(spark):
    rows = [(i, 0.0 if i % 10 < 7 else float(i % 13)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    ranked, total = global_rank(df, "v", "id", num_partitions=8)
    got = [r.id for r in ranked.orderBy("rank_asc").collect()]
    expected = [i for _, i in sorted((v, i) for i, v in rows)]
    assert got == expected
    assert sorted(r.rank_asc for r in ranked.collect()) == list(range(1, 5001))
    assert total.first().n == 5000


def test_worked_patients(spark):
    got = {r.patient_id: r for r in marts.dim_patients(worked_enriched(spark)).collect()}
    expected = {
        1: (24, 2, 300.0, 31, 1, 4, 3, "Loyalist"),
        2: (14, 1, 300.0, 36, 1, 1, 4, "At-Risk"),
        3: (0, 1, 50.0, 33, 4, 2, 2, "Loyalist"),
        4: (9, 1, 400.0, 0, 3, 3, 4, "Champion"),
        5: (9, 0, 0.0, 0, 2, 1, 1, "Lost"),
        6: (6, 1, 0.0, 0, 4, 4, 1, "Loyalist"),
    }
    for pid, exp in expected.items():
        r = got[pid]
        assert (r.recency_days, r.frequency, r.monetary, r.tenure_days, r.r_score, r.f_score, r.m_score, r.ltv_tier) == exp


def test_single_patient_fallback(spark):
    one = worked_enriched(spark, extra_copies=False).where(F.col("patient_id") == 4)
    r = marts.dim_patients(one).first()
    assert (r.r_score, r.f_score, r.m_score, r.rfm_score, r.ltv_tier) == (2, 3, 3, 8, "Loyalist")


def test_worked_funnel(spark):
    got = [
        (r.yearmonth, r.clinic_id, r.total_leads, r.new_patients, r.attended, r.no_shows, r.total_revenue,
         r.avg_revenue, r.show_up_rate_pct, r.new_patient_rate_pct)
        for r in marts.monthly_funnel(worked_enriched(spark)).collect()
    ]
    assert got == [
        ("2020-01", "C01", 2, 2, 1, 1, 100.0, 100.0, 50.0, 100.0),
        ("2020-02", "C01", 2, 0, 2, 0, 500.0, 250.0, 100.0, 0.0),
        ("2020-02", "C03", 4, 3, 3, 1, 450.0, 225.0, 75.0, 75.0),
        ("2020-03", "C03", 1, 1, 0, 1, 0.0, None, 0.0, 100.0),
    ]


def test_dim_clinics_order_and_years(spark):
    rows = [("C03", "standard", dt.date(2020, 1, 1)), ("C01", "premium", None), ("C07", "ultra PREMIUM", dt.date(2026, 1, 1)),
            ("C06", "Premium", None), ("C02", "premium", dt.date(2015, 3, 2))]
    df = spark.createDataFrame(
        [(c, "n", "city", "ST", t, 1, 1, d) for c, t, d in rows],
        "clinic_id string, clinic_name string, city string, state string, tier string, monthly_rent_usd int, capacity_chairs int, opened_date date",
    )
    out = marts.dim_clinics(df, as_of=dt.date(2025, 1, 1)).collect()
    assert [r.clinic_id for r in out] == ["C01", "C02", "C03", "C06", "C07"]
    assert [r.years_open for r in out] == [None, 9.8, 5.0, None, -1.0]
    assert [r.tier_label for r in out] == ["Premium", "Premium", "Standard", "Premium", "Ultra premium"]


def test_ordered_keys_keep_wide_numbers(spark):
    from clinicmart.operators.ranking import ordered_keys

    rows = [(f"v{i}", 1000 - i) for i in range(120)] + [("v0", 5), (None, 0)]
    df = spark.createDataFrame(rows, "visit string, line long")
    got = {r.visit: (r.key, r.first_order) for r in ordered_keys(df, "visit", "line", "V", 2).collect()}
    assert got["v0"] == ("V01", 5)
    assert got["v119"] == ("V02", 881)
    assert got["v1"] == ("V120", 999)
    assert len(got) == 120


def test_a_missing_measure_has_no_score_and_leaves_other_ranks_alone(spark):
    rows = [(k, k, k, float(k)) for k in range(1, 7)]
    schema = "patient_id long, recency_days int, frequency int, monetary double"
    alone = {r.patient_id: tuple(r) for r in marts.score_rfm(spark.createDataFrame(rows, schema)).collect()}
    both = {r.patient_id: tuple(r) for r in marts.score_rfm(spark.createDataFrame([*rows, (9, None, 3, 3.0)], schema)).collect()}
    assert {k: v[4] for k, v in both.items() if k != 9} == {k: v[4] for k, v in alone.items()}
    assert both[9][4] is None and both[9][7:] == (None, None)
