"""Streaming jobs over landed files, with a stop and restart, equal the batch jobs."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicmart.plans import lateness, marts
from clinicmart.sources.tables import read_table
from clinicmart.streaming import jobs


def _rows(df):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def enriched(spark, sf_tiny):
    return read_table(spark, sf_tiny, "appointments_enriched")


def test_funnel_and_fact_survive_restart(spark, enriched):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    n = enriched.agg(F.max("source_line")).first()[0] + 1
    first = enriched.where(F.col("source_line") < n // 2)
    second = enriched.where(F.col("source_line") >= n // 2)
    first.coalesce(2).write.mode("append").parquet(landing)
    funnel = jobs.stream_monthly_funnel(spark, landing, enriched.schema, f"{base}/funnel", f"{base}/ck-funnel")
    no_rent = spark.createDataFrame([], "clinic_id string, monthly_rent_usd int")
    fact = jobs.stream_fact_appointments(spark, landing, enriched.schema, no_rent, f"{base}/fact", f"{base}/ck-fact")
    assert funnel.count() > 0 and fact.count() > 0
    # Second sitting: new files plus copies of lines already processed.
    second.unionByName(enriched.where(F.col("source_line") < 50)).coalesce(2).write.mode("append").parquet(landing)
    funnel = jobs.stream_monthly_funnel(spark, landing, enriched.schema, f"{base}/funnel", f"{base}/ck-funnel")
    fact = jobs.stream_fact_appointments(spark, landing, enriched.schema, no_rent, f"{base}/fact", f"{base}/ck-fact")
    assert _rows(funnel) == _rows(marts.monthly_funnel(enriched))
    assert _rows(fact) == _rows(marts.fact_appointments(enriched, no_rent))


def test_late_lines_stream_matches_batch(spark, sf_tiny):
    raw = read_table(spark, sf_tiny, "appointments_raw")
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    n = raw.agg(F.max("source_line")).first()[0] + 1
    for lo, hi in ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)):
        raw.where((F.col("source_line") >= lo) & (F.col("source_line") < hi)).coalesce(1).write.mode("append").parquet(landing)
    late = jobs.stream_late_lines(spark, landing, raw.schema, f"{base}/out", f"{base}/ck")
    assert _rows(late) == _rows(lateness.late_lines(raw))


def test_enrichment_stream_flags_late_copies_of_first_lines(spark, sf_tiny):
    from clinicmart.plans import enrichment

    raw = read_table(spark, sf_tiny, "appointments_raw")
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    n = raw.agg(F.max("source_line")).first()[0] + 1
    raw.where(F.col("source_line") < n // 2).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_enrichment(spark, landing, raw.schema, f"{base}/out", f"{base}/ck")
    # The second half arrives together with extra copies of early lines.
    extra = raw.where(F.col("source_line") <= 20)
    raw.where(F.col("source_line") >= n // 2).unionByName(extra).coalesce(1).write.mode("append").parquet(landing)
    got = jobs.stream_enrichment(spark, landing, raw.schema, f"{base}/out", f"{base}/ck")
    expected = enrichment.enrich(raw.unionByName(extra))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_first_visits_stream_writes_only_changes(spark, sf_tiny):
    raw = read_table(spark, sf_tiny, "appointments_raw")
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    n = raw.agg(F.max("source_line")).first()[0] + 1
    early, late = raw.where(F.col("source_line") < n // 2), raw.where(F.col("source_line") >= n // 2)
    # The second half of the file comes first, then copies of it, then the first half.
    for part in (late, late, early):
        part.coalesce(1).write.mode("append").parquet(landing)
        got = jobs.stream_first_visits(spark, landing, raw.schema, f"{base}/out", f"{base}/ck")
    firsts = (
        raw.where("patient_id is not null").groupBy("patient_id")
        .agg(F.min(F.struct("source_line", "appointment_id", "appointment_day")).alias("f")).select("patient_id", "f.*")
    )
    assert _rows(got) == _rows(firsts)
    written = [spark.read.parquet(f"{base}/out/changes/v={k}") for k in range(3)]
    patients = [part.where("patient_id is not null").select("patient_id").distinct().count() for part in (late, early)]
    assert [part.count() for part in written] == [patients[0], 0, patients[1]]


def test_patient_stream_drops_copies_by_the_columns_it_needs(spark, enriched, tmp_path, monkeypatch):
    seen, summarise = [], jobs.patient_state.summarise

    def spy(lines, *args, **kwargs):
        seen.append(set(lines.columns))
        return summarise(lines, *args, **kwargs)

    monkeypatch.setattr(jobs.patient_state, "summarise", spy)
    enriched.where("source_line < 300").write.parquet(str(tmp_path / "landing"))
    jobs.stream_dim_patients(spark, str(tmp_path / "landing"), enriched.schema, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert seen and all(columns == {"appointment_id", *marts.ROLLUP_SOURCE_COLUMNS} for columns in seen)


def test_state_settings_leave_those_of_the_session(spark, enriched, tmp_path):
    settings = "spark.sql.streaming.stateStore.rocksdb."
    changes, counts = f"{settings}changelogCheckpointing.enabled", f"{settings}trackTotalNumberOfRows"
    before = {name: spark.conf.get(name, None) for name in (changes, counts)}
    spark.conf.unset(changes)
    spark.conf.set(counts, "true")
    try:
        enriched.limit(20).write.parquet(str(tmp_path / "in"))
        jobs.stream_daily_attendance(spark, str(tmp_path / "in"), enriched.schema, str(tmp_path / "out"), str(tmp_path / "ck"))
        assert (spark.conf.get(changes), spark.conf.get(counts)) == ("true", "true")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
