"""The fact stored by month: which months a delivery rewrites, repeats and failed runs."""

import os

import pytest

from clinicmart.plans import marts, monthly_fact
from clinicmart.sources import partitions
from clinicmart.sources.tables import read_table


@pytest.fixture
def tables(spark, sf_tiny):
    return read_table(spark, sf_tiny, "appointments_enriched"), read_table(spark, sf_tiny, "clinic_catalog")


def files(folder):
    return {f"{d}/{name}" for d, _, names in os.walk(f"{folder}/fact") for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted(map(str, df.select(*marts.FACT_COLUMNS).collect()))


def test_deliveries_touch_only_their_months(spark, tables, tmp_path):
    enriched, clinics = tables
    folder = str(tmp_path / "fact")
    early, late = enriched.where("appointment_day < '2024-07'"), enriched.where("appointment_day >= '2024-06-15'")
    assert max(monthly_fact.refresh_months(spark, early, clinics, folder, 1)) == "2024-06"
    before = files(folder)
    written = monthly_fact.refresh_months(spark, late, clinics, folder, 2)
    assert written[0] == "2024-07"
    assert before < files(folder)
    assert monthly_fact.refresh_months(spark, late, clinics, folder, 3) == []
    assert rows(monthly_fact.stored_fact(spark, folder)) == rows(marts.fact_appointments(enriched, clinics))
    log = {r.appt_yearmonth: r.deliveries for r in monthly_fact.month_totals(spark, folder).collect()}
    assert log["2024-03"] == [1] and log["2024-07"] == [2]


def test_a_run_that_failed_is_finished_by_the_next(spark, tables, tmp_path, monkeypatch):
    enriched, clinics = tables
    folder = str(tmp_path / "fact")
    early = enriched.where("appointment_id % 2 = 0")
    monthly_fact.refresh_months(spark, early, clinics, folder, 1)
    with monkeypatch.context() as broken:
        broken.setattr(partitions, "_put_in_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            monthly_fact.refresh_months(spark, enriched, clinics, folder, 2)
    assert monthly_fact.refresh_months(spark, enriched, clinics, folder, 2) == []
    assert rows(monthly_fact.stored_fact(spark, folder)) == rows(marts.fact_appointments(enriched, clinics))
    assert all(r.deliveries == [1, 2] for r in monthly_fact.month_totals(spark, folder).collect())
    # What is in place is not put there again.
    before = files(folder)
    partitions.finish_replacements(spark, folder, monthly_fact.STORED_BY)
    assert files(folder) == before


def test_stored_rows_are_not_shuffled_again(spark, tables, tmp_path, monkeypatch):
    enriched, clinics = tables
    folder, plans = str(tmp_path / "fact"), []
    monthly_fact.refresh_months(spark, enriched.where("appointment_id % 2 = 0"), clinics, folder, 1)
    replace = monthly_fact.replace_partitions

    def spy(spark, folder, tables, by):
        plans.append(tables["fact"]._jdf.queryExecution().optimizedPlan().toString())
        replace(spark, folder, tables, by)

    monkeypatch.setattr(monthly_fact, "replace_partitions", spy)
    monthly_fact.refresh_months(spark, enriched, clinics, folder, 2)
    (plan,) = plans
    assert plan.index("Union") < plan.index("RebalancePartitions")
    assert rows(monthly_fact.stored_fact(spark, folder)) == rows(marts.fact_appointments(enriched, clinics))
