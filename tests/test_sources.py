"""Loading checks: missing tables and columns, trimmed names, optional columns."""

import datetime as dt
import tempfile
import warnings

import pytest

from clinicmart.plans import marts
from clinicmart.sources.tables import read_tables, require_columns, strip_column_names


def test_missing_tables_are_all_named(spark, sf_tiny):
    with pytest.raises(FileNotFoundError) as err:
        read_tables(spark, sf_tiny, ["appointments_raw", "no_such_table", "another_missing"])
    assert "no_such_table" in str(err.value) and "another_missing" in str(err.value)


def test_missing_required_columns_are_listed(spark):
    df = spark.createDataFrame([(1,)], "clinic_id int")
    with pytest.raises(ValueError) as err:
        require_columns(df, ["clinic_id", "clinic_name", "tier"], "clinic_catalog")
    assert "clinic_name" in str(err.value) and "tier" in str(err.value)


def test_column_names_are_trimmed(spark):
    df = spark.createDataFrame([(1, 2)], "` patient_id` int, `age ` int")
    assert strip_column_names(df).columns == ["patient_id", "age"]


def test_optional_clinic_columns_warn_once_each(spark):
    df = spark.createDataFrame(
        [("C01", "n", "c", "ST", "premium"), ("C02", "n", "c", "ST", None)],
        "clinic_id string, clinic_name string, city string, state string, tier string",
    )
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = marts.dim_clinics(df, as_of=dt.date(2025, 1, 1))
    messages = [str(w.message) for w in caught]
    for column in ("monthly_rent_usd", "capacity_chairs", "opened_date"):
        assert sum(column in m for m in messages) == 1
    rows = out.collect()
    assert [r.clinic_id for r in rows] == ["C01", "C02"]
    assert all(r.years_open is None and r.monthly_rent_usd is None for r in rows)
    assert [r.tier_label for r in rows] == ["Premium", None]


def test_enrichment_job_fails_without_input(spark):
    from clinicmart.sources.tables import read_export_folder

    with pytest.raises(FileNotFoundError):
        read_export_folder(spark, tempfile.mkdtemp(prefix="no-export-"))
