"""Shared comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = (
    "appointments_raw", "appointments_enriched", "appointments_prior", "clinic_catalog", "treatment_catalog",
    "patient_roster", "visit_history", "marketing_funnel",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=cols)
    for c in cols:
        pdf[c] = pdf[c].astype(object)
    return cols, rows_of(pdf, cols)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    cols, got = spark_rows(spark_df)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    exp = rows_of(expected.astype(object), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:5]
